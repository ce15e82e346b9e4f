"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from compare import data_root, diff, duckdb_rows, spark_rows
from postscope.plans import jobs
from postscope.plans.sql import reference_sql

REFERENCE = reference_sql()


def _folders():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        return []
    return [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, f))]


@pytest.mark.parametrize("folder", _folders() or ["sf0.001"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    expected = duckdb_rows(base, REFERENCE[name])
    actual = spark_rows(getattr(jobs, name)(spark, base))
    assert diff(actual, expected) == ""
