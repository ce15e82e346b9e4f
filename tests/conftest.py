"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from compare import data_root
from postscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    # A checkpoint folder of its own: no test reads what an earlier session stored.
    own = f"--conf spark.checkpoint.dir={tempfile.mkdtemp(prefix='run-')}"
    os.environ["PYSPARK_SUBMIT_ARGS"] = f"{own} {os.environ.get('PYSPARK_SUBMIT_ARGS', 'pyspark-shell')}"
    session = build_session("local[4]", shuffle_partitions=4, app="postscope-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return os.path.join(data_root(), "sf0.001")
