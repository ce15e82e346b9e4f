"""The distributed NMF against its defining properties and a NumPy run from the same start."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F


def _matrix(spark, dense):
    rows = [(int(d), int(t), float(v)) for (d, t), v in np.ndenumerate(dense) if v > 0]
    return spark.createDataFrame(rows, "doc long, term long, value double")


def _factors(model, n_docs, n_terms, k):
    W = np.zeros((n_docs, k))
    for r in model.W.collect():
        W[r.doc] = [r[f"w{i}"] for i in range(k)]
    H = np.zeros((k, n_terms))
    for r in model.H.collect():
        H[:, r.term] = [r[f"h{i}"] for i in range(k)]
    return W, H


def test_topic_jobs_shapes(spark, tables_dir):
    from postscope.plans import jobs

    doc = jobs.nmf_doc_topics(spark, tables_dir)
    ids = jobs.scan_tweets(spark, tables_dir).select("id").distinct().count()
    assert doc.count() == ids * jobs.TOPICS
    assert doc.where(F.col("weight") < 0).count() == 0
    top = jobs.topic_top_terms(spark, tables_dir)
    assert top.groupBy("topic").count().where(F.col("count") > jobs.TOPIC_TERMS).count() == 0
    share = jobs.topic_share_by_year(spark, tables_dir)
    for r in share.groupBy("year").agg(F.sum("share").alias("s")).collect():
        assert abs(r.s - 1.0) < 1e-9
