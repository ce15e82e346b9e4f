"""Dictionaries too large for expressions give the same rows as small ones. The posts are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postscope.operators import sentiment


@pytest.fixture(scope="module")
def posts(spark):
    texts = ["The good, the bad", "not very good the  end", "very bad very good", "", None, "the", "The good, the bad", "never  good & bad"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    return rows.withColumn("display_text_range", F.array(F.lit(0).cast("long"), F.length("text").cast("long")))


def test_lexicon(spark, posts, monkeypatch):
    lexicon = spark.createDataFrame(
        [("good", 0.7, None), ("good", 0.5, None), ("bad", -0.6, None), ("very", None, 1.5), ("end", 0.0, None)],
        "word string, polarity double, intensity double",
    )
    small = sorted(map(tuple, sentiment.sentiment_polarity(posts, lexicon).collect()))
    monkeypatch.setattr(sentiment, "MAX_INLINE_LEXICON", 2)
    assert sorted(map(tuple, sentiment.sentiment_polarity(posts, lexicon).collect())) == small
    scores = dict(small)
    assert scores[0] == pytest.approx(0.0) and scores[2] == pytest.approx(0.0) and scores[4] == scores[3] == 0.0
    assert scores[7] == pytest.approx((0.6 * -0.5 - 0.6) / 2)
