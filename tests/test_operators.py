"""Operators on small hand-built tables with odd rows, checked against brute-force answers."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postscope.operators import activity, interactions, ordering, sentiment, stats
from postscope.sources.tables import TWEETS_SCHEMA


def tweets(spark, rows):
    """Build a post table from partial dicts; every other column is NULL. Made-up posts."""
    full = []
    for r in rows:
        full.append(tuple(r.get(f.name) for f in TWEETS_SCHEMA.fields))
    return spark.createDataFrame(full, TWEETS_SCHEMA)


def post(i, text, user=1, name="u1", created=1451606400, rng=None, reply_to=None, mentions=None):
    return {
        "id": i,
        "user_id": user,
        "screen_name": name,
        "created_at": created,
        "text": text,
        "display_text_range": rng if rng is not None else [0, len(text)],
        "retweet_count": 0,
        "favorite_count": 0,
        "favorited": False,
        "in_reply_to_screen_name": reply_to,
        "entities": None if mentions is None else {"hashtags": [], "media": [], "symbols": [], "urls": [], "user_mentions": mentions},
    }


def test_value_counts_threshold_is_strict(spark):
    df = spark.createDataFrame([("a",)] * 5 + [("b",)] * 6, "v string")
    out = interactions.value_counts_over(df, "v", "n", 5).collect()
    assert [(r.v, r.n) for r in out] == [("b", 6)]


def test_replies_exclude_null_and_the_string_null(spark):
    t = tweets(spark, [post(1, "x", reply_to=None), post(2, "x", reply_to="null"), post(3, "x", reply_to="bob"), post(4, "x", reply_to="NULL")])
    out = sorted((r.screen_name, r.replies_received) for r in interactions.replies_received(t).collect())
    assert out == [("NULL", 1), ("bob", 1)]


def test_profile_gives_null_named_row_per_table(spark):
    # Author 'a' posts; 'z' never posts but is retweeted and mentioned more than five times.
    m = [{"id": 9, "name": "Zed", "screen_name": "z"}]
    rows = [post(i, "RT @z: hi", user=1, name="a", mentions=m) for i in range(1, 8)]
    profile = interactions.user_profile(tweets(spark, rows)).collect()
    assert len(profile) == 3
    named = [r for r in profile if r.screen_name == "a"]
    assert named[0].tweet_count == 7 and named[0].retweet_count is None
    nulls = [r for r in profile if r.screen_name is None]
    assert {(r.retweet_count, r.mention_count) for r in nulls} == {(None, 7), (7, None)}


def test_mention_name_comes_from_earliest_mention(spark):
    rows = [
        post(5, "x", mentions=[{"id": 1, "name": "Late", "screen_name": "h"}]),
        post(2, "x", mentions=[{"id": 1, "name": "B", "screen_name": "k"}, {"id": 1, "name": "Early", "screen_name": "h"}]),
        post(3, "x", mentions=[]),
        post(4, "x", mentions=None),
    ]
    out = {r.screen_name: (r.name, r.mention_count) for r in interactions.mention_counts(tweets(spark, rows)).collect()}
    assert out == {"h": ("Early", 2), "k": ("B", 1)}


def test_calendar_summary(spark):
    counts = spark.createDataFrame([("g", str(i), v) for i, v in enumerate([1, 2, 3, 4])], "grain string, part string, cnt long")
    out = {r.stat: r.value for r in activity.summarize_counts(counts).collect()}
    assert out == {"COUNT": 4, "MEAN": 2, "MEDIAN": 3, "MODE": 1, "MIN": 1, "MAX": 4, "P25": 1, "P50": 2, "P75": 3, "P100": 4}


@pytest.mark.parametrize(
    "values, expected",
    [
        (list(range(1, 11)), {"P25": 3, "P50": 6, "P75": 8, "P100": 10}),
        ([5, 7], {"P25": 5, "P50": 7}),
    ],
)
def test_quartile_ends(spark, values, expected):
    counts = spark.createDataFrame([("g", str(i), v) for i, v in enumerate(values)], "grain string, part string, cnt long")
    out = {r.stat: r.value for r in activity.summarize_counts(counts).collect() if r.stat.startswith("P")}
    assert out == expected


def test_histogram_bins_and_edges(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (1.0,)], "v double")
    out = {r.bin: r.cnt for r in stats.histogram(df, "v").collect()}
    assert out == {1: 1, 2: 0, 3: 0, 4: 0, 5: 0, 6: 1, 7: 0, 8: 0, 9: 0, 10: 1}


def test_histogram_of_constant_column_is_widened(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = sorted(stats.histogram(df, "v").collect())
    assert rows[0].lo == 2.5 and rows[-1].hi == 3.5 and sum(r.cnt for r in rows) == 2


def test_describe_matches_numpy(spark):
    rng = random.Random(7)
    values = [rng.randint(0, 20) for _ in range(200)] + [None, None]
    df = spark.createDataFrame([(v, 1 if v is None else None) for v in values], "a long, b long")
    out = {(r.column_name, r.stat): r.value for r in stats.describe(df, ["a", "b"]).collect()}
    arr = np.array([v for v in values if v is not None], dtype=float)
    for stat, q in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
        assert out[("a", stat)] == pytest.approx(np.quantile(arr, q))
    assert out[("a", "std")] == pytest.approx(arr.std(ddof=1))
    assert out[("b", "count")] == 2 and out[("b", "std")] == 0.0


def test_positions_do_not_depend_on_partitioning(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 5), rng.random()) for _ in range(500)]
    df = spark.createDataFrame(rows, "k long, v double").repartition(7)
    out = ordering.with_positions(df, [F.col("k").desc(), F.col("v").asc()]).collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [(r.k, r.v) for r in sorted(out, key=lambda r: r.position)] == expected
    assert sorted(r.position for r in out) == list(range(1, 501))


def test_sentiment_rules(spark):
    lexicon = spark.createDataFrame(
        [("good", 0.7, None), ("good", 0.5, None), ("very", None, 2.0), ("bad", -0.4, None)],
        "word string, polarity double, intensity double",
    )
    words = sentiment.lexicon_maps(lexicon)
    texts = ["good", "not good", "table", None, "very good", "not very bad", "don't bad", "good bad", "don’t bad"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = [r.s for r in df.select(sentiment.sentiment_score(F.col("t"), words).alias("s")).collect()]
    assert out == [0.6, -0.3, 0.0, 0.0, 1.0, 0.4, 0.2, 0.1, -0.4]


def test_positive_and_negative_partition_the_posts(spark, tables_dir):
    from postscope.plans import jobs

    total = jobs.scan_tweets(spark, tables_dir).count()
    pos = jobs.positive_tweets(spark, tables_dir)
    neg = jobs.negative_tweets(spark, tables_dir)
    assert pos.count() + neg.count() == total
    assert pos.where("sentiment < 0").count() == 0 and neg.where("sentiment >= 0").count() == 0


def test_descriptive_stats_any_size(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, None]], "v long")
    out = {r.stat: r.value for r in stats.descriptive_stats(df, "v").collect()}
    assert out == {"COUNT": 4, "MEAN": 2, "MEDIAN": 3, "MODE": 1, "MIN": 1, "MAX": 4, "P25": 1, "P50": 2, "P75": 3, "P100": 4}


def test_value_at_offset(spark):
    df = spark.createDataFrame([(v,) for v in [5, 1, 3, 3]], "v long")
    assert [stats.value_at_offset(df, "v", k) for k in range(5)] == [1, 3, 3, 5, None]


@pytest.mark.parametrize("n", [1, 3, 4, 10, 23])
def test_ntile_buckets_match_ntile(spark, n):
    rows = [(i, (i * 7) % n) for i in range(n)]
    df = spark.createDataFrame(rows, "k long, v long")
    out = {r.k: r.bucket for r in stats.ntile_buckets(df, "k").collect()}
    size, extra = n // 4, n % 4
    expected = {}
    for pos in range(n):
        expected[pos] = pos // (size + 1) + 1 if pos < (size + 1) * extra else extra + (pos - (size + 1) * extra) // max(size, 1) + 1
    assert out == expected


def test_view_sql(spark):
    from postscope.sources.views import view_sql

    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, s string")
    assert view_sql(df, "pairs", "SELECT s FROM pairs WHERE id > 1").collect()[0].s == "b"


def test_salted_join_equals_plain_join(spark):
    from postscope.operators import skew

    # One key holds most rows of the big side; NULL and unmatched keys are included.
    big = spark.createDataFrame(
        [(i, "hot" if i % 10 else f"k{i % 7}") for i in range(300)] + [(1000, None), (1001, "nomatch")],
        "id long, key string",
    )
    small = spark.createDataFrame([("hot", 1), ("k0", 2), ("k3", 3), ("k3", 4)], "key string, v long")
    counts = big.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    hot = skew.hot_keys(counts, "key", "n", partitions=4)
    assert [r.key for r in hot.collect()] == ["hot"]
    salted = sorted(tuple(r) for r in skew.salted_join(big, small, "key", hot, "id").collect())
    plain = sorted(tuple(r) for r in big.join(small, "key").collect())
    assert salted == plain


def test_approximate_describe_keeps_rank_error_within_one_percent(spark, tables_dir):
    from postscope.plans import jobs

    approx = {(r.column_name, r.stat): r.value for r in jobs.describe_tweets_approx(spark, tables_dir).collect()}
    exact = {(r.column_name, r.stat): r.value for r in jobs.describe_tweets(spark, tables_dir).collect()}
    numeric = jobs._numeric_tweet_columns(spark, tables_dir).collect()
    for column in jobs.TWEET_NUMERIC_COLUMNS:
        values = sorted(float(r[column]) for r in numeric if r[column] is not None)
        n = len(values)
        for stat in ("count", "min", "max"):
            assert approx[(column, stat)] == exact[(column, stat)]
        for stat, p in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
            v = approx[(column, stat)]
            below = sum(1 for x in values if x < v)
            above = sum(1 for x in values if x > v)
            assert below <= (p + 0.01) * n and above <= (1 - p + 0.01) * n
