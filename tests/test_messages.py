"""How messages spread, who posts when, and searches, on small made-up posts with expected rows typed in."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from postscope.operators import activity, audience, messages, search
from postscope.operators.ordering import with_latest


def posts(spark, rows):
    """Posts from (id, user_id, screen_name, created_at, text); all of the text is visible."""
    df = spark.createDataFrame(rows, "id long, user_id long, screen_name string, created_at long, text string")
    return df.withColumn("display_text_range", F.array(F.lit(0).cast("long"), F.length("text").cast("long")))


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=lambda r: [(x is not None, x) for x in r])


def test_reposts_find_their_source(spark):
    made = posts(
        spark,
        [
            (1, 7, "ann", 10, "Good morning all, it is a fine day"),
            (2, 7, "ann", 20, " Good morning all, it is a fine day\n"),
            (3, 7, "ann", 20, "Good morning"),
            (4, 8, "Ann", 5, "Good morning all, it is a fine day"),
            (10, 9, "bob", 20, "RT @ann: Good morning all, it is a fine day"),
            (11, 9, "bob", 30, "RT @ann: Good morning all, it is a fine day "),
            (12, 9, "bob", 30, "RT @ann: Good morning all, …"),
            (13, 9, "bob", 30, "RT @ann:Good morning"),
            (14, 9, "bob", 30, "RT @ann: good morning"),
            (15, 9, "bob", 30, "RT @ann no colon"),
            (16, 9, "bob", 30, "RT @ann: "),
            (17, 9, "bob", 30, "RT @ann: …"),
            (18, 9, "bob", 30, "rt @ann: Good morning"),
        ],
    )
    found = {r[0]: r[1:] for r in rows_of(messages.repost_sources(made))}
    assert found == {
        10: (1, 7), 11: (2, 7), 12: (2, 7), 13: (3, 7), 14: (None, None), 15: (None, None), 16: (None, None), 17: (3, 7),
    }


def test_beginnings_of_posts_are_compared_without_their_texts(spark):
    made = posts(spark, [(1, 7, "ann", 10, "Good morning"), (2, 7, "ann", 20, None), (3, 7, "ann", 20, "")])
    found = messages.text_beginnings(made)
    assert found.dtypes == [("start", "bigint"), ("source_id", "bigint")]
    # The whole text and its first 0, 1, 2, 4 and 8 letters.
    assert sorted(r.source_id for r in found.collect()) == [1] * 6 + [3] * 2


def test_latest_rows_are_handed_on_between_partitions(spark):
    # One key holds all rows, so it spreads over several partitions.
    history = spark.createDataFrame([("k", t, t, f"v{t}") for t in range(0, 400, 40)] + [(None, 1, 1, "no key")], "key string, at int, n int, value string")
    events = spark.createDataFrame([("k", t, t) for t in range(-5, 400)] + [("other", 5, 1000), (None, 5, 1001)], "key string, at int, event int")
    for before in (False, True):
        found = {r.event: r.value for r in with_latest(events, history, "key", "at", "n", "value", before=before).collect()}
        wanted = {t: None if t < before else f"v{(t - before) // 40 * 40}" for t in range(400)} | {t: None for t in (*range(-5, 0), 1000, 1001)}
        assert found == wanted


def test_mentions_show_the_handle_of_their_time(spark):
    made = posts(spark, [(1, 7, "old", 10, ""), (2, 7, "new", 20, ""), (3, 8, "bob", 15, ""), (4, 8, "bob", 20, ""), (5, 8, "bob", 5, "")])
    mention = F.struct(F.lit(7).cast("long").alias("id"), F.lit("n").alias("name"), F.lit("shown").alias("screen_name"))
    nobody = F.struct(F.lit(None).cast("long").alias("id"), F.lit("n").alias("name"), F.lit("x").alias("screen_name"))
    made = made.where("user_id = 7").withColumn("entities", F.struct(F.array(mention).alias("user_mentions"))).unionByName(
        made.where("user_id = 8").withColumn("entities", F.struct(F.array(nobody, mention).alias("user_mentions")))
    )
    assert rows_of(messages.handles_at_post(made)) == [
        (1, 0, 7, "shown", "old"), (2, 0, 7, "shown", "new"), (3, 1, 7, "shown", "old"), (4, 1, 7, "shown", "new"), (5, 1, 7, "shown", None),
    ]


def test_phrases_of_several_accounts(spark):
    monday = 4 * 86400  # 1970-01-05
    made = posts(
        spark,
        [
            (1, 1, "a", monday, "Build the new Bridge now"),
            (2, 2, "b", monday + 6 * 86400, "build new bridge NOW build new bridge"),
            (3, 2, "b", monday + 7 * 86400, "build new bridge"),
            (4, 1, "a", monday, "we say it we say it"),
            (5, 3, "c", monday, "RT @a: Build the new Bridge now"),
        ],
    )
    stopwords = spark.createDataFrame([("the",)], "stopword string")
    day = dt.date(1970, 1, 5)
    assert rows_of(messages.talking_points(made, stopwords)) == [(day, "build new bridge", 2, 2), (day, "new bridge now", 2, 2)]


def test_sessions_run_across_midnight(spark):
    day, minute = 86400, 60
    times = {1: [0, 29 * minute, 59 * minute, day - minute, day + 28 * minute, day + 58 * minute], 2: [100, 100]}
    made = posts(spark, [(k, user, "x", at, "") for user, ats in times.items() for k, at in enumerate(ats)])
    found = activity.posting_sessions(made).selectExpr("user_id", "unix_timestamp(started_at)", "unix_timestamp(ended_at)", "posts")
    assert rows_of(found) == [
        (1, 0, 29 * minute, 2), (1, 59 * minute, 59 * minute, 1), (1, day - minute, day + 28 * minute, 2), (1, day + 58 * minute, day + 58 * minute, 1), (2, 100, 100, 2),
    ]


def test_search_ranks_rare_words_and_short_posts_first(spark):
    texts = ["apple pie", "apple apple tart and more words", "plum pie", "Apple", "x", "plum plum"]
    made = posts(spark, [(i, 1, "a", 0, t) for i, t in enumerate(texts)])
    postings = search.term_postings(made)
    index = search.PostIndex(postings, search.index_sizes(postings))
    found = search.search(index, ["pie apple", "Plum", "nothing"]).collect()
    lengths, mean = [2, 6, 2, 1, 0, 2], 13 / 5
    weight = lambda m, f, n: math.log(1 + (5 - m + 0.5) / (m + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * n / mean))
    scores = {
        "pie apple": {0: weight(2, 1, 2) + weight(3, 1, 2), 1: weight(3, 2, 6), 2: weight(2, 1, 2), 3: weight(3, 1, 1)},
        "Plum": {2: weight(2, 1, lengths[2]), 5: weight(2, 2, lengths[5])},
    }
    for query, own in scores.items():
        ranked = sorted((r for r in found if r.query == query), key=lambda r: r["rank"])
        assert [r.id for r in ranked] == sorted(own, key=lambda i: -own[i])
        assert [r.score for r in ranked] == pytest.approx(sorted(own.values(), reverse=True))
    assert len(found) == 6


def test_audiences_add_up_over_months(spark):
    month = 31 * 86400
    rows = [(by, at * month, [1, by]) for at in (0, 1, 2) for by in range(2 + at * 500, 1502 + at * 500)] * 2 + [(1, 0, [1, None])]
    tweets = spark.createDataFrame(rows, "user_id long, created_at long, ids array<long>")
    tweets = tweets.selectExpr("user_id", "created_at", "named_struct('user_mentions', transform(ids, i -> named_struct('id', i))) AS entities")
    sketches = audience.mention_sketches(tweets).persist()
    for span, true in (((None, None), 2500), ((dt.date(1970, 2, 1), None), 2000), ((None, dt.date(1970, 1, 1)), 1500)):
        assert {r.user_id: r.mentioners for r in audience.mentioners(sketches, *span).collect()} == {1: pytest.approx(true, rel=0.05)}
