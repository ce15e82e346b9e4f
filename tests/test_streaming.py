"""Streaming jobs resume across runs: files arriving later are added once, nothing is lost."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from compare import diff, spark_rows
from postscope.operators import activity, interactions, sentiment
from postscope.sources.tables import read_tweets
from postscope.streaming import jobs as streams


def _split(spark, tables_dir, folder, parts):
    """Write the post table as ``parts`` files by id range; returns a function adding the next one."""
    posts = read_tweets(spark, os.path.join(tables_dir, "tweets.parquet"))
    bounds = posts.approxQuantile("id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    pieces = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("id") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("id") <= edges[i + 1])
        pieces.append(posts.where(cond))
    state = {"next": 0}

    def add():
        i = state["next"]
        staging = tempfile.mkdtemp(prefix="part-", dir=folder + "-staging")
        pieces[i].coalesce(1).write.mode("overwrite").parquet(staging)
        name = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        os.rename(os.path.join(staging, name), os.path.join(folder, f"tweets-{i}.parquet"))
        state["next"] += 1

    return posts, add


def test_counts_and_ingest_survive_restarts(spark, tables_dir):
    root = tempfile.mkdtemp(prefix="stream-")
    folder = os.path.join(root, "in")
    os.makedirs(folder)
    os.makedirs(folder + "-staging")
    posts, add = _split(spark, tables_dir, folder, 3)
    out = {n: os.path.join(root, n) for n in ("core", "hours", "profile", "mentions", "scores")}
    lexicon = spark.createDataFrame(
        [("good", 0.7, None), ("bad", -0.6, None), ("very", None, 1.5)], "word string, polarity double, intensity double"
    )
    ckpt = {n: os.path.join(root, n + "-ckpt") for n in out}
    for _ in range(3):
        add()
        core = streams.ingest_tweet_core(spark, folder, out["core"], ckpt["core"])
        hours = streams.count_hours(spark, folder, out["hours"], ckpt["hours"])
        profile = streams.maintain_profile(spark, folder, out["profile"], ckpt["profile"])
        mentions = streams.count_mentions(spark, folder, out["mentions"], ckpt["mentions"])
        scores = streams.score_arriving_posts(spark, folder, lexicon, out["scores"], ckpt["scores"])
    # A run with no new files changes nothing.
    core = streams.ingest_tweet_core(spark, folder, out["core"], ckpt["core"])
    assert core.count() == posts.count()
    assert diff(spark_rows(hours), spark_rows(activity.tweets_by(posts, "hour"))) == ""
    assert diff(spark_rows(profile), spark_rows(interactions.user_profile(posts))) == ""
    assert diff(spark_rows(mentions), spark_rows(interactions.mention_counts(posts))) == ""
    assert diff(spark_rows(scores), spark_rows(sentiment.sentiment_polarity(posts, lexicon))) == ""


def test_trending_hashtags_count_late_posts_once(spark):
    # Made-up posts: a tag trends for a week, and a late file corrects days that were already ranked.
    folder, out = tempfile.mkdtemp(prefix="stream-"), os.path.join(tempfile.mkdtemp(prefix="stream-"), "ranking")
    files = [
        [(0, ["a", "b", "b"]), (1, ["a", None]), (9, ["c"])],
        [(3, ["a"]), (3, None)],
        [(0, ["b", "b"]), (2, [f"t{i:02}" for i in range(12)])],
    ]
    uses = []
    for number, rows in enumerate(files):
        path = os.path.join(folder, f"tweets-{number}.parquet")
        posts = spark.createDataFrame([(day * 86400 + 5, tags) for day, tags in rows], "created_at long, tags array<string>")
        posts.selectExpr("created_at", "named_struct('hashtags', tags) AS entities").coalesce(1).write.parquet(path)
        uses += [(day, tag) for day, tags in rows for tag in tags or [] if tag]
        ranked = streams.rank_hashtags(spark, folder, out)
        wanted = []
        for day in range(16):
            seen = [tag for on, tag in uses if on <= day < on + 7]
            best = sorted({(-seen.count(tag), tag) for tag in seen})[:10]
            wanted += [(day, rank, tag, -n) for rank, (n, tag) in enumerate(best, 1)]
        found = ranked.select(F.datediff("day", F.lit("1970-01-01").cast("date")), "rank", "hashtag", "uses")
        assert sorted(map(tuple, found.collect())) == wanted
    assert sorted(map(tuple, streams.rank_hashtags(spark, folder, out).collect())) == sorted(map(tuple, ranked.collect()))


def test_readers_find_a_complete_version(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="stream-"), "result")
    assert streams.current_version(spark, out) is None
    versions = streams._Versions(out)
    for batch in range(4):
        versions.write(spark.createDataFrame([(batch,)], "n int"), batch)
    os.makedirs(os.path.join(out, "after-9-unfinished"))
    assert streams.current_version(spark, out).first().n == 3
    assert streams.current_version(spark, out, before=3).first().n == 2
    assert len(os.listdir(out)) == 3
