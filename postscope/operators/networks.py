"""Networks that the posts form: conversations by reply links and accounts by mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscope.functions.time import epoch_to_timestamp
from postscope.operators.communities import communities
from postscope.operators.graph import components
from postscope.sources.tables import Steps, stored

#: Share of an account's influence that it passes on to the accounts it mentions.
DAMPING = 0.85
#: Largest relative error of an influence, before they are scaled to sum to 1.
TOLERANCE = 2e-7
#: Rounds that run as one job between two written tables.
ROUNDS_PER_TABLE = 6


def reply_threads(tweets: DataFrame) -> DataFrame:
    """Posts linked by replies, directly or through others: one row per thread of at least two posts.

    A missing post still links its answers but is not counted. Rows of the same post id are one post.
    """
    links = tweets.select(F.col("id").alias("a"), F.col("in_reply_to_status_id").alias("b")).where("b IS NOT NULL")
    posts = tweets.select("id", "user_id", "created_at").join(components(links), "id")
    threads = posts.groupBy("component").agg(
        F.min("id").alias("thread_id"),
        F.count_distinct("id").alias("posts"),
        F.count_distinct("user_id").alias("accounts"),
        epoch_to_timestamp(F.min("created_at")).alias("first_at"),
        epoch_to_timestamp(F.max("created_at")).alias("last_at"),
    )
    return threads.where("posts > 1").drop("component")


def _mention_counts(tweets: DataFrame) -> DataFrame:
    """(user_id, mentioned, n): how often an account mentions each other account."""
    mentions = tweets.select("user_id", F.explode("entities.user_mentions.id").alias("mentioned"))
    return mentions.where("mentioned <> user_id").groupBy("user_id", "mentioned").agg(F.count(F.lit(1)).alias("n"))


def _mention_shares(tweets: DataFrame) -> DataFrame:
    """(user_id, mentioned, share): how an account's mentions of others are divided, times the damping."""
    counts = _mention_counts(tweets)
    totals = counts.groupBy("user_id").agg(F.sum("n").alias("total"))
    return counts.join(totals, "user_id").select("user_id", "mentioned", (F.col("n") / F.col("total") * DAMPING).alias("share"))


def account_influence(tweets: DataFrame) -> DataFrame:
    """(user_id, screen_name, influence) of every account that posts or is mentioned; influences sum to 1.

    An account has the weight 1 plus the damped shares of the weights of those who mention it. Accounts
    that mention nobody pass their weight to all alike, which only scales the result. Weights grow from
    round to round. Once no weight grows by more than ``TOLERANCE``, all that later rounds could add is at
    most that share of each weight.
    """
    mentioned = tweets.select(F.explode("entities.user_mentions").alias("m")).select(F.col("m.id").alias("user_id"), "m.screen_name")
    named = tweets.select("user_id", "screen_name").unionByName(mentioned).where("user_id IS NOT NULL")
    accounts = stored(named.groupBy("user_id").agg(F.min("screen_name").alias("screen_name")), "accounts")
    shares = stored(_mention_shares(tweets), "mention-shares")

    start = accounts.select("user_id", F.lit(1.0).alias("weight"), F.lit(0.0).alias("growth"))
    weights, growth = start.withColumn("growth", F.lit(1.0)), 1.0
    steps = Steps(tweets.sparkSession, "influence")
    while growth > TOLERANCE:
        for _ in range(ROUNDS_PER_TABLE):
            passed = weights.join(shares, "user_id").select(
                F.col("mentioned").alias("user_id"),
                (F.col("weight") * F.col("share")).alias("weight"),
                (F.col("growth") * F.col("share")).alias("growth"),
            )
            weights = start.unionByName(passed).groupBy("user_id").agg(F.sum("weight").alias("weight"), F.sum("growth").alias("growth"))
        weights = steps.store(weights)
        growth, total = weights.agg(F.coalesce(F.max("growth"), F.lit(0.0)), F.sum("weight")).first()
    return accounts.join(weights, "user_id").select("user_id", "screen_name", (F.col("weight") / F.lit(total)).alias("influence"))


def account_communities(tweets: DataFrame) -> DataFrame:
    """(user_id, community) of every account that posts or is mentioned: who mentions each other more than others.

    A community is named after its smallest ``user_id``. Two accounts are linked as often as they mention each
    other; accounts without links are communities of their own.
    """
    pair = F.least("user_id", "mentioned").alias("a"), F.greatest("user_id", "mentioned").alias("b")
    found = communities(_mention_counts(tweets).groupBy(*pair).agg(F.sum("n").alias("weight")))
    mentioned = tweets.select(F.explode("entities.user_mentions.id").alias("user_id"))
    accounts = tweets.select("user_id").unionByName(mentioned).where("user_id IS NOT NULL").distinct()
    named = accounts.join(found.withColumnRenamed("id", "user_id"), "user_id", "left")
    return named.select("user_id", F.coalesce("community", "user_id").alias("community"))
