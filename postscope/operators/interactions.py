"""Per-account interaction counts and the merged account profile.

Counts are plain ``groupBy`` aggregations, so Spark combines them map-side before the shuffle:
a handle that receives a third of all mentions costs one partial row per task, not a hot
partition. Labels are deterministic: the name of a mentioned handle comes from its mention with
the smallest (post id, position), and an author's handle from its post with the smallest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postscope.functions.text import public_handle, reply_handles, retweet_handle
from postscope.functions.time import utc_date, utc_year
from postscope.operators.prepare import filter_null_sentinel

# Handles must be seen more than this many times to enter the public, reply and retweet tables.
HANDLE_THRESHOLD = 5

PROFILE_COLUMNS = (
    "screen_name",
    "name",
    "tweet_count",
    "retweet_count",
    "public_count",
    "mention_count",
    "replies_received",
)


def earliest_label(label: Column, *keys: Column) -> Column:
    """The label of the row with the smallest keys (ties broken by the label itself)."""
    return F.min(F.struct(*keys, label.alias("label"))).getField("label")


def _mentions(tweets: DataFrame, *extra: str) -> DataFrame:
    return tweets.select("id", *extra, F.posexplode("entities.user_mentions").alias("pos", "m"))


def mention_counts(tweets: DataFrame) -> DataFrame:
    """Mentions received per exact handle, labelled with the earliest mention's display name."""
    return (
        _mentions(tweets)
        .groupBy(F.col("m.screen_name").alias("screen_name"))
        .agg(
            earliest_label(F.col("m.name"), F.col("id"), F.col("pos")).alias("name"),
            F.count(F.lit(1)).alias("mention_count"),
        )
        .select("name", "screen_name", "mention_count")
    )


def mention_counts_by_year(tweets: DataFrame) -> DataFrame:
    return (
        _mentions(tweets, "created_at")
        .groupBy(utc_year(F.col("created_at")).alias("year"), F.col("m.screen_name").alias("screen_name"))
        .agg(F.count(F.lit(1)).alias("mention_count"))
    )


def replies_received(tweets: DataFrame) -> DataFrame:
    """Replies per addressee; NULL and the literal string 'null' are not addressees."""
    who = F.col("in_reply_to_screen_name")
    return (
        filter_null_sentinel(tweets, "in_reply_to_screen_name")
        .groupBy(who.alias("screen_name"))
        .agg(F.count(F.lit(1)).alias("replies_received"))
    )


def tweets_per_user(tweets: DataFrame) -> DataFrame:
    """Posts per author account, labelled with the handle of its earliest post."""
    return tweets.groupBy("user_id").agg(
        earliest_label(F.col("screen_name"), F.col("id")).alias("screen_name"),
        F.count(F.lit(1)).alias("tweet_count"),
    ).select("user_id", "screen_name", "tweet_count")


def tweets_per_user_by_year(tweets: DataFrame) -> DataFrame:
    return tweets.groupBy("user_id", utc_year(F.col("created_at")).alias("year")).agg(
        F.count(F.lit(1)).alias("tweet_count")
    )


def value_counts_over(values: DataFrame, value_col: str, count_col: str, threshold: int = 10) -> DataFrame:
    """Distinct values of ``value_col`` seen strictly more than ``threshold`` times."""
    return (
        values.groupBy(value_col)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > threshold)
    )


def public_handles(tweets: DataFrame) -> DataFrame:
    return tweets.where(F.col("text").startswith(".@")).select("id", public_handle(F.col("text")).alias("handle"))


def retweet_handles(tweets: DataFrame) -> DataFrame:
    return tweets.where(F.col("text").startswith("RT @")).select("id", retweet_handle(F.col("text")).alias("handle"))


def reply_handle_lists(tweets: DataFrame) -> DataFrame:
    return tweets.where(F.col("text").startswith("@")).select("id", reply_handles(F.col("text")).alias("handles"))


def public_counts(tweets: DataFrame, threshold: int = HANDLE_THRESHOLD) -> DataFrame:
    handles = public_handles(tweets).select(F.col("handle").alias("screen_name"))
    return value_counts_over(handles, "screen_name", "public_count", threshold)


def retweet_counts(tweets: DataFrame, threshold: int = HANDLE_THRESHOLD) -> DataFrame:
    handles = retweet_handles(tweets).select(F.col("handle").alias("screen_name"))
    return value_counts_over(handles, "screen_name", "retweet_count", threshold)


def reply_handle_counts(tweets: DataFrame, threshold: int = HANDLE_THRESHOLD) -> DataFrame:
    tokens = reply_handle_lists(tweets).select(F.explode("handles").alias("who"))
    return value_counts_over(tokens, "who", "count", threshold)


# --- one pass for all five count tables --------------------------------------------------

KIND_POSTS = "posts"
KIND_PUBLIC = "public"
KIND_RETWEET = "retweet"
KIND_REPLY = "reply"
KIND_MENTION = "mention"


def _contribution(kind: str, handle: Column, pos: Column, label: Column, user: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        user.cast("long").alias("user_id"),
        handle.cast("string").alias("handle"),
        pos.cast("int").alias("pos"),
        label.cast("string").alias("label"),
    )


def contributions(tweets: DataFrame) -> DataFrame:
    """Every post's contributions to the five count tables, as (kind, user_id, handle, id, pos, label).

    A post contributes once to ``posts`` (keyed by author), at most once each to ``public``,
    ``retweet`` and ``reply`` (keyed by handle) and once per mention element. Built with array
    expressions so it is a single narrow transformation of the scan.
    """
    text = F.col("text")
    reply_to = F.col("in_reply_to_screen_name")
    none_long = F.lit(None).cast("long")
    none_str = F.lit(None).cast("string")
    zero = F.lit(0)
    items = F.concat(
        F.array(_contribution(KIND_POSTS, none_str, zero, F.col("screen_name"), F.col("user_id"))),
        F.when(
            text.startswith(".@"),
            F.array(_contribution(KIND_PUBLIC, public_handle(text), zero, none_str, none_long)),
        ).otherwise(F.array()),
        F.when(
            text.startswith("RT @"),
            F.array(_contribution(KIND_RETWEET, retweet_handle(text), zero, none_str, none_long)),
        ).otherwise(F.array()),
        F.when(
            reply_to.isNotNull() & (reply_to != F.lit("null")),
            F.array(_contribution(KIND_REPLY, reply_to, zero, none_str, none_long)),
        ).otherwise(F.array()),
        F.coalesce(
            F.transform(
                F.col("entities.user_mentions"),
                lambda m, i: _contribution(KIND_MENTION, m.getField("screen_name"), i, m.getField("name"), none_long),
            ),
            F.array(),
        ),
    )
    return tweets.select("id", F.inline(items))


def interaction_totals(tweets: DataFrame) -> DataFrame:
    """(kind, user_id, handle, cnt, label): all five count tables in one aggregation."""
    return contributions(tweets).groupBy("kind", "user_id", "handle").agg(
        F.count(F.lit(1)).alias("cnt"),
        earliest_label(F.col("label"), F.col("id"), F.col("pos")).alias("label"),
    )


def profile_from_totals(totals: DataFrame, threshold: int = HANDLE_THRESHOLD) -> DataFrame:
    """Merge the five count tables into the account profile.

    Accounts that posted get the public, reply, retweet and mention counts of their handle. A
    handle that never posted yields one row with a NULL ``screen_name`` per table it appears in.
    """
    kind = F.col("kind")
    posts = totals.where(kind == KIND_POSTS).select(
        F.col("label").alias("p_screen_name"), F.col("cnt").alias("tweet_count")
    )
    public = totals.where((kind == KIND_PUBLIC) & (F.col("cnt") > threshold)).select(
        F.col("handle").alias("pub_handle"), F.col("cnt").alias("public_count")
    )
    replies = totals.where(kind == KIND_REPLY).select(
        F.col("handle").alias("rep_handle"), F.col("cnt").alias("replies_received")
    )
    retweets = totals.where((kind == KIND_RETWEET) & (F.col("cnt") > threshold)).select(
        F.col("handle").alias("rt_handle"), F.col("cnt").alias("retweet_count")
    )
    mentions = totals.where(kind == KIND_MENTION).select(
        F.col("handle").alias("men_handle"), F.col("label").alias("name"), F.col("cnt").alias("mention_count")
    )
    return merge_profile(posts, public, replies, retweets, mentions)


def merge_profile(posts, public, replies, retweets, mentions) -> DataFrame:
    """Posts with the other tables' counts of their handle, then one row per count of unmatched handles.

    The four other tables become one row per handle first, so the posts are joined once and no join
    has a key that is NULL for the handles that never posted.
    """
    tables = [
        public.select(F.col("pub_handle").alias("handle"), "public_count"),
        replies.select(F.col("rep_handle").alias("handle"), "replies_received"),
        retweets.select(F.col("rt_handle").alias("handle"), "retweet_count"),
        mentions.select(F.col("men_handle").alias("handle"), "name", "mention_count"),
    ]
    gathered = tables[0]
    for table in tables[1:]:
        gathered = gathered.unionByName(table, allowMissingColumns=True)
    counts = ["retweet_count", "public_count", "mention_count", "replies_received"]
    gathered = gathered.groupBy("handle").agg(F.max("name").alias("name"), *(F.max(c).alias(c) for c in counts))
    known = posts.select(F.col("p_screen_name").alias("handle")).distinct()
    alone = F.array(
        *(
            F.struct(
                F.when(F.lit(c == "mention_count"), F.col("name")).alias("name"),
                *(F.when(F.lit(c == other), F.col(other)).alias(other) for other in counts),
            )
            for c in counts
        )
    )
    present = F.filter(alone, lambda row: F.coalesce(*(row[c] for c in counts)).isNotNull())
    unmatched = gathered.join(known, "handle", "left_anti").select(F.inline(present))
    matched = posts.join(gathered, posts["p_screen_name"] == gathered["handle"], "left").withColumnRenamed("p_screen_name", "screen_name")
    merged = matched.drop("handle").unionByName(unmatched, allowMissingColumns=True)
    return merged.select("screen_name", "name", "tweet_count", *counts)


def user_profile(tweets: DataFrame, threshold: int = HANDLE_THRESHOLD) -> DataFrame:
    """The per-account profile: posts, times retweeted, public addresses, mentions, replies."""
    return profile_from_totals(interaction_totals(tweets), threshold)


def interaction_edges(tweets: DataFrame) -> DataFrame:
    """Directed counts author -> handle by kind (mention, reply, retweet, public); no threshold."""
    text = F.col("text")
    reply_to = F.col("in_reply_to_screen_name")

    def edge(kind: str, target: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), target.alias("target"))

    mentions = F.coalesce(
        F.transform(F.col("entities.user_mentions"), lambda m: edge(KIND_MENTION, m.getField("screen_name"))),
        F.array(),
    )
    singles = F.array(
        edge(KIND_REPLY, F.when(reply_to != F.lit("null"), reply_to)),
        edge(KIND_RETWEET, retweet_handle(text)),
        edge(KIND_PUBLIC, public_handle(text)),
    )
    edges = F.filter(F.concat(mentions, singles), lambda e: e.getField("target").isNotNull())
    return (
        tweets.select("user_id", F.inline(edges))
        .groupBy("user_id", "kind", "target")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def hashtag_counts(tweets: DataFrame) -> DataFrame:
    """Uses per exact hashtag text across all posts (repeats included), combined map-side."""
    tags = tweets.select(F.explode("entities.hashtags").alias("hashtag"))
    return tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("cnt"))


def hashtag_counts_by_year(tweets: DataFrame) -> DataFrame:
    """Uses per UTC year and exact hashtag text; summed over years they equal ``hashtag_counts``."""
    tags = tweets.select("created_at", F.explode("entities.hashtags").alias("hashtag"))
    return tags.groupBy(utc_year(F.col("created_at")).alias("year"), "hashtag").agg(F.count(F.lit(1)).alias("cnt"))


def hashtag_uses_by_day(tweets: DataFrame) -> DataFrame:
    """(day, hashtag, uses) over all rows, by UTC day."""
    used = tweets.select(utc_date(F.col("created_at")).alias("day"), F.explode("entities.hashtags").alias("hashtag"))
    return used.where("hashtag IS NOT NULL").groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("uses"))


def trending_hashtags(uses: DataFrame, days: int = 7, best: int = 10) -> DataFrame:
    """(day, rank, hashtag, uses): the ``best`` hashtags of the ``days`` up to each day, ties in code-point order."""
    counted = uses.withColumn("day", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    counted = counted.groupBy("day", "hashtag").agg(F.sum("uses").alias("uses"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("uses").desc(), "hashtag")).cast("int")
    return counted.withColumn("rank", rank).where(F.col("rank") <= best).select("day", "rank", "hashtag", "uses")
