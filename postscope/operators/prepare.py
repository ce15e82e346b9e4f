"""From the raw nested post table to the working post table and its projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from postscope.functions.text import display_text, range_start, range_stop
from postscope.functions.time import epoch_to_timestamp, year_bounds
from postscope.sources.tables import TWEETS_SCHEMA

REFERENCE_IDS = ("in_reply_to_status_id", "in_reply_to_user_id", "quoted_status_id")

CORE_COLUMNS = (
    "id",
    "user_id",
    "screen_name",
    "created_at",
    "favorite_count",
    "favorited",
    "retweet_count",
    "full_text",
    "text_start",
    "text_stop",
    "just_text",
    "in_reply_to_screen_name",
    "in_reply_to_status_id",
    "in_reply_to_status_id_str",
    "in_reply_to_user_id",
    "in_reply_to_user_id_str",
    "quoted_status_id",
    "quoted_status_id_str",
)


def visible_text(tweets: DataFrame):
    """The visible-text column of a raw post table."""
    rng = F.col("display_text_range")
    return display_text(F.col("text"), range_start(rng), range_stop(rng))


def normalized_id_columns() -> list:
    """Exact ids with their decimal text twins (NULL twin for a NULL id)."""
    cols = []
    for name in REFERENCE_IDS:
        cols.append(F.col(name))
        cols.append(F.col(name).cast("string").alias(f"{name}_str"))
    return cols


def tweet_core(tweets: DataFrame) -> DataFrame:
    """The working post table: UTC timestamp, visible text, split range and normalised ids."""
    rng = F.col("display_text_range")
    return tweets.select(
        "id",
        "user_id",
        "screen_name",
        epoch_to_timestamp(F.col("created_at")).alias("created_at"),
        "favorite_count",
        "favorited",
        "retweet_count",
        F.col("text").alias("full_text"),
        range_start(rng).alias("text_start"),
        range_stop(rng).alias("text_stop"),
        visible_text(tweets).alias("just_text"),
        "in_reply_to_screen_name",
        *normalized_id_columns(),
    )


def normalize_ids(tweets: DataFrame) -> DataFrame:
    """The reply and quote ids as exact longs and their twins as plain decimal text."""
    return tweets.select("id", *normalized_id_columns())


def display_range_split(tweets: DataFrame) -> DataFrame:
    rng = F.col("display_text_range")
    return tweets.select("id", range_start(rng).alias("text_start"), range_stop(rng).alias("text_stop"))


def display_texts(tweets: DataFrame) -> DataFrame:
    return tweets.select("id", visible_text(tweets).alias("just_text"))


def entities_flatten(tweets: DataFrame) -> DataFrame:
    """The five entity lists lifted to columns (nested-field pruning reads only these)."""
    return tweets.select(
        "id",
        *[F.col(f"entities.{f}").alias(f) for f in ("hashtags", "media", "symbols", "urls", "user_mentions")],
    )


def mention_arrays(tweets: DataFrame) -> DataFrame:
    """Posts with at least one mention, as three parallel arrays of ids, names and handles."""
    m = F.col("entities.user_mentions")
    return tweets.where(F.size(m) > 0).select(
        "id",
        m.getField("id").alias("mention_ids"),
        m.getField("name").alias("names"),
        m.getField("screen_name").alias("screen_names"),
    )


def explode_mentions(tweets: DataFrame) -> DataFrame:
    """One row per mention element with its 0-based position in the post."""
    return tweets.select("id", F.posexplode("entities.user_mentions").alias("pos", "m")).select(
        "id",
        "pos",
        F.col("m.id").alias("mention_id"),
        F.col("m.name").alias("name"),
        F.col("m.screen_name").alias("screen_name"),
    )


def filter_null_sentinel(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is neither NULL nor the literal string 'null' ('NULL' is kept)."""
    return df.where(F.col(column) != F.lit("null"))


def current_posts(tweets: DataFrame) -> DataFrame:
    """One whole row per post id: the latest fetch, which has the highest counts.

    Ties in ``retweet_count`` go to the higher ``favorite_count``, then to a liked post.
    """
    row = F.struct(*tweets.columns)
    latest = F.max_by(row, F.struct("retweet_count", "favorite_count", "favorited"))
    return tweets.groupBy("id").agg(latest.alias("post")).select("post.*")


def public_tweets(tweets: DataFrame) -> DataFrame:
    """Posts whose text starts with '.@' (made public on purpose)."""
    return tweets.where(F.col("text").startswith(".@")).select("id", F.col("text").alias("full_text"))


def tweets_in_year(tweets: DataFrame, year: int = 2016) -> DataFrame:
    """Visible texts of one UTC year; the range filter on raw epoch seconds reaches the scan."""
    lo, hi = year_bounds(year)
    c = F.col("created_at")
    return tweets.where((c >= lo) & (c < hi)).select("id", visible_text(tweets).alias("just_text"))


def head_tweets(tweets: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` rows with the smallest id, numbered by id (distributed top-k)."""
    core = tweet_core(tweets).select("id", "screen_name", "created_at", "full_text", "just_text")
    order = [F.col(c).asc_nulls_first() for c in ("id", "screen_name", "created_at", "full_text", "just_text")]
    head = core.orderBy(*order).limit(n)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"),
        "id",
        "screen_name",
        "created_at",
        "full_text",
        "just_text",
    )


def _type_string(field) -> str:
    return field.dataType.simpleString()


def schema_profile(df: DataFrame) -> DataFrame:
    """Per top-level column: its type and the number of rows where it is not NULL (one pass)."""
    fields = list(df.schema.fields)
    counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(_type_string(f)).alias("dtype"),
                F.col(f"c{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows))


def observed_tweet_core(tweets: DataFrame) -> tuple[DataFrame, Observation, Observation]:
    """``tweet_core`` with non-null counts of the input and output columns observed in the same
    pass that consumes it (``Observation`` metrics cost no extra scan)."""
    before = Observation("tweet_core_input")
    after = Observation("tweet_core_output")
    raw = tweets.observe(before, *[F.count(F.col(f.name)).alias(f.name) for f in TWEETS_SCHEMA.fields])
    core = tweet_core(raw)
    core = core.observe(after, *[F.count(F.col(c)).alias(c) for c in CORE_COLUMNS])
    return core, before, after
