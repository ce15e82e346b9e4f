"""How many accounts mention an account, from stored summaries that can be combined over any span of months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscope.functions.time import utc_date

#: Each sketch has at most 2 ** 14 bytes, and its estimate a standard error of 0.8 percent.
SKETCH_BITS = 14


def mention_sketches(tweets: DataFrame) -> DataFrame:
    """(month, user_id, sketch): who mentioned each account in each UTC month, itself left out."""
    mentions = tweets.select(F.col("user_id").alias("by"), "created_at", F.explode("entities.user_mentions.id").alias("user_id"))
    month = F.trunc(utc_date(F.col("created_at")), "month").alias("month")
    pairs = mentions.where("by <> user_id").select(month, "user_id", "by").distinct()
    return pairs.groupBy("month", "user_id").agg(F.hll_sketch_agg("by", SKETCH_BITS).alias("sketch"))


def mentioners(sketches: DataFrame, first_month: dt.date | None = None, last_month: dt.date | None = None) -> DataFrame:
    """(user_id, mentioners): the estimated number of accounts that mentioned each account in these months, both included."""
    if first_month is not None:
        sketches = sketches.where(F.col("month") >= F.lit(first_month.replace(day=1)))
    if last_month is not None:
        sketches = sketches.where(F.col("month") <= F.lit(last_month))
    return sketches.groupBy("user_id").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("mentioners"))
