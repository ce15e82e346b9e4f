"""Activity over time: counts per UTC calendar part, their summary, date range and histogram."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postscope.functions.time import epoch_to_timestamp, utc_date, utc_hour, utc_month, utc_year

GRAINS = ("hour", "month", "year")


def _part(grain: str):
    c = F.col("created_at")
    return {"hour": utc_hour, "month": utc_month, "year": utc_year}[grain](c)


def tweets_by(tweets: DataFrame, grain: str) -> DataFrame:
    """Rows per UTC hour of day, month of year or year (zero-padded strings)."""
    return tweets.groupBy(_part(grain).alias(grain)).agg(F.count(F.lit(1)).alias("cnt"))


def tweets_by_year_month(tweets: DataFrame) -> DataFrame:
    c = F.col("created_at")
    return tweets.groupBy(utc_year(c).alias("year"), utc_month(c).alias("month")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def date_range(tweets: DataFrame) -> DataFrame:
    return tweets.agg(
        epoch_to_timestamp(F.min("created_at")).alias("start_date"),
        epoch_to_timestamp(F.max("created_at")).alias("end_date"),
    )


def calendar_counts(tweets: DataFrame) -> DataFrame:
    """(grain, part, cnt) for all three grains from one scan and one aggregation."""
    parts = F.array(
        *[F.struct(F.lit(g).alias("grain"), _part(g).alias("part")) for g in GRAINS]
    )
    return tweets.select(F.inline(parts)).groupBy("grain", "part").agg(F.count(F.lit(1)).alias("cnt"))


def summarize_counts(counts: DataFrame, group_col: str = "grain", value_col: str = "cnt") -> DataFrame:
    """COUNT, MEAN, MEDIAN, MODE, MIN, MAX and quartile ends P25..P100 of each group's values.

    Meant for count tables keyed by a calendar part: a group holds at most 24 (hours), 12
    (months) or one value per year, so gathering a group's sorted values into one array is
    bounded by the calendar, not by the data.

    MEAN is truncated toward zero; MEDIAN is the value at 0-based position floor(n/2) of the
    ascending values; MODE is the most frequent value, ties to the smallest. Quartile bucket q
    ends at 1-based rank q*floor(n/4)+min(q, n mod 4); empty buckets (n < 4) give no row.
    """
    v = F.col(value_col).cast("long")
    grouped = counts.groupBy(group_col).agg(F.array_sort(F.collect_list(v)).alias("vals"))
    n = F.size("vals")
    vals = F.col("vals")
    total = F.aggregate(vals, F.lit(0).cast("long"), lambda acc, x: acc + x)
    by_freq = F.array_sort(
        F.transform(
            F.array_distinct(vals),
            lambda x: F.struct((-F.size(F.filter(vals, lambda y: y == x))).alias("neg_freq"), x.alias("value")),
        )
    )
    quarter = F.floor(n / 4).cast("int")
    rest = n % 4

    def quartile(q: int):
        end_rank = quarter * q + F.least(F.lit(q), rest)
        size_q = quarter + F.when(F.lit(q) <= rest, 1).otherwise(0)
        return F.when(size_q > 0, F.get(vals, end_rank - 1))

    stats = F.array(
        F.struct(F.lit("COUNT").alias("stat"), n.cast("long").alias("value")),
        F.struct(F.lit("MEAN").alias("stat"), (total / n).cast("long").alias("value")),
        F.struct(F.lit("MEDIAN").alias("stat"), F.get(vals, F.floor(n / 2).cast("int")).alias("value")),
        F.struct(F.lit("MODE").alias("stat"), F.get(by_freq, 0).getField("value").alias("value")),
        F.struct(F.lit("MIN").alias("stat"), F.get(vals, 0).alias("value")),
        F.struct(F.lit("MAX").alias("stat"), F.get(vals, n - 1).alias("value")),
        *[F.struct(F.lit(f"P{25 * q}").alias("stat"), quartile(q).alias("value")) for q in (1, 2, 3, 4)],
    )
    out = grouped.select(group_col, F.inline(stats))
    return out.where(~F.col("stat").startswith("P") | F.col("value").isNotNull())


def activity_report(tweets: DataFrame) -> DataFrame:
    """Summary of post counts per hour of day, month of year and year."""
    return summarize_counts(calendar_counts(tweets)).select(
        "grain", "stat", F.col("value").cast("long").alias("value")
    )


def posting_sessions(posts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(user_id, started_at, ended_at, posts): an account's posts, split where ``gap_minutes`` or more pass between two.

    Sessions are first formed within each day, so an account's posts are dealt over tasks by day. What is then joined
    across midnight are at most so many sessions a day as gaps fit into it. ``posts`` has one row per post.
    """
    gap = gap_minutes * 60
    at, day = F.col("created_at"), utc_date(F.col("created_at")).alias("day")
    in_day = Window.partitionBy("user_id", "day").orderBy("created_at")
    rows = posts.select("user_id", "created_at", day)
    begins = F.coalesce(at - F.lag("created_at").over(in_day) >= gap, F.lit(True)).cast("int")
    parts = rows.withColumn("begins", begins).withColumn("part", F.sum("begins").over(in_day))
    parts = parts.groupBy("user_id", "day", "part").agg(F.min("created_at").alias("start"), F.max("created_at").alias("end"), F.count(F.lit(1)).alias("posts"))
    in_order = Window.partitionBy("user_id").orderBy("start")
    begins = F.coalesce(F.col("start") - F.lag("end").over(in_order) >= gap, F.lit(True)).cast("int")
    sessions = parts.withColumn("begins", begins).withColumn("session", F.sum("begins").over(in_order)).groupBy("user_id", "session")
    return sessions.agg(
        epoch_to_timestamp(F.min("start")).alias("started_at"), epoch_to_timestamp(F.max("end")).alias("ended_at"), F.sum("posts").alias("posts")
    ).drop("session")
