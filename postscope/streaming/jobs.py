"""Incremental jobs over post files as they arrive.

Each job reads the post files of a folder as a file stream with the declared schema and runs
with ``Trigger.AvailableNow``: it processes every file not yet seen, in as many micro-batches as
needed, and stops. Progress (and aggregation state) lives in a checkpoint folder, so a stopped
or failed run resumes where it left off on the next call, without losing or double-counting a
row. There is no watermark: rows that arrive late are still counted.

* Row-wise jobs (``tweet_core_stream``, ``sentiment_polarity_stream``) append to a Parquet table
  through the file sink, whose commit log makes each micro-batch land exactly once.
* Aggregating jobs keep their counts in the state store and, after each micro-batch, store the
  current totals as a new version (complete output through ``foreachBatch``). Readers take the latest
  complete version, also while the next one is written or after a crash.
* ``trending_hashtags_stream`` keeps no state in the query: each micro-batch is added to the stored
  counts of the version before it, so a re-executed batch counts once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postscope.functions.time import utc_hour
from postscope.operators import interactions
from postscope.operators.prepare import tweet_core, visible_text
from postscope.operators.sentiment import lexicon_maps, sentiment_score
from postscope.session import pin_utc, state_path
from postscope.sources.tables import TWEETS_SCHEMA, read_lexicon, table_path


def read_tweet_stream(spark: SparkSession, folder: str, pattern: str = "tweets*.parquet", max_files: int | None = None) -> DataFrame:
    """Post files, and folders of part files, matching ``pattern`` in ``folder`` as a stream."""
    reader = spark.readStream.schema(TWEETS_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _append(df: DataFrame, out: str, checkpoint: str, name: str) -> None:
    query = (
        df.writeStream.queryName(name)
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def _versions(spark: SparkSession, out: str) -> list[tuple[int, str]]:
    """The complete versions of a result, by the micro-batch that each was written after."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = files.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out}/after-*/_SUCCESS"))
    folders = [status.getPath().getParent() for status in done or []]
    return sorted((int(folder.getName().split("-")[1]), folder.toString()) for folder in folders)


def current_version(spark: SparkSession, out: str, before: int | None = None) -> DataFrame | None:
    """The stored result after the latest micro-batch, or after the latest one ``before`` a given number."""
    found = [path for batch, path in _versions(spark, out) if before is None or batch < before]
    return spark.read.parquet(found[-1]) if found else None


class _Versions:
    """Writes each version of a result to a folder of its own, so readers always find a complete one."""

    def __init__(self, out: str) -> None:
        self.out, self.written = out, []

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        spark, path = df.sparkSession, f"{self.out}/after-{batch_id}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        self.written.append(path)
        if len(self.written) > 2:  # whoever began to read the version before this one can finish
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.written.pop(0))
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        return spark.read.schema(df.schema).parquet(path)


def _each_batch(df: DataFrame, write, mode: str, checkpoint: str, name: str) -> None:
    query = (
        df.writeStream.queryName(name)
        .outputMode(mode)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def _replace_each_batch(df: DataFrame, out: str, checkpoint: str, name: str, finish=None) -> None:
    versions = _Versions(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        if finish is None:
            versions.write(batch, batch_id)
            return
        snapshot = batch.persist()
        try:
            versions.write(finish(snapshot), batch_id)
        finally:
            snapshot.unpersist()

    _each_batch(df, write, "complete", checkpoint, name)


# Part of every default checkpoint location; raise it when a job's state or output layout changes,
# so a new version starts fresh instead of resuming an incompatible checkpoint.
STATE_FORMAT = "3"


def _locations(spark: SparkSession, job: str, folder: str, pattern: str, out: str | None, checkpoint: str | None):
    root = state_path(spark, job, f"{folder.rstrip('/')}/{pattern}#{STATE_FORMAT}")
    out = (out or f"{root}/table").rstrip("/")
    # Progress stays beside the output: a run that finds one finds the other.
    return out, checkpoint or f"{out}_progress"


def ingest_tweet_core(spark, folder, out=None, checkpoint=None, pattern="tweets*.parquet") -> DataFrame:
    """Append arriving posts to the working post table; returns the stored table."""
    pin_utc(spark)
    out, checkpoint = _locations(spark, "tweet_core_stream", folder, pattern, out, checkpoint)
    _append(tweet_core(read_tweet_stream(spark, folder, pattern)), out, checkpoint, "tweet_core_stream")
    return spark.read.parquet(out)


def score_arriving_posts(spark, folder, lexicon: DataFrame, out=None, checkpoint=None, pattern="tweets*.parquet") -> DataFrame:
    """Append (id, sentiment) of arriving posts; the lexicon is fixed for the run."""
    out, checkpoint = _locations(spark, "sentiment_polarity_stream", folder, pattern, out, checkpoint)
    words = lexicon_maps(lexicon)
    if words is None:
        raise ValueError("the lexicon is too large for a stream; score stored posts with sentiment.with_sentiment")
    posts = read_tweet_stream(spark, folder, pattern)
    scored = posts.select("id", sentiment_score(visible_text(posts), words).alias("sentiment"))
    _append(scored, out, checkpoint, "sentiment_polarity_stream")
    return spark.read.parquet(out)


def count_hours(spark, folder, out=None, checkpoint=None, pattern="tweets*.parquet") -> DataFrame:
    """Keep posts per UTC hour of day up to date; returns the stored counts."""
    out, checkpoint = _locations(spark, "tweets_by_hour_stream", folder, pattern, out, checkpoint)
    posts = read_tweet_stream(spark, folder, pattern)
    counts = posts.groupBy(utc_hour(F.col("created_at")).alias("hour")).agg(F.count(F.lit(1)).alias("cnt"))
    _replace_each_batch(counts, out, checkpoint, "tweets_by_hour_stream")
    return current_version(spark, out)


def count_mentions(spark, folder, out=None, checkpoint=None, pattern="tweets*.parquet") -> DataFrame:
    """Keep per-handle mention counts (with the earliest display name) up to date."""
    out, checkpoint = _locations(spark, "mention_counts_stream", folder, pattern, out, checkpoint)
    counts = interactions.mention_counts(read_tweet_stream(spark, folder, pattern))
    _replace_each_batch(counts, out, checkpoint, "mention_counts_stream")
    return current_version(spark, out)


def maintain_profile(spark, folder, out=None, checkpoint=None, pattern="tweets*.parquet") -> DataFrame:
    """Keep the merged account profile up to date.

    One stateful aggregation holds all five count tables (see ``interactions.interaction_totals``);
    after each micro-batch the totals are merged into the profile, with the more-than-5
    thresholds applied to the current totals, and the stored profile is replaced.
    """
    out, checkpoint = _locations(spark, "user_profile_stream", folder, pattern, out, checkpoint)
    totals = interactions.interaction_totals(read_tweet_stream(spark, folder, pattern))

    _replace_each_batch(totals, out, checkpoint, "user_profile_stream", interactions.profile_from_totals)
    return current_version(spark, out)


def rank_hashtags(spark, folder, out=None, checkpoint=None, pattern="tweets*.parquet", max_files=None) -> DataFrame:
    """Keep each day's most used hashtags of the seven days up to it; late posts correct earlier days."""
    out, checkpoint = _locations(spark, "trending_hashtags_stream", folder, pattern, out, checkpoint)
    counts, ranking = _Versions(f"{out}_uses"), _Versions(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        uses = interactions.hashtag_uses_by_day(batch)
        before = current_version(batch.sparkSession, counts.out, before=batch_id)
        if before is not None:
            uses = uses.unionByName(before).groupBy("day", "hashtag").agg(F.sum("uses").alias("uses"))
        ranking.write(interactions.trending_hashtags(counts.write(uses, batch_id)), batch_id)

    _each_batch(read_tweet_stream(spark, folder, pattern, max_files), write, "append", checkpoint, "trending_hashtags_stream")
    return current_version(spark, out)


# --- jobs over a folder of tables --------------------------------------------------------


def tweet_core_stream(spark: SparkSession, base: str) -> DataFrame:
    return ingest_tweet_core(spark, base)


def sentiment_polarity_stream(spark: SparkSession, base: str) -> DataFrame:
    lexicon = read_lexicon(spark, table_path(base, "lexicon"))
    return score_arriving_posts(spark, base, lexicon)


def tweets_by_hour_stream(spark: SparkSession, base: str) -> DataFrame:
    return count_hours(spark, base)


def mention_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    return count_mentions(spark, base)


def user_profile_stream(spark: SparkSession, base: str) -> DataFrame:
    return maintain_profile(spark, base)


def trending_hashtags_stream(spark: SparkSession, base: str) -> DataFrame:
    return rank_hashtags(spark, base)
