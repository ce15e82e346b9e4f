"""Declared schemas and Parquet readers/writers.

Every reader applies a declared schema instead of inferring one, so a file with extra columns
still reads (they are ignored) and a column with the wrong type fails at the scan rather than
deep inside a job. Column pruning and filter pushdown reach the Parquet scan because the readers
return plain ``spark.read`` relations.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postscope.session import remove_scratch, scratch_path

MENTION_TYPE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("screen_name", T.StringType()),
    ]
)

ENTITIES_TYPE = T.StructType(
    [
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("media", T.ArrayType(T.StringType())),
        T.StructField("symbols", T.ArrayType(T.StringType())),
        T.StructField("urls", T.ArrayType(T.StringType())),
        T.StructField("user_mentions", T.ArrayType(MENTION_TYPE)),
    ]
)

TWEETS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("created_at", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("display_text_range", T.ArrayType(T.LongType())),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("favorite_count", T.LongType()),
        T.StructField("favorited", T.BooleanType()),
        T.StructField("in_reply_to_screen_name", T.StringType()),
        T.StructField("in_reply_to_status_id", T.LongType()),
        T.StructField("in_reply_to_status_id_str", T.StringType()),
        T.StructField("in_reply_to_user_id", T.LongType()),
        T.StructField("in_reply_to_user_id_str", T.StringType()),
        T.StructField("quoted_status_id", T.LongType()),
        T.StructField("quoted_status_id_str", T.StringType()),
        T.StructField("entities", ENTITIES_TYPE),
    ]
)

TWEET_USER_SCHEMA = T.StructType(
    [
        T.StructField("screen_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("tweet_count", T.LongType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("public_count", T.LongType()),
        T.StructField("mention_count", T.LongType()),
        T.StructField("replies_received", T.LongType()),
    ]
)

STOPWORDS_SCHEMA = T.StructType([T.StructField("stopword", T.StringType())])

LEXICON_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("polarity", T.DoubleType()),
        T.StructField("intensity", T.DoubleType()),
    ]
)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_tweets(spark: SparkSession, path: str) -> DataFrame:
    """The nested post table, one row per stored row, with the declared 17 columns."""
    return _read(spark, path, TWEETS_SCHEMA)


def read_tweet_user(spark: SparkSession, path: str) -> DataFrame:
    """A stored account profile table (the columns ``user_profile`` writes)."""
    return _read(spark, path, TWEET_USER_SCHEMA)


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """The stop-word dictionary, one word per row."""
    return _read(spark, path, STOPWORDS_SCHEMA)


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """The sentiment lexicon: word, polarity (NULL for intensifiers), intensity (NULL otherwise)."""
    return _read(spark, path, LEXICON_SCHEMA)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store a result as Parquet; readers see it only once the write job has committed."""
    df.write.mode(mode).parquet(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back: computed once, with its lineage cut.

    The folder is deleted when the application ends.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Steps:
    """The tables of an iteration, of which only the newest is kept.

    A step may read the table before it, which is deleted once the step is stored.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark, self.purpose = spark, purpose
        self.path: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """``df`` written to the shared checkpoint folder and read back, in place of the table before."""
        path = scratch_path(self.spark, self.purpose)
        df.write.parquet(path)
        self.clear()
        self.path = path
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Delete the newest table."""
        if self.path:
            remove_scratch(self.spark, self.path)
        self.path = None


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """A digest of the files under ``paths`` (names, sizes, modification times).

    Reading only file-system metadata, it tells whether a stored result derived from these
    inputs is still current.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha256()
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        entries = []
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            digest.update(e.encode("utf-8"))
    return digest.hexdigest()[:32]


def spread(df: DataFrame, key: str = "id") -> DataFrame:
    """Hash-spread ``df`` over the cluster when its scan yields fewer partitions than cores.

    A table stored as one large row group is read by a single task however many cores there
    are; spreading it by ``key`` lets the per-row work (text slicing, tokenizing, scoring) run
    in parallel. A scan of many files already has enough partitions and is returned unchanged.
    Projections and filters are still pushed below the exchange into the scan.
    """
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key)
