"""Joins on keys where one key may hold a large share of the rows.

Aggregations absorb hot keys by combining map-side; a join cannot, because every row of a hot
key must meet the matching rows of the other side. Here the few keys that would overload a
partition are found from their counts, the big side's rows of those keys are spread over
several salt buckets by a hash of another column, and the other side's rows of those keys are
replicated once per bucket. The join then runs on (key, salt).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALT = "salt"


def hot_keys(counts: DataFrame, key: str, count_col: str, partitions: int, share: float = 0.25) -> DataFrame:
    """(key, salts) for keys whose count exceeds ``share`` of an average partition.

    At most ``partitions / share`` keys can qualify, so the result is gathered into a small local
    table that joins by broadcast.
    """
    total = counts.agg(F.sum(count_col)).first()[0] or 0
    limit = max(1, int(total / max(partitions, 1) * share))
    salts = F.ceil(F.col(count_col) / F.lit(limit)).cast("int")
    rows = counts.where(F.col(count_col) > limit).select(key, salts.alias("salts")).collect()
    schema = counts.select(key).schema.add("salts", T.IntegerType())
    return counts.sparkSession.createDataFrame([tuple(r) for r in rows], schema)


def salt_rows(df: DataFrame, key: str, hot: DataFrame, spread_by: str) -> DataFrame:
    """``df`` plus ``salt``: 0 for ordinary keys, a hash bucket of ``spread_by`` for hot keys."""
    joined = df.join(F.broadcast(hot), key, "left")
    salt = F.when(F.col("salts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(spread_by), F.col("salts")))
    return joined.select(*[F.col(c) for c in df.columns], salt.cast("int").alias(SALT))


def replicate_rows(df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """``df`` with one row per salt bucket of each hot key (salt 0 for every other key)."""
    joined = df.join(F.broadcast(hot), key, "left")
    buckets = F.when(F.col("salts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("salts") - 1))
    return joined.select(*[F.col(c) for c in df.columns], F.explode(buckets).alias(SALT))


def salted_join(big: DataFrame, small: DataFrame, key: str, hot: DataFrame, spread_by: str, how: str = "inner") -> DataFrame:
    """``big`` joined to ``small`` on ``key`` with hot keys spread over salt buckets."""
    joined = salt_rows(big, key, hot, spread_by).join(replicate_rows(small, key, hot), [key, SALT], how)
    return joined.drop(SALT)
