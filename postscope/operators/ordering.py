"""Global order with exact row positions, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Here the rows are
range-partitioned and sorted by Spark (``orderBy``), each row is tagged with its partition index
and its index inside the partition in the same pass, and the tagged rows are written to a scratch
table under the shared checkpoint folder. Per-partition sizes (one row per partition, so their
number is bounded by the shuffle partition count) give each partition's offset, and a broadcast
join of those offsets yields global positions. Writing the tagged rows first makes positions
stable: a re-executed task reads the stored tags rather than re-sampling range bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from postscope.session import scratch_path

PART = "_pa_part"
INDEX = "_pa_index"
_LOW_33_BITS = (1 << 33) - 1


def _tagged_sorted_table(df: DataFrame, order: Sequence[Column], purpose: str) -> DataFrame:
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    # The sort samples its input for range bounds and then reads it again. Both passes start
    # from the input's last shuffle, whose files Spark keeps between jobs; callers whose input is
    # costly per row (such as freshly scored posts) persist it themselves.
    tagged = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias(PART),
        # monotonically_increasing_id = partition index << 33 | record number in the partition
        F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_33_BITS)).alias(INDEX),
    )
    tagged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _partition_offsets(table: DataFrame, weight: Column) -> DataFrame:
    sizes = table.groupBy(PART).agg(F.sum(weight).alias("_pa_size"))
    running = F.sum("_pa_size").over(Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, 0))
    return sizes.select(PART, (running - F.col("_pa_size")).alias("_pa_offset"))


def with_positions(df: DataFrame, order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """``df`` plus a 1-based ``position`` in the given total order (rows equal in the order keys
    get distinct consecutive positions)."""
    table = _tagged_sorted_table(df, order, "positions")
    offsets = _partition_offsets(table, F.lit(1))
    return table.join(F.broadcast(offsets), PART).select(
        *[F.col(c) for c in df.columns],
        (F.col("_pa_offset") + F.col(INDEX) + 1).alias(position_col),
    )


def rows_at_ranks(df: DataFrame, order: Sequence[Column], weight_col: str, ranks: Sequence[int]) -> dict[int, Row]:
    """The rows at the given 0-based ranks, where every row fills ``weight_col`` ranks in a row.

    Ranks past the end are absent. The sizes of the range partitions tell which of them hold a wanted
    rank, and only those are read again.
    """
    table = _tagged_sorted_table(df, order, "ranked")
    before, wanted = 0, []
    for part, size in sorted(tuple(r) for r in table.groupBy(PART).agg(F.sum(weight_col)).collect()):
        wanted += [(part, rank - before, rank) for rank in set(ranks) if before <= rank < before + size]
        before += size
    if not wanted:
        return {}
    targets = df.sparkSession.createDataFrame(wanted, f"{PART} int, _pa_inside long, _pa_rank long")
    end = F.sum(weight_col).over(Window.partitionBy(PART).orderBy(INDEX).rowsBetween(Window.unboundedPreceding, 0))
    near = table.where(F.col(PART).isin(sorted({w[0] for w in wanted}))).withColumn("_pa_end", end)
    inside = (F.col("_pa_inside") < F.col("_pa_end")) & (F.col("_pa_inside") >= F.col("_pa_end") - F.col(weight_col))
    return {r["_pa_rank"]: r for r in near.join(F.broadcast(targets), PART).where(inside).collect()}


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in the given order with ranks 1..k.

    ``orderBy().limit(k)`` plans as a distributed top-k (each task keeps k rows), so at most
    ``k`` rows per task ever leave the executors; numbering those k rows is then a bounded window.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def with_latest(events: DataFrame, history: DataFrame, key: str, at: str, tie: str, value: str, before: bool = False) -> DataFrame:
    """``events`` plus ``value`` of the latest row of ``history`` with their ``key``, by ``at`` and then ``tie``.

    The latest row is not after the event, or with ``before`` strictly earlier; without one, or without a key,
    the value is NULL. Both tables are sorted as one by key and time, so a key with a large share of all rows spreads over
    many partitions. What such a key's partitions hand on to the next is one row each.
    """
    row = F.struct(*events.columns)
    first, second = ("event", "known") if before else ("known", "event")  # which side comes first at the same time
    sides = {first: F.lit(0), second: F.lit(1)}
    known = history.where(F.col(key).isNotNull()).select(key, at, sides["known"].alias("side"), F.col(tie).alias("tie"), F.struct(value).alias("known"))
    asked = events.select(key, at, sides["event"].alias("side"), row.alias("event"))
    both = known.unionByName(asked, allowMissingColumns=True)
    table = _tagged_sorted_table(both, [F.col(key), F.col(at), F.col("side"), F.col("tie")], "as-of")
    pieces = table.groupBy(PART, key).agg(F.max_by("known", F.when(F.col("known").isNotNull(), F.col(INDEX))).alias("end"))
    earlier = Window.partitionBy(key).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    handed = pieces.withColumn("handed", F.last("end", ignorenulls=True).over(earlier)).where("handed IS NOT NULL").select(PART, key, "handed")
    so_far = Window.partitionBy(PART, key).orderBy(INDEX).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = table.withColumn("latest", F.last("known", ignorenulls=True).over(so_far)).where("event IS NOT NULL")
    # At most one key of a partition began in an earlier one.
    joined = latest.join(F.broadcast(handed), [PART, key], "left")
    return joined.select("event.*", F.coalesce("latest", "handed")[value].alias(value))
