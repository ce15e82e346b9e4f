"""Column summaries and equal-width histograms.

``describe`` computes exact interpolated quartiles without holding a column in one buffer:
each column's distinct values are counted (combined map-side), globally sorted by range
partitioning, and per-partition totals tell which partitions hold the wanted ranks (at most 6 per
column). Only those are read again (see ``ordering``).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscope.operators.ordering import rows_at_ranks, with_positions
from postscope.sources.tables import stored

STATS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")
QUANTILES = (0.25, 0.5, 0.75)
BINS = 10


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    items = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
    )
    return df.select(F.inline(items))


def _moments(values: DataFrame) -> DataFrame:
    v = F.col("value")
    return values.groupBy("column_name").agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def _first_ranks(counts: dict[str, int]) -> dict[str, int]:
    """Where each column's values start when all are sorted by column name and value."""
    names = sorted(counts, key=str.encode)
    return dict(zip(names, accumulate((counts[c] for c in names), initial=0)))


def _exact_quantiles(values: DataFrame, counts: dict[str, int]) -> dict[tuple[str, str], float]:
    """{(column_name, stat): value} for the interpolated 25%, 50% and 75% points."""
    distinct = values.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("w")
    )
    wanted = {}
    for column, start in _first_ranks(counts).items():
        for q in QUANTILES:
            below, share = divmod((counts[column] - 1) * q, 1)
            ranks = start + int(below), start + min(int(below) + 1, counts[column] - 1)
            wanted[column, f"{int(q * 100)}%"] = *ranks, share
    ranks = [r for low, high, _ in wanted.values() for r in (low, high)]
    found = rows_at_ranks(distinct, [F.col("column_name"), F.col("value")], "w", ranks)
    return {
        key: found[low]["value"] + (found[high]["value"] - found[low]["value"]) * share
        for key, (low, high, share) in wanted.items()
    }


def _summary_table(spark, columns: Sequence[str], values: dict[tuple[str, str], float | None]) -> DataFrame:
    rows = [(c, s, values.get((c, s))) for c in columns for s in STATS]
    return spark.createDataFrame(rows, "column_name string, stat string, value double")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, std (sample), min, exact interpolated 25/50/75% and max per column, NULLs skipped.

    The long (column, value) table is kept (memory, spilling to disk) for its two uses: one
    aggregation for the moments and the distributed rank selection for the quartiles. Only the
    summary itself (8 values per column) reaches the driver.
    """
    spark = df.sparkSession
    values = _long_values(df, columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        moments = {r["column_name"]: r for r in _moments(values).collect()}
        summary: dict[tuple[str, str], float | None] = {}
        for c in columns:
            m = moments.get(c)
            summary[(c, "count")] = float(m["count"]) if m else 0.0
            for stat in ("mean", "std", "min", "max"):
                summary[(c, stat)] = None if m is None or m[stat] is None else float(m[stat])
        counts = {c: int(m["count"]) for c, m in moments.items() if m["count"]}
        summary.update(_exact_quantiles(values, counts))
    finally:
        values.unpersist()
    return _summary_table(spark, columns, summary)


def describe_approx(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """As ``describe`` but quartiles from ``percentile_approx`` (rank error <= 1/accuracy), one pass."""
    spark = df.sparkSession
    values = _long_values(df, columns)
    v = F.col("value")
    rows = values.groupBy("column_name").agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.percentile_approx(v, list(QUANTILES), accuracy).alias("qs"),
    ).collect()
    found = {r["column_name"]: r for r in rows}
    summary: dict[tuple[str, str], float | None] = {}
    for c in columns:
        m = found.get(c)
        summary[(c, "count")] = float(m["count"]) if m else 0.0
        for stat in ("mean", "std", "min", "max"):
            summary[(c, stat)] = None if m is None or m[stat] is None else float(m[stat])
        for i, q in enumerate(QUANTILES):
            qs = None if m is None else m["qs"]
            summary[(c, f"{int(q * 100)}%")] = None if not qs or qs[i] is None else float(qs[i])
    return _summary_table(spark, columns, summary)


# --- histograms -------------------------------------------------------------------------


def bin_index(v, lo0, width, bins: int = BINS):
    """1-based bin of ``v`` for edges lo0 + i * width: lo_i <= v < hi_i, the top edge in the last bin."""
    guess = F.floor((v - lo0) / width).cast("int") + 1
    guess = F.least(F.greatest(guess, F.lit(1)), F.lit(bins))
    lower = lo0 + (guess - 1) * width
    upper = lo0 + guess * width
    fixed = F.when(v < lower, guess - 1).when(v >= upper, guess + 1).otherwise(guess)
    return F.least(F.greatest(fixed, F.lit(1)), F.lit(bins))


def _edges(lo_c, hi_c):
    same = lo_c == hi_c
    lo0 = F.when(same, lo_c - 0.5).otherwise(lo_c)
    hi0 = F.when(same, hi_c + 0.5).otherwise(hi_c)
    return lo0, hi0


def histogram(df: DataFrame, value_col: str, bins: int = BINS) -> DataFrame:
    """Equal-width bins over the observed range: (bin, lo, hi, cnt), empty bins included.

    The range is two scalars computed first; binning is then a narrow expression and the counts
    a map-side-combined aggregation. A constant column is widened by 0.5 each way.
    """
    spark = df.sparkSession
    v = F.col(value_col).cast("double")
    row = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if row is None or row["lo"] is None:
        return edges.select("bin", F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"), F.lit(0).cast("long").alias("cnt"))
    lo, hi = float(row["lo"]), float(row["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    counts = (
        df.where(v.isNotNull())
        .select(bin_index(v, F.lit(lo), F.lit(width), bins).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    return edges.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
        F.coalesce("cnt", F.lit(0).cast("long")).alias("cnt"),
    )


def histogram_by(df: DataFrame, group_col: str, value_col: str, bins: int = BINS) -> DataFrame:
    """``histogram`` per group, each group binned over its own range.

    Equal values of a group are counted first, so a group with most of the rows joins its range as a few
    distinct values.
    """
    v = F.col("_v")
    values = df.select(group_col, F.col(value_col).cast("double").alias("_v")).where(v.isNotNull())
    values = values.groupBy(group_col, "_v").agg(F.count(F.lit(1)).alias("_n"))
    ranges = values.groupBy(group_col).agg(F.min(v).alias("lo_c"), F.max(v).alias("hi_c"))
    lo0, hi0 = _edges(F.col("lo_c"), F.col("hi_c"))
    ranges = ranges.select(group_col, lo0.alias("lo0"), ((hi0 - lo0) / bins).alias("width"))
    counts = (
        values.join(ranges, group_col)
        .select(group_col, "_n", bin_index(v, F.col("lo0"), F.col("width"), bins).alias("bin"))
        .groupBy(group_col, "bin")
        .agg(F.sum("_n").alias("cnt"))
    )
    grid = ranges.select(group_col, "lo0", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, [group_col, "bin"], "left").select(
        group_col,
        "bin",
        (F.col("lo0") + (F.col("bin") - 1) * F.col("width")).alias("lo"),
        (F.col("lo0") + F.col("bin") * F.col("width")).alias("hi"),
        F.coalesce("cnt", F.lit(0).cast("long")).alias("cnt"),
    )


# --- rank-based summaries of one column ---------------------------------------------------


def values_at_ranks(df: DataFrame, value_col: str, ranks: Sequence[int]) -> dict[int, object]:
    """The values at the given 0-based ranks of the ascending non-NULL values (missing ranks absent)."""
    values = df.select(F.col(value_col).alias("value")).where(F.col("value").isNotNull())
    distinct = values.groupBy("value").agg(F.count(F.lit(1)).alias("w"))
    return {rank: row["value"] for rank, row in rows_at_ranks(distinct, [F.col("value")], "w", ranks).items()}


def value_at_offset(df: DataFrame, value_col: str, offset: int):
    """The value at 0-based ``offset`` of the ascending values, or None past the end."""
    return values_at_ranks(df, value_col, [offset]).get(int(offset))


def quartile_ends(n: int) -> list[tuple[str, int]]:
    """(label, 0-based rank) of the last value of each of four ordered buckets of n values.

    Buckets differ in size by at most one, earlier ones larger (as ``ntile(4)``); bucket q ends at
    1-based rank q*floor(n/4)+min(q, n mod 4). Empty buckets give no entry.
    """
    out = []
    for q in (1, 2, 3, 4):
        size = n // 4 + (1 if q <= n % 4 else 0)
        if size > 0:
            out.append((f"P{25 * q}", q * (n // 4) + min(q, n % 4) - 1))
    return out


def ntile_buckets(df: DataFrame, order_col: str, buckets: int = 4, name: str = "bucket") -> DataFrame:
    """``df`` plus the ``ntile(buckets)`` bucket of each row in ascending ``order_col`` order.

    Positions come from the distributed global order; the bucket follows from the position and
    the row count, so no window holds the whole table.
    """
    n = df.count()
    ranked = with_positions(df, [F.col(order_col).asc_nulls_first()], "_nt_pos")
    size, extra = n // buckets, n % buckets
    big = (size + 1) * extra  # rows held by the larger leading buckets
    pos = F.col("_nt_pos") - 1
    bucket = F.when(pos < big, pos / (size + 1)).otherwise(F.lit(extra) + (pos - big) / F.lit(max(size, 1)))
    return ranked.select(*[F.col(c) for c in df.columns], (F.floor(bucket) + 1).cast("int").alias(name))


def descriptive_stats(df: DataFrame, *columns: str) -> DataFrame:
    """(column_name, stat, value) with COUNT, MEAN, MEDIAN, MODE, MIN, MAX and P25..P100 of integer columns.

    Works on tables of any size: the distinct values of all columns are counted once, and the ranked ones
    are picked from their distributed sort. MEAN is exact and truncated toward zero, MEDIAN is at 0-based
    position floor(n/2), and MODE ties go to the smallest value. NULLs are ignored. A column without values
    has COUNT 0, NULL for the next five and no quartile ends.
    """
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("value")) for c in columns])
    values = df.select(F.inline(items)).where("value IS NOT NULL")
    counted = stored(values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("w")), "value-counts")
    exact = F.col("value").cast("decimal(19,0)") * F.col("w").cast("decimal(18,0)")
    basic = counted.groupBy("column_name").agg(
        F.sum("w").alias("n"),
        F.sum(exact).alias("total"),
        F.min_by("value", F.struct(-F.col("w"), "value")).alias("mode"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    found = {r["column_name"]: r for r in basic.collect()}
    starts = _first_ranks({c: r["n"] for c, r in found.items()})
    ranks = {}
    for c, start in starts.items():
        n = found[c]["n"]
        ranks |= {(c, "MEDIAN"): start + n // 2} | {(c, label): start + rank for label, rank in quartile_ends(n)}
    picked = rows_at_ranks(counted, [F.col("column_name"), F.col("value")], "w", list(ranks.values()))
    rows = [(c, stat, picked[rank]["value"]) for (c, stat), rank in ranks.items()]
    for c in columns:
        r = found.get(c)
        if r is None:
            rows += [(c, "COUNT", 0), *((c, stat, None) for stat in ("MEAN", "MEDIAN", "MODE", "MIN", "MAX"))]
            continue
        total = int(r["total"])
        mean = abs(total) // r["n"] * (1 if total >= 0 else -1)
        rows += [(c, "COUNT", r["n"]), (c, "MEAN", mean), (c, "MODE", r["mode"]), (c, "MIN", r["low"]), (c, "MAX", r["high"])]
    return df.sparkSession.createDataFrame(rows, "column_name string, stat string, value long")
