"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscope.sources.tables import Steps


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id that links reach) for every id in a link.

    ``links`` has the columns ``a`` and ``b``. Each step points the larger neighbours, then the smaller
    ones, of every node at its smallest neighbour, until nothing changes. Steps are written to the shared
    checkpoint folder, and only the last one is kept. Nodes of many links are split by adaptive skew joins, since each join has one row
    per node on its other side.
    """
    kind = links.schema["a"].dataType
    steps = Steps(links.sparkSession, "components")

    def step(edges: DataFrame) -> tuple[DataFrame, tuple]:
        table = steps.store(edges.where("a <> b").distinct())
        state = table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return table, tuple(state)

    def pointed(edges: DataFrame) -> DataFrame:
        """Edges with ``least``, the smallest of ``a`` and its neighbours."""
        least = edges.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))
        return edges.join(least, "a")

    larger, smaller = F.greatest("a", "b").cast(kind), F.least("a", "b").cast(kind)
    edges, state = step(links.select(larger.alias("a"), smaller.alias("b")))
    before = None
    while state != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = pointed(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = pointed(large)
        small = small.select("b", "least").unionByName(small.select(F.col("a").alias("b"), "least"))
        before = state
        edges, state = step(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
    own = edges.select("b").distinct().select(F.col("b").alias("id"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(own)
