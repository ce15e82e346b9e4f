"""Groups of nodes that are linked more with each other than with others.

A grouping is rated by its modularity: the share of the links' weight inside groups, less the share that
the groups would hold if links were dealt by chance. Nodes move to the neighbouring group where they add
most, some of the nodes at a time. When that no longer helps, every group becomes one node and the search
goes on between the groups. All steps are joins and grouped sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postscope.sources.tables import Steps, stored

#: In how many turns the nodes move in one sweep. Fewer turns are faster, but too many nodes may then crowd
#: into one group at once; a sweep that did not help is therefore tried again in more turns.
TURNS = (4, 8)
#: A sweep that raises the modularity by less did not help.
LEAST_GAIN = 1e-4


def _moved(ties: DataFrame, nodes: DataFrame, twice: int, on_turn: Column) -> DataFrame:
    """``nodes`` after those whose turn it is went to the group where they add most to the modularity."""
    sizes = nodes.groupBy("community").agg(F.sum("total").alias("size"))
    placed = nodes.join(sizes, "community")
    near = ties.where(on_turn).join(placed.select(F.col("id").alias("b"), "community", "size"), "b")
    near = near.groupBy("a", "community", "size").agg(F.sum("weight").alias("shared"))
    own = placed.select(F.col("id").alias("a"), "total", F.col("community").alias("own"), F.col("size").alias("own_size"))
    here = F.col("community") == F.col("own")
    # What a node adds to a group is the weight of its links to the others there, less what chance would give.
    elsewhere = F.struct((F.col("shared") - F.col("total") * (F.col("size") / twice)).alias("gain"), F.col("community").alias("target"))
    choices = near.join(own, "a").groupBy("a", "total", "own_size").agg(
        F.max(F.when(~here, elsewhere)).alias("best"), F.coalesce(F.max(F.when(here, F.col("shared"))), F.lit(0)).alias("kept")
    )
    staying = F.col("kept") - F.col("total") * ((F.col("own_size") - F.col("total")) / twice)
    moves = choices.where(F.col("best.gain") > staying).select(F.col("a").alias("id"), "best.target")
    return nodes.join(moves, "id", "left").select("id", "total", F.coalesce("target", "community").alias("community"))


def _between(ties: DataFrame, nodes: DataFrame) -> DataFrame:
    """The links between different groups, as (a, b, weight) with groups for nodes, not yet summed."""
    first = nodes.select(F.col("id").alias("a"), F.col("community").alias("from"))
    second = nodes.select(F.col("id").alias("b"), F.col("community").alias("to"))
    ends = ties.join(first, "a").join(second, "b").where(F.col("from") != F.col("to"))
    return ends.select(F.col("from").alias("a"), F.col("to").alias("b"), "weight")


def _modularity(ties: DataFrame, nodes: DataFrame, twice: int) -> float:
    cut = _between(ties.where("a < b"), nodes).agg(F.sum("weight")).first()[0] or 0
    sizes = nodes.groupBy("community").agg((F.sum("total") / twice).alias("share"))
    return 1 - 2 * cut / twice - sizes.agg(F.sum(F.col("share") * F.col("share"))).first()[0]


def _settled(ties: DataFrame, nodes: DataFrame, twice: int) -> tuple[DataFrame, bool]:
    """``nodes`` in the best groups that sweeps find, and whether they are better than at the start."""
    start = top = _modularity(ties, nodes, twice)
    kept, sweep = None, 0
    for turns in TURNS:
        while True:
            steps, now = Steps(nodes.sparkSession, "communities"), nodes
            for turn in range(turns):
                now = steps.store(_moved(ties, now, twice, F.pmod(F.xxhash64("a", F.lit(sweep)), F.lit(turns)) == turn))
            sweep += 1
            score = _modularity(ties, now, twice)
            if score < top + LEAST_GAIN:
                steps.clear()
                break
            if kept:
                kept.clear()
            nodes, top, kept = now, score, steps
    return nodes, top > start


def communities(links: DataFrame) -> DataFrame:
    """``id`` and ``community`` (the smallest id in it) for every id in a link.

    ``links`` has the integer columns ``a``, ``b`` and ``weight`` (above 0), with every pair of different ids
    once, in either order. Ids that no chain of links connects are never in one community.
    """
    reverse = links.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight")
    ties = stored(links.select("a", "b", "weight").unionByName(reverse), "community-links")
    nodes = ties.groupBy(F.col("a").alias("id")).agg(F.sum("weight").alias("total"))
    nodes = stored(nodes.withColumn("community", F.col("id")), "community-nodes")
    twice = nodes.agg(F.sum("total")).first()[0]
    members, better = nodes.select("id", "community"), bool(twice)
    while better:
        nodes, better = _settled(ties, nodes, twice)
        if better:
            groups = nodes.select(F.col("id").alias("community"), F.col("community").alias("group"))
            members = stored(members.join(groups, "community").select("id", F.col("group").alias("community")), "community-members")
            ties = stored(_between(ties, nodes).groupBy("a", "b").agg(F.sum("weight").alias("weight")), "community-links")
            nodes = nodes.groupBy(F.col("community").alias("id")).agg(F.sum("total").alias("total"))
            nodes = stored(nodes.withColumn("community", F.col("id")), "community-nodes")
    least = members.groupBy("community").agg(F.min("id").alias("least"))
    return members.join(least, "community").select("id", F.col("least").alias("community"))
