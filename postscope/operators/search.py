"""A stored search index over posts, and ranked retrieval from it.

The index has one row per term and post, sorted by term, so a query reads only the row groups of its terms.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postscope.functions.text import term_tokens
from postscope.operators.prepare import visible_text

#: How fast repeats of a term stop counting, and how much longer posts are held against.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
BEST = 10


@dataclass
class PostIndex:
    """``postings``: term, id, its ``count`` in the post and the post's ``length``; ``sizes``: posts and mean length."""

    postings: DataFrame
    sizes: DataFrame


def term_postings(posts: DataFrame) -> DataFrame:
    """(term, id, count, length) of every term in every post's visible text, sorted by term."""
    terms = posts.select("id", term_tokens(F.lower(visible_text(posts))).alias("terms"))
    rows = terms.select("id", F.size("terms").cast("bigint").alias("length"), F.explode("terms").alias("term"))
    counted = rows.groupBy("term", "id").agg(F.count(F.lit(1)).alias("count"), F.first("length").alias("length"))
    return counted.repartitionByRange("term", "id").sortWithinPartitions("term", "id")


def index_sizes(postings: DataFrame) -> DataFrame:
    """One row: ``posts`` with any term and their ``mean_length`` in terms."""
    posts = postings.groupBy("id").agg(F.first("length").alias("length"))
    return posts.agg(F.count(F.lit(1)).alias("posts"), F.avg("length").alias("mean_length"))


def search(index: PostIndex, queries: Sequence[str], best: int = BEST) -> DataFrame:
    """(query, rank, id, score): the ``best`` posts with any of each query's terms, by summed term weights.

    A term weighs more the fewer posts have it, the more often it stands in the post and the shorter that post is.
    Scores are compared after rounding to nine decimals; ties go to the smaller id.
    """
    spark = index.postings.sparkSession
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    asked = asked.select("query", F.explode(F.array_distinct(term_tokens(F.lower("query")))).alias("term"))
    words = sorted({r.term for r in asked.select("term").collect()})
    sizes = index.sizes.first()
    found = index.postings.where(F.col("term").isin(words))
    holders = {r.term: r.n for r in found.groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()}
    rarity = [(t, math.log(1 + (sizes.posts - n + 0.5) / (n + 0.5))) for t, n in holders.items()]
    weights = asked.join(spark.createDataFrame(rarity, "term string, rarity double"), "term")
    count, length = F.col("count"), F.col("length") / F.lit(sizes.mean_length)
    weight = F.col("rarity") * (SATURATION + 1) * count / (count + SATURATION * ((1 - LENGTH_WEIGHT) + LENGTH_WEIGHT * length))
    scored = found.join(F.broadcast(weights), "term").groupBy("query", "id").agg(F.sum(weight).alias("score"))  # a row per word asked
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.round("score", 9).desc(), "id"))
    return scored.withColumn("rank", rank.cast("int")).where(F.col("rank") <= best).select("query", "rank", "id", "score")
