"""Periods in which a word was used far more than usual, by a model with a calm and a burst state per day.

In a burst a word is expected in twice its usual share of posts. Entering a burst has a price that grows with the number of days,
so that single busy days don't count. The cheapest labelling of all days is found by going through the days on
which the word occurs; what the days between them cost follows from the number of their posts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postscope.functions.text import space_tokens
from postscope.functions.time import utc_date
from postscope.operators.prepare import visible_text

FACTOR = 2.0
#: Savings that differ by less are equal.
EQUAL = 1e-9
_RUNS = pa.schema([("word", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("posts", pa.int64()), ("weight", pa.float64())])


def _better(a: tuple[float, int], b: tuple[float, int]) -> bool:
    """Whether ``a`` saves more than ``b``, or the same with fewer burst days."""
    return a[0] > b[0] + EQUAL or (a[0] > b[0] - EQUAL and a[1] > b[1])


def burst_runs(days: np.ndarray, used: np.ndarray, posts: np.ndarray, before: np.ndarray, share: float, n_days: int) -> list[dict]:
    """Runs of burst days: first and last day number, posts with the word and what the run saves.

    ``days`` are the numbers of the days with the word, ``used`` and ``posts`` the posts with it and all posts on them,
    ``before`` all posts of earlier days.
    """
    if FACTOR * share >= 1:
        return []
    price = math.log(n_days)
    quiet = math.log1p(-share) - math.log1p(-FACTOR * share)  # what a post without the word costs more in a burst
    saved = used * math.log(FACTOR) - (posts - used) * quiet
    between = (before[1:] - before[:-1] - posts[:-1]) * quiet
    # What is saved and how few burst days that takes, when the last day is calm or in a burst, and the runs up to there.
    calm, calm_runs = (0.0, 0), None
    burst, burst_from = (-math.inf, 0), (0, None)
    for i in range(len(days)):
        if _better(burst, calm):  # the burst ends before this day
            calm, calm_runs = burst, (burst_from[0], i - 1, burst_from[1])
        enter = (calm[0] + saved[i] - price, calm[1] - 1)
        stay = (burst[0] + saved[i] - between[i - 1], burst[1] - int(days[i] - days[i - 1])) if i else burst
        if _better(stay, enter):
            burst = stay
        else:
            burst, burst_from = enter, (i, calm_runs)
    chain = (burst_from[0], len(days) - 1, burst_from[1]) if _better(burst, calm) else calm_runs
    runs: list[tuple[int, int]] = []
    while chain is not None:
        runs.append(chain[:2])
        chain = chain[2]
    return [
        {"first": int(days[a]), "last": int(days[b]), "posts": int(used[a : b + 1].sum()), "weight": float(saved[a : b + 1].sum() - between[a:b].sum())}
        for a, b in reversed(runs)
    ]


def _runs_of_words(batches: Iterable[pa.RecordBatch], n_posts: int, n_days: int) -> Iterator[pa.RecordBatch]:
    """The burst runs of each word, from rows (word, number, used, posts, before, total) in order of word and day.

    Only the days of one word are kept from one batch to the next.
    """
    held: list[pa.RecordBatch] = []

    def found(table: pa.Table) -> Iterator[pa.RecordBatch]:
        words = table["word"].combine_chunks()
        changes = np.flatnonzero(pc.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)) + 1
        columns = [table[c].to_numpy() for c in ("number", "used", "posts", "before")]
        totals, rows = table["total"].to_numpy(), []
        for a, b in zip([0, *changes.tolist()], [*changes.tolist(), len(words)]):
            word = words[a].as_py()
            rows += [{"word": word, **run} for run in burst_runs(*(c[a:b] for c in columns), totals[a] / n_posts, n_days)]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _RUNS)

    for batch in batches:
        if not batch.num_rows:
            continue
        words = batch.column("word")
        if held and held[-1].column("word")[-1] != words[0]:
            yield from found(pa.Table.from_batches(held))
            held = []
        last = pc.index(words, words[-1]).as_py()  # where the last word begins, which may go on in the next batch
        if last:
            yield from found(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield from found(pa.Table.from_batches(held))


def word_bursts(posts: DataFrame, stopwords: DataFrame) -> DataFrame:
    """(word, start_day, end_day, posts, weight): every period in which a word was used far more than usual.

    ``posts`` has one row per post; only days with posts count. A word needs ln(days) / ln(2) posts at least to pay
    for a burst, so rarer ones are left out early. Tasks go through the days of their words in order, one row each.
    """
    words = posts.select(utc_date(F.col("created_at")).alias("day"), F.explode(F.array_distinct(space_tokens(visible_text(posts)))).alias("word"))
    used = words.groupBy("word", "day").agg(F.count(F.lit(1)).alias("used")).join(stopwords, F.col("word") == F.col("stopword"), "left_anti")
    # One row per calendar day, numbered in order.
    in_order = Window.orderBy("day")
    days = posts.groupBy(utc_date(F.col("created_at")).alias("day")).agg(F.count(F.lit(1)).alias("posts"))
    days = days.select("day", "posts", F.row_number().over(in_order).cast("bigint").alias("number"), (F.sum("posts").over(in_order) - F.col("posts")).alias("before"))
    n_days, n_posts = days.agg(F.count(F.lit(1)), F.coalesce(F.sum("posts"), F.lit(0))).first()
    all_days = Window.partitionBy("word").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    used = used.withColumn("total", F.sum("used").over(all_days))
    used = used.where(F.col("total") * math.log(FACTOR) > math.log(max(n_days, 1)))
    series = used.join(F.broadcast(days), "day").select("word", "number", "used", "posts", "before", "total")
    series = series.sortWithinPartitions("word", "number")
    found = series.mapInArrow(lambda batches: _runs_of_words(batches, n_posts, n_days), "word string, first bigint, last bigint, posts bigint, weight double")
    first = F.broadcast(days.select(F.col("number").alias("first"), F.col("day").alias("start_day")))
    last = F.broadcast(days.select(F.col("number").alias("last"), F.col("day").alias("end_day")))
    return found.join(first, "first").join(last, "last").select("word", "start_day", "end_day", "posts", "weight")
