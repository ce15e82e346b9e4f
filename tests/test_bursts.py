"""Bursts against the cheapest of all labellings of a few made-up days."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from postscope.operators.bursts import _runs_of_words, burst_runs, word_bursts


def cheapest(posts, used):
    n, share = len(posts), sum(used) / sum(posts)
    if 2 * share >= 1:
        return []
    cost = lambda q, i: -(used[i] * math.log(q) + (posts[i] - used[i]) * math.log(1 - q))
    labels = min(
        itertools.product((0, 1), repeat=n),
        key=lambda x: (round(sum(cost(share * (1 + b), i) + (math.log(n) if b and not (i and x[i - 1]) else 0) for i, b in enumerate(x)), 9), sum(x)),
    )
    runs = [[i for i, _ in run] for burst, run in itertools.groupby(enumerate(labels), key=lambda x: x[1]) if burst]
    return [(r[0] + 1, r[-1] + 1, sum(used[i] for i in r), sum(cost(share, i) - cost(2 * share, i) for i in r)) for r in runs]


def test_runs_are_the_cheapest_labelling():
    rng, count = random.Random(1), 0
    for _ in range(600):
        posts = [rng.randint(1, 30) for _ in range(rng.randint(1, 8))]
        used = [min(n, rng.choice([0, 0, 0, 0, 1, 2, rng.randint(0, 20)])) for n in posts]
        if not any(used):
            continue
        days = np.flatnonzero(used)
        before = np.cumsum([0, *posts])[:-1]
        found = burst_runs(days + 1, np.array(used)[days], np.array(posts)[days], before[days], sum(used) / sum(posts), len(posts))
        wanted = cheapest(posts, used)
        assert [(r["first"], r["last"], r["posts"]) for r in found] == [w[:3] for w in wanted]
        assert [r["weight"] for r in found] == pytest.approx([w[3] for w in wanted])
        count += len(wanted)
    assert count > 100


def test_planted_burst_is_found(spark):
    # 60 made-up days of 20 posts; "flood" is said twice a day in the third week and else now and then.
    rows, start = [], 1_400_000_000 - 1_400_000_000 % 86400
    for day in range(60):
        said = 8 if 14 <= day <= 20 else day % 10 == 0
        rows += [(day * 100 + k, start + day * 86400 + k, f"{'Flood' if k < said else 'calm'} flood2 the day") for k in range(20)]
    posts = spark.createDataFrame(rows, "id long, created_at long, text string").selectExpr("*", "array(0L, 100L) AS display_text_range")
    stopwords = spark.createDataFrame([("the",)], "stopword string")
    found = word_bursts(posts, stopwords).collect()
    day = lambda n: dt.datetime.fromtimestamp(start + n * 86400, dt.timezone.utc).date()
    assert [(r.word, r.start_day, r.end_day, r.posts) for r in found] == [("flood", day(14), day(20), 56)]


def test_bursts_of_words_are_found_across_batches():
    # Made-up days of ten posts: "a" bursts on days 3 to 6, "b" on days 8 and 9; tasks read one row per word and day.
    days = np.arange(40)
    rows = []
    for word, burst in (("a", (3, 6)), ("b", (8, 9))):
        used = np.where((days >= burst[0]) & (days <= burst[1]), 9, 1)
        rows += [{"word": word, "number": d + 1, "used": u, "posts": 10, "before": 10 * d, "total": used.sum()} for d, u in zip(days.tolist(), used.tolist())]
    table = pa.Table.from_pylist(rows)
    for size in (1, 7, 40, 80):
        found = [r for b in _runs_of_words(iter(table.to_batches(max_chunksize=size)), 400, 40) for r in b.to_pylist()]
        assert [(r["word"], r["first"], r["last"], r["posts"]) for r in found] == [("a", 4, 7, 36), ("b", 9, 10, 18)]
