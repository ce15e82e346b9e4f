"""Reply threads, mention influence and communities on hand-made posts (ids, accounts and handles are made up for the tests)."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from postscope.operators import networks, prepare
from postscope.plans import jobs
from postscope.sources.tables import TWEETS_SCHEMA


def posts(spark, *rows):
    """Posts with the given fields; the other columns are null."""
    return spark.createDataFrame([tuple(r.get(f) for f in TWEETS_SCHEMA.fieldNames()) for r in rows], TWEETS_SCHEMA)


def mentioning(user, *others):
    handles = [{"id": i, "name": None, "screen_name": f"h{i}"} for i in others]
    return {"id": user * 100, "user_id": user, "screen_name": f"h{user}", "entities": {"user_mentions": handles}}


def test_threads_join_through_missing_posts(spark):
    reply = lambda i, to, user=1: {"id": i, "user_id": user, "created_at": i, "in_reply_to_status_id": to}
    rows = [reply(1, None), reply(2, 1, 2), reply(2, 1, 2), reply(3, 2), reply(10, 99), reply(11, 99), reply(20, 98), reply(30, None), reply(40, 40)]
    found = networks.reply_threads(posts(spark, *rows)).selectExpr("thread_id", "posts", "accounts", "unix_seconds(first_at)", "unix_seconds(last_at)")
    assert sorted(tuple(r) for r in found.collect()) == [(1, 3, 2, 1, 3), (10, 2, 1, 10, 11)]
    assert networks.reply_threads(posts(spark)).count() == 0


def test_current_post_is_one_whole_row(spark):
    fetch = lambda i, n, likes, liked, text: {"id": i, "retweet_count": n, "favorite_count": likes, "favorited": liked, "text": text}
    rows = [fetch(1, 5, 9, True, None), fetch(1, 6, 0, False, "b"), fetch(1, 6, 1, False, None), fetch(1, 6, 1, True, "d"), fetch(2, 0, 0, False, "e")]
    found = prepare.current_posts(posts(spark, *rows))
    assert found.columns == TWEETS_SCHEMA.fieldNames()
    assert sorted((r.id, r.text) for r in found.collect()) == [(1, "d"), (2, "e")]


def solved(rows) -> dict[int, float]:
    """Influence from the linear equations themselves."""
    links = Counter((r["user_id"], m["id"]) for r in rows for m in (r["entities"] or {}).get("user_mentions") or [] if m["id"] is not None)
    accounts = sorted({r["user_id"] for r in rows} | {b for _, b in links})
    at = {a: i for i, a in enumerate(accounts)}
    passed = np.zeros((len(accounts), len(accounts)))
    for (a, b), n in links.items():
        if a != b:
            passed[at[b], at[a]] = n
    sums = passed.sum(0)
    passed = np.where(sums > 0, passed / np.where(sums > 0, sums, 1), 1 / len(accounts))
    rates = np.linalg.solve(np.eye(len(accounts)) - 0.85 * passed, np.full(len(accounts), 0.15 / len(accounts)))
    return dict(zip(accounts, rates))


def test_influence_solves_its_equations(spark):
    rows = [mentioning(1, 2, 2, 3), mentioning(2, 1), mentioning(3, 3), mentioning(4, 1, 4, 5, None), mentioning(6)]
    found = {r.user_id: (r.screen_name, r.influence) for r in networks.account_influence(posts(spark, *rows)).collect()}
    assert {a: x for a, (_, x) in found.items()} == pytest.approx(solved(rows), rel=1e-6)
    assert found[5][0] == "h5"
    assert networks.account_influence(posts(spark)).count() == 0


def test_influence_of_stored_posts(spark, tables_dir):
    rows = [r.asDict(True) for r in jobs.scan_tweets(spark, tables_dir).select("user_id", "entities").collect()]
    found = {r.user_id: r.influence for r in jobs.account_influence(spark, tables_dir).collect()}
    assert found == pytest.approx(solved(rows), rel=1e-6)


def modularity(weights: Counter, group: dict[int, int]) -> float:
    """The rating of a grouping, from its definition; ``weights`` has every linked pair once."""
    total, inner, ends = sum(weights.values()), Counter(), Counter()
    for (a, b), w in weights.items():
        inner[group[a]] += w * (group[a] == group[b])
        ends[group[a]] += w
        ends[group[b]] += w
    return sum(inner[g] / total - (t / (2 * total)) ** 2 for g, t in ends.items())


def pair_weights(rows) -> Counter:
    mentions = ((r["user_id"], m["id"]) for r in rows for m in (r["entities"] or {}).get("user_mentions") or [])
    return Counter((min(a, b), max(a, b)) for a, b in mentions if b is not None and a != b)


def groupings(ids: list[int]):
    """Every way to put the ids into groups."""
    if not ids:
        yield {}
        return
    for rest in groupings(ids[1:]):
        for g in {*rest.values(), ids[0]}:
            yield {ids[0]: g, **rest}


def test_communities_come_near_the_best_grouping(spark):
    rows = [mentioning(1, 2, 2, 3), mentioning(2, 3, 2), mentioning(3, 4), mentioning(4, 5, 6), mentioning(5, 6, None), mentioning(6, 7), mentioning(8, 9), mentioning(10)]
    found = {r.user_id: r.community for r in networks.account_communities(posts(spark, *rows, rows[0])).collect()}
    weights = pair_weights([*rows, rows[0]])
    best = max(modularity(weights, g) for g in groupings(list(range(1, 10))))
    assert modularity(weights, found) >= 0.7 * best
    assert found[10] == 10 and found[8] == found[9] == 8
    assert all(c == min(a for a, other in found.items() if other == c) for c in found.values())
    assert networks.account_communities(posts(spark)).count() == 0


def test_planted_communities_are_recovered(spark):
    draw = np.random.default_rng(5)
    group = {a: a // 20 for a in range(120)}
    chance = lambda a, b: 0.4 if group[a] == group[b] else 0.01
    rows = [mentioning(a, *(b for b in group if a != b and draw.random() < chance(a, b))) for a in group]
    found = {r.user_id: r.community for r in networks.account_communities(posts(spark, *rows)).collect()}
    assert found == {a: g * 20 for a, g in group.items()}
