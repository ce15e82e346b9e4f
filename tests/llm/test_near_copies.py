"""Near copies against all pairs, and the signatures that find them, on made-up sets and texts."""

from __future__ import annotations

import numpy as np
import pytest

from postscope.llm import near_copies, set_links


def groups(texts, percent=85, words=5):
    """Per document: the size of its set, the smallest id that links reach, and whether it is that one."""
    sets = {}
    for i, text in texts.items():
        own = (text or "").encode().lower().split()
        sets[i] = set(zip(*(own[k:] for k in range(words)))) or ({tuple(own)} if own else set())
    component = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            component[a] = min(component[a], component[b])
    return {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_odd_texts(docs, odd_texts):
    assert found(near_copies.near_copies(docs)) == groups(odd_texts)


@pytest.mark.parametrize("block_shingles", [1 << 19, 200])
def test_chains_and_large_groups_match_all_pairs(spark, monkeypatch, block_shingles):
    monkeypatch.setattr(set_links, "BLOCK_SHINGLES", block_shingles)
    rng = np.random.default_rng(7)
    texts, base = {}, [f"w{i}" for i in range(60)]
    for i in range(60):  # every text changes a word of the one before, so distant ones are unlike
        base[int(rng.integers(60))] = f"new{i}"
        texts[1000 - i] = " ".join(base)
    hub = [f"h{i}" for i in range(80)]
    for i in range(60):  # copies of one text with a change of their own
        own = list(hub)
        own[int(rng.integers(80))] = f"own{i}"
        texts[2000 + i] = " ".join(own)
    texts |= {3000 + i: texts[2000] for i in range(20)}
    texts |= {4000 + i: " ".join(f"s{j}" for j in range(10 + i % 3)) for i in range(9)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    assert found(near_copies.near_copies(rows)) == groups(texts)


def test_null_and_repeated_rows(spark):
    rows = spark.createDataFrame([(None, "a b c"), (None, None), (1, "a b c"), (1, "a b c")], "doc_id bigint, text string")
    result = near_copies.near_copies(rows).collect()
    assert len(result) == 4 and sum(r.kept for r in result) >= 2


def test_no_documents_give_no_rows(no_docs):
    assert near_copies.near_copies(no_docs).count() == 0


def test_agreeing_places_estimate_the_similarity():
    rng = np.random.default_rng(3)
    for n, shared in ((20, 16), (300, 240), (300, 90)):
        estimates = []
        for _ in range(200):
            every = rng.permutation(np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64)))
            half = shared + (len(every) - shared) // 2
            a, b = near_copies.signatures([every[:half], np.concatenate([every[:shared], every[half:]])])
            estimates.append((a == b).mean())
        true = shared / n
        assert np.mean(estimates) == pytest.approx(true, abs=0.02)
        assert np.std(estimates) < 1.05 * (true * (1 - true) / near_copies.PLACES) ** 0.5


def test_signatures_do_not_depend_on_the_other_sets():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64)) for n in (0, 1, 3, 40, 5000, 0, 200_000, 7, 150_000, 2)]
    together = near_copies.signatures(sets)
    assert all((near_copies.signatures([s])[0] == t).all() for s, t in zip(sets, together))
