"""Join documents whose sets of word n-grams have a Jaccard similarity of 0.8 or more, by prefix trees.

A set of hashed n-grams in a global order is a path from the root of a prefix tree; similar sets share
long stretches of their paths. Sets meet in the subtrees of ``ORDERS`` global orders: in each order a set
belongs to the subtree of its first four n-grams, or three if it is small. Two sets of similarity s share a
given one with probability s ** 4 or more, so a pair at 0.8 misses all of them with probability 5e-8.

Comparisons are exact. A task gets a bounded block of sets, puts them into a prefix tree and walks it with
each query, sharing the overlap of common prefixes and leaving a subtree when the remaining lengths can no
longer reach the threshold.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from postscope.llm.set_links import similar_groups
from postscope.llm.shingles import ODD

WORDS = 5
PERCENT = 80
ORDERS = 32
#: Where a set's third n-gram has a larger hash than this, as in small sets, three make up the key. Sets that
#: share their first three agree on that.
SMALL_SET = np.uint64((1 << 64) // 5)
_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, (2, ORDERS), dtype=np.uint64)


def _subtrees(shingles: np.ndarray) -> np.ndarray:
    """In each global order, a key made of the set's first n-grams. Tiny sets have only equal partners."""
    n = len(shingles)
    if n < 4:
        return np.zeros(0, np.int64)
    keys = []
    at_once = max(1, (1 << 18) // n)
    for i in range(0, ORDERS, at_once):
        mask, factor = _SEEDS[0, i : i + at_once, None], _SEEDS[1, i : i + at_once, None] | np.uint64(1)
        ordered = (shingles[None] ^ mask) * factor
        ordered.partition((2, 3), axis=1)
        own = ordered[:, :3].sum(1, dtype=np.uint64) + np.where(ordered[:, 2] < SMALL_SET, ordered[:, 3], 0).astype(np.uint64)
        keys.append(own + np.arange(i, i + len(ordered), dtype=np.uint64) * ODD)
    return np.concatenate(keys).view(np.int64)


class PrefixTree:
    """Sorted sets as paths from the root. A node's edge holds the n-grams that all sets below it share next.

    Nodes are numbered level by level and kept as arrays, so a query visits one level at a time.
    """

    def __init__(self, paths: list[np.ndarray]) -> None:
        order = sorted(range(len(paths)), key=lambda i: paths[i].astype(">u8").tobytes())
        ordered = [paths[i] for i in order]
        shared = np.zeros(len(paths) + 1, np.int64)  # n-grams that a path shares with the one before it
        for i in range(1, len(paths)):
            n = min(len(ordered[i - 1]), len(ordered[i]))
            apart = np.flatnonzero(ordered[i - 1][:n] != ordered[i][:n])
            shared[i] = apart[0] if len(apart) else n
        sizes = np.array([len(p) for p in ordered], np.int64)
        nodes, edges, self.levels = [], [], [0]
        level = [(0, len(paths), 0, 0)] if paths else []
        while level:
            below = []
            for low, high, depth, parent in level:
                end = int(shared[low + 1 : high].min()) if high - low > 1 else int(sizes[low])
                edges.append(ordered[low][depth:end])
                part = sizes[low:high]
                last = ordered[low][end - 1] if end else np.uint64(0)
                nodes.append((parent, low, high, end, part.min(), part.max(), last))
                if high - low > 1:
                    cuts = [low, *(low + 1 + np.flatnonzero(shared[low + 1 : high] == end)).tolist(), high]
                    below += [(x, y, end, len(nodes) - 1) for x, y in zip(cuts[:-1], cuts[1:])]
            self.levels.append(len(nodes))
            level = below
        self.order = np.array(order, np.int64)
        columns = list(zip(*nodes)) or [()] * 7
        self.parent, self.low, self.high, self.end, self.shortest, self.longest = (np.array(c, np.int64) for c in columns[:6])
        self.last = np.array(columns[6], np.uint64)
        self.first = np.concatenate([[0], np.cumsum([len(e) for e in edges])]).astype(np.int64)
        self.known, self.flat = np.unique(np.concatenate([np.zeros(0, np.uint64), *edges]), return_inverse=True)

    def similar(self, query: np.ndarray, percent: int, skip: np.ndarray) -> np.ndarray:
        """Positions (as given to the tree) of sets similar to ``query``, but for those marked in ``skip``."""
        if skip.all() or not len(query):
            return self.order[:0]
        n = len(query)
        at = np.minimum(np.searchsorted(self.known, query), max(0, len(self.known) - 1))
        held = np.zeros(len(self.known), np.int64)
        held[at[self.known[at] == query]] = 1
        wanted = np.concatenate([[0], np.cumsum(~skip[self.order])])
        common = np.full(len(self.parent), -1, np.int64)  # overlap up to a node's end; -1 where not visited
        found = []
        for a, b in zip(self.levels[:-1], self.levels[1:]):
            nodes = np.arange(a, b)
            nodes = nodes[wanted[self.high[a:b]] > wanted[self.low[a:b]]]
            if a:
                nodes = nodes[common[self.parent[nodes]] >= 0]
            if not len(nodes):
                break
            lengths = self.first[nodes + 1] - self.first[nodes]
            ends = np.cumsum(lengths)
            places = np.arange(ends[-1]) + np.repeat(self.first[nodes] - ends + lengths, lengths)
            hits = np.concatenate([[0], np.cumsum(held[self.flat[places]])])
            overlap = hits[ends] - hits[ends - lengths] + (common[self.parent[nodes]] if a else 0)
            # |x & y| >= p |x | y| needs at least this overlap with the smallest set below a node.
            need = -(-percent * (n + self.shortest[nodes]) // (100 + percent))
            left = np.minimum(n - np.searchsorted(query, self.last[nodes], side="right") * (self.end[nodes] > 0), self.longest[nodes] - self.end[nodes])
            alive = overlap + left >= need
            nodes, overlap = nodes[alive], overlap[alive]
            common[nodes] = overlap
            leaf = self.high[nodes] - self.low[nodes] == 1
            size = self.longest[nodes]
            near = leaf & (100 * overlap >= percent * (n + size - overlap))
            found.append(self.low[nodes[near]])
        return self.order[np.concatenate(found)] if found else self.order[:0]


def _describe(sets: list[np.ndarray]) -> tuple[list[np.ndarray], list[None]]:
    return [_subtrees(s) for s in sets], [None] * len(sets)


def _matcher(percent: int):
    """Members of a block as a prefix tree that queries walk."""

    def build(members: list[dict]):
        tree = PrefixTree([np.frombuffer(m["shingles"], np.uint64) for m in members])
        return lambda query, skip: tree.similar(np.frombuffer(query["shingles"], np.uint64), percent, skip)

    return build


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id") -> DataFrame:
    """Per document: the id, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    Words are runs without ASCII white space, A-Z lower-cased. A document with fewer than ``words`` words has
    one shingle of all of them; null, empty and blank texts have none and stay alone. Documents link when
    their sets' Jaccard similarity is at least ``percent`` / 100. Ids should be unique and not null; rows
    without an id stay alone, and of repeated ids any one text takes part in comparisons.
    """
    return similar_groups(docs, words, _describe, _matcher(percent), id_col)
