"""Group near copies of documents by SuperMinHash signatures, banding and verification.

Every shingle of a text draws its places in the signature as a random permutation, and its value at the k-th
place is k plus a random fraction. A place holds the least value of all shingles. As values grow along the
permutations, the places that are filled first stay as they are, and a text is done once all are filled: after
few draws a shingle, unless the text is short. A text's places are correlated in a way that lowers the variance
of the estimated similarity.

Texts meet where all places of a band agree. Two sets of similarity s share a given band with probability
s ** 4, so a pair at 0.85 misses all of them with probability 2e-8. Where signatures agree well enough, the full
sets decide. Found pairs are joined by union-find within a task, which spares the comparison of sets that are
linked already, and then over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscope.llm.set_links import similar_groups
from postscope.llm.shingles import ODD, mixed

WORDS = 5
PERCENT = 85
BANDS = 24
ROWS = 4
PLACES = BANDS * ROWS
#: Signatures of similar sets agree in fewer places than expected by up to this many standard deviations.
DEVIATIONS = 7
_SEEDS = np.random.default_rng(13).integers(1, 1 << 63, PLACES, dtype=np.uint64)
_AT_ONCE = 1 << 17


def signatures(sets: list[np.ndarray], places: int = PLACES) -> np.ndarray:
    """The SuperMinHash signature of each set (sets x places); of empty sets zeros.

    A place stores the random fraction of its least value. The whole part, the draw that filled it, is not
    needed to compare signatures.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    out = np.zeros((len(sets), places), np.uint32)
    filled = np.zeros((len(sets), places), bool)
    parts = np.append(np.cumsum(sizes) // _AT_ONCE, -1)
    cuts = (np.flatnonzero(parts[1:] != parts[:-1]) + 1).tolist()
    for a, b in zip([0, *cuts[:-1]], cuts):
        shingles, owner, order = np.concatenate(sets[a:b]), np.repeat(np.arange(a, b), sizes[a:b]), None
        for draw in range(places if len(shingles) else 0):
            random = mixed(shingles * ODD + _SEEDS[draw])
            chosen = draw + ((random >> np.uint64(32)) * np.uint64(places - draw) >> np.uint64(32)).astype(np.int64)
            rows = np.arange(len(shingles))
            place = chosen if draw == 0 else order[rows, chosen].astype(np.int64)
            free = ~filled[owner, place]
            own, at, value = owner[free], place[free], random[free].astype(np.uint32)
            out[own, at] = np.iinfo(np.uint32).max
            np.minimum.at(out, (own, at), value)
            filled[own, at] = True
            going = ~filled[a:b].all(1)[owner - a]
            if not going.any():
                break
            if draw == 0:  # most texts that are long are done by now and need no permutation
                shingles, owner, chosen = shingles[going], owner[going], chosen[going]
                order = np.tile(np.arange(places, dtype=np.uint8), (len(shingles), 1))
                order[np.arange(len(shingles)), chosen] = 0
                continue
            order[rows, chosen] = order[:, draw]
            if going.sum() < 0.7 * len(going):
                shingles, owner, order = shingles[going], owner[going], order[going]
    return out


def _describe(sets: list[np.ndarray]) -> tuple[list[np.ndarray], list[bytes]]:
    """The band keys and the signature of each set; empty sets have no keys."""
    found = signatures(sets)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sets), BANDS))
    for row in range(ROWS):
        keys = mixed(keys * ODD + found[:, row::ROWS])
    keys = keys.view(np.int64)
    return [k if len(s) else k[:0] for k, s in zip(keys, sets)], [x.tobytes() for x in found]


def _matcher(percent: int):
    """Members of a block by signature. Verified links join components, whose sets are then not compared again."""
    share = percent / 100
    least = PLACES * share - DEVIATIONS * (PLACES * share * (1 - share)) ** 0.5

    def build(members: list[dict]):
        known = np.stack([np.frombuffer(m["sketch"], np.uint32) for m in members])
        sets = [np.frombuffer(m["shingles"], np.uint64) for m in members]
        parent: dict = {}

        def root(component):
            while (above := parent.get(component, component)) != component:
                parent[component] = component = parent.get(above, above)
            return component

        def similar(query: dict, skip: np.ndarray) -> Iterator[int]:
            own = np.frombuffer(query["shingles"], np.uint64)
            agree = (known == np.frombuffer(query["sketch"], np.uint32)).sum(1)
            agree[skip] = 0
            near = np.flatnonzero(agree >= least)
            for i in near[np.argsort(-agree[near], kind="stable")].tolist():
                a, b = root(query["component"]), root(members[i]["component"])
                if a == b:
                    continue
                both = len(np.intersect1d(own, sets[i], assume_unique=True))
                if 100 * both >= percent * (len(own) + len(sets[i]) - both):
                    parent[a] = b
                    yield i

        return similar

    return build


def near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id") -> DataFrame:
    """Per document: the id, ``n_shingles``, ``component_id`` (the smallest id that links reach) and ``kept``.

    Words are runs without ASCII white space, A-Z lower-cased. A document with fewer than ``words`` words has
    one shingle of all of them; null, empty and blank texts have none and stay alone. Documents link when
    their sets' Jaccard similarity is at least ``percent`` / 100, and the one with the smallest id of each group
    is kept. Ids should be unique and not null; rows without an id stay alone and are kept, and of repeated ids
    any one text takes part in comparisons.
    """
    groups = similar_groups(docs, words, _describe, _matcher(percent), id_col)
    return groups.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
