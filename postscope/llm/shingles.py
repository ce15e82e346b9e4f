"""Sets of hashed word n-grams, the shingles of a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from postscope.llm.arrowtext import split_words

#: An odd number whose multiples spread over all 64 bits.
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on all bits of ``h``."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's word n-grams; of all its words if it has fewer."""
    offsets, flat = split_words(texts)
    coded = flat.dictionary_encode()
    own = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()] or [0], np.uint64)
    hashes = own[coded.indices.to_numpy()] if len(flat) else own[:0]
    grams = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        grams = grams * ODD + hashes[i : i + len(grams)]
    grams = mixed(grams)
    for a, b in zip(offsets[:-1], offsets[1:]):
        if b - a >= words:
            yield np.unique(grams[a : b - words + 1])
        elif b > a:
            whole = np.zeros(1, np.uint64) + np.uint64(b - a)
            for h in hashes[a:b]:
                whole = whole * ODD + h
            yield mixed(whole)
        else:
            yield grams[:0]
