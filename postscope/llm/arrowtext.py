"""Helpers for tasks that read texts as Arrow batches: bounded slices and fast word splitting.

The word splitters work on UTF-8 bytes. A 256-byte table maps separators to a space and A-Z to a-z
and leaves bytes of other characters alone, so a whole column is normalised by one ``translate``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_BYTES = bytes([0x20, *range(0x09, 0x0E)])
SLICE_BYTES = 4 << 20


def byte_table(separators: bytes) -> bytes:
    """A ``bytes.translate`` table: separators become spaces, A-Z become a-z."""
    table = bytearray(range(256))
    for upper in range(ord("A"), ord("Z") + 1):
        table[upper] = upper + 32
    for separator in separators:
        table[separator] = 0x20
    return bytes(table)


#: Words are runs of anything but ASCII white space.
SPACED_WORDS = byte_table(SPACE_BYTES)
#: Words are runs of ASCII letters, ASCII digits and all characters beyond ASCII.
ALNUM_WORDS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def slices(
    batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES, most_rows: int = 1 << 31
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of at most ``most_rows`` whose ``column`` holds about ``most`` bytes (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            stop = min(stop, start + most_rows)
            yield batch.slice(start, stop - start)
            pa.default_memory_pool().release_unused()
            start = stop


def split_words(texts: pa.Array, table: bytes = SPACED_WORDS) -> tuple[np.ndarray, pa.Array]:
    """Words of each text: offsets (one more than texts) into a flat array of words. Null has no words."""
    texts = pa.array(pc.fill_null(texts, "")) if texts.null_count else texts
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    _, offsets, values = texts.buffers()
    n = len(texts)
    if n == 0 or values is None:
        return np.zeros(n + 1, np.int64), pa.array([], pa.large_string())
    low, high = np.frombuffer(offsets, np.int64)[[texts.offset, texts.offset + n]]
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1] - low
    data = pa.py_buffer(values[low:high].to_pybytes().translate(table))
    clean = pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(starts.tobytes()), data])
    lists = pc.ascii_split_whitespace(clean)
    words = lists.flatten()
    ends = np.asarray(lists.offsets).astype(np.int64)
    full = pc.greater(pc.binary_length(words), 0)
    kept = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False), dtype=np.int64)])
    return kept[ends - ends[0]], words.filter(full)
