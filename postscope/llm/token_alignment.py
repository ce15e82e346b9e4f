"""Align the tokens of two tokenizers, and score links by how often their ids meet in the whole corpus.

Both tokenizers cut the same bytes, so their tokens link where they end at the same byte. An inverted index
holds, for every pair of ids, the documents in which they are linked. Documents are numbered in blocks, and
each block has compressed bitmaps per pair: one of the documents that hold it, and planes with the binary
digits of how many more links than one they have. Bits of several slices of a block are merged before they
are stored; the counts of a pair are the population counts of its bitmaps. Scores travel back to the
documents along the same bitmaps.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from postscope.llm.arrowtext import slices
from postscope.sources.tables import stored

SLICE_BYTES = 1 << 20
#: A block ends once it has so many documents or so many links of distinct pairs and documents.
BLOCK_DOCS = 1 << 15
BLOCK_LINKS = 1 << 21
#: How byte-level BPE vocabularies cut a text before they merge bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass
class Tokenizers:
    """Both encoders, the bytes of their tokens and their ids as text with each possible separator."""

    encode_a: Callable[[str], list[int]]
    encode_b: Callable[[str], list[int]]
    bytes_a: list[bytes]
    bytes_b: list[bytes]
    sizes_a: np.ndarray
    sizes_b: np.ndarray
    names: pa.Array  # of a with "," and with "|", then of b with "," and with ";"


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with: printable ones as they are, others from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _piece_bytes(model, i: int) -> bytes:
    piece = model.id_to_piece(i)
    return bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()


@lru_cache(maxsize=1)
def _tokenizers(path_a: str, path_b: str) -> Tokenizers:
    import sentencepiece
    import tiktoken

    with open(path_a, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    letters = _byte_letters()
    # Ids follow the order of merges, so they are the ranks by which bytes merge.
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
    byte_level = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
    model = sentencepiece.SentencePieceProcessor(model_file=path_b)
    of_id = {i: token for token, i in ranks.items()}
    bytes_a = [of_id.get(i, b"") for i in range(max(of_id) + 1)]
    bytes_b = [_piece_bytes(model, i) for i in range(model.get_piece_size())]
    names = [f"{i}{end}" for n, ends in ((len(bytes_a), ",|"), (len(bytes_b), ",;")) for end in ends for i in range(n)]
    return Tokenizers(
        encode_a=byte_level.encode_ordinary,
        encode_b=lambda text: model.encode(text, num_threads=1),
        bytes_a=bytes_a,
        bytes_b=bytes_b,
        sizes_a=np.array([len(x) for x in bytes_a]),
        sizes_b=np.array([len(x) for x in bytes_b]),
        names=pa.array([n.encode() for n in names], pa.large_binary()),
    )


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and values of lists of ids."""
    array = pa.array(lists, pa.large_list(pa.int64()))
    return array.offsets.to_numpy(), array.values.to_numpy()


def _encoded(tools: Tokenizers, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
    """Ids by both tokenizers; texts whose tokens don't give the text back have none."""
    of_a, of_b = [], []
    for text in texts:
        a = b = []
        if text:
            a, b = tools.encode_a(" " + text), tools.encode_b(text)
            whole = (" " + text).encode()
            if b"".join([tools.bytes_a[i] for i in a]) != whole or b"".join([tools.bytes_b[i] for i in b]) != whole:
                a = b = []
        of_a.append(a)
        of_b.append(b)
    return of_a, of_b


def _aligned(tools: Tokenizers, texts: list[str | None]) -> tuple[dict[str, object], np.ndarray, np.ndarray]:
    """Columns per text, then per link its text and its pair of ids as one number."""
    lists_a, lists_b = _encoded(tools, texts)
    (from_a, a), (from_b, b) = _flat(lists_a), _flat(lists_b)
    ends_a, ends_b = np.cumsum(tools.sizes_a[a]), np.cumsum(tools.sizes_b[b])
    size = int(ends_a[-1]) + 1 if len(ends_a) else 1
    is_end = np.zeros((2, size), bool)
    is_end[0, ends_a] = True
    is_end[1, ends_b] = True
    last_a, last_b = is_end[1, ends_a], is_end[0, ends_b]  # the tokens that end their group
    # Groups in order, a's tokens before b's: where each token goes when both lists are written as one.
    groups_a, groups_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    until_a = np.concatenate([[0], np.flatnonzero(last_a) + 1])
    until_b = np.concatenate([[0], np.flatnonzero(last_b) + 1])
    written = np.empty(len(a) + len(b), np.int64)
    written[np.arange(len(a)) + until_b[groups_a]] = a + last_a * len(tools.bytes_a)
    written[np.arange(len(b)) + until_a[groups_b + 1]] = b + last_b * len(tools.bytes_b) + 2 * len(tools.bytes_a)
    names = tools.names.take(pa.array(written))
    places = np.frombuffer(names.buffers()[1], np.int64)[: len(names) + 1] if len(names) else np.zeros(1, np.int64)
    data = memoryview(names.buffers()[2]) if len(names) else memoryview(b"")
    cuts = places[from_a + from_b].tolist()
    found = np.flatnonzero(last_a)
    text_of = np.searchsorted(from_a, found, side="right") - 1
    links = np.bincount(text_of, minlength=len(texts))
    columns = {
        "n_a": np.diff(from_a),
        "n_b": np.diff(from_b),
        "n_groups": links,
        "groups_sha256": [sha256(data[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(cuts[:-1], cuts[1:])],
    }
    return columns, text_of, a[found] * len(tools.bytes_b) + b[last_b]


def _bitmaps(pairs: np.ndarray, docs: np.ndarray, n_docs: int) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Distinct pairs, their population counts and their bitmaps, from sorted pairs and documents.

    A bitmap is the list of its documents as 16-bit numbers, or plain bits where those are shorter.
    """
    starts = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])) if len(pairs) else np.zeros(0, np.int64)
    counts = np.diff(np.append(starts, len(pairs)))
    plain = 2 * counts > -(-n_docs // 8)
    offsets = np.concatenate([[0], np.cumsum(2 * counts[~plain])]).astype(np.int64)
    data = docs[np.repeat(~plain, counts)].astype("<u2").tobytes()
    yield pairs[starts[~plain]], counts[~plain], pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    bits = []
    for start, count in zip(starts[plain].tolist(), counts[plain].tolist()):
        held = np.zeros(n_docs, bool)
        held[docs[start : start + count]] = True
        bits.append(np.packbits(held).tobytes())
    yield pairs[starts[plain]], counts[plain], pa.array(bits, pa.large_binary())


def _documents_of(counts: np.ndarray, bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every document of every bitmap, the number of the bitmap and the document."""
    listed = pc.binary_length(bitmaps).to_numpy() == 2 * counts
    rows = np.concatenate([np.repeat(np.flatnonzero(listed), counts[listed]), np.repeat(np.flatnonzero(~listed), counts[~listed])])
    docs = [np.frombuffer(b"".join(bitmaps.filter(pa.array(listed)).to_pylist()), "<u2")]
    docs += [np.flatnonzero(np.unpackbits(np.frombuffer(x, np.uint8))) for x in bitmaps.filter(pa.array(~listed)).to_pylist()]
    return rows, np.concatenate(docs).astype(np.int64)


_INDEX = {"pair": pa.int64(), "plane": pa.int64(), "n": pa.int64(), "bits": pa.large_binary()}
_TEXTS = {"at": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups_sha256": pa.string()}


@dataclass
class Alignment:
    """``texts``: the id and counts per document; ``index``: bitmaps per pair, plane and block; ``size_b``: ids of b."""

    texts: DataFrame
    index: DataFrame
    size_b: int

    def pairs(self) -> DataFrame:
        """Per pair of linked ids: ``a``, ``b``, the ``docs`` that hold it and its ``links``."""
        # Plane 0 marks the documents, each with one link; plane k has the digit worth 2 ** (k - 1) of those beyond.
        links = F.col("n") * F.when(F.col("plane") == 0, 1).otherwise(F.expr("shiftleft(1L, cast(plane - 1 AS int))"))
        counted = self.index.groupBy("pair").agg(F.sum(F.when(F.col("plane") == 0, F.col("n"))).alias("docs"), F.sum(links).alias("links"))
        a, b = F.expr(f"pair div {self.size_b}"), F.col("pair") % self.size_b
        return counted.select("pair", a.alias("a"), b.alias("b"), "docs", "links")

    def scores(self) -> DataFrame:
        """Per document: the id and counts, ``n_best`` links to the most frequent partner of their b, ``count_sum``."""
        pairs = stored(self.pairs(), "pair-counts")
        best = pairs.groupBy("b").agg(F.max("links").alias("most"))
        known = pairs.join(best, "b").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))

        def add_up(table: pa.Table) -> pa.Table:
            rows, docs = _documents_of(table["n"].to_numpy(), table["bits"].combine_chunks())
            worth = np.left_shift(1, np.maximum(table["plane"].to_numpy() - 1, 0))
            sums = np.zeros((2, int(docs.max()) + 1), np.int64)
            np.add.at(sums[0], docs, (worth * table["best"].to_numpy())[rows])
            np.add.at(sums[1], docs, (worth * table["links"].to_numpy())[rows])
            at = np.flatnonzero(sums[1])
            block = np.full(len(at), table["block"][0].as_py(), np.int64)
            return pa.table({"block": block, "at": at, "n_best": sums[0, at], "count_sum": sums[1, at]})

        found = self.index.join(known, "pair").select("block", "plane", "n", "bits", "links", "best")
        found = found.groupBy("block").applyInArrow(add_up, "block bigint, at bigint, n_best bigint, count_sum bigint")
        return self.texts.join(found, ["block", "at"], "left").drop("block", "at").na.fill(0, ["n_best", "count_sum"])


def align(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id") -> Alignment:
    """Align both tokenizers' tokens in every whole ``text``.

    ``path_a`` is the JSON file of a byte-level BPE that reads a space and the text, ``path_b`` a sentencepiece
    model that puts the space there itself; both must be present on every executor. ``texts`` has the id,
    ``n_a`` and ``n_b`` tokens, ``n_groups`` (stretches between common ends, each closed by one link) and
    ``groups_sha256`` of ``a1,a2|b1;a3|b2,b3``, the ids by group. Null and empty texts, and those that a
    tokenizer does not give back byte by byte, have no tokens, zeros and ''. Repeated and null ids each keep
    their own row.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col("text").alias("text"))
    kind, id_type = rows.schema["id"].dataType.simpleString(), to_arrow_type(rows.schema["id"].dataType)
    schema = f"block bigint, id {kind}, at bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, pair bigint, plane bigint, n bigint, bits binary"

    def listed(block: int, columns: dict[str, object], ids: pa.Array | None = None) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        arrays = [pa.array(np.full(size, block)), ids if ids is not None else pa.nulls(size, id_type)]
        arrays += [pa.array(columns[c], t) if c in columns else pa.nulls(size, t) for c, t in (_TEXTS | _INDEX).items()]
        return pa.RecordBatch.from_arrays(arrays, ["block", "id", *_TEXTS, *_INDEX])

    def index(block: int, links: list[np.ndarray], n_docs: int) -> Iterator[pa.RecordBatch]:
        """The bitmaps of a block; a column of ``links`` is a pair, a document and how often they occur together."""
        found = np.concatenate(links, 1)
        pairs, docs, times = found[:, np.lexsort((found[1], found[0]))]
        digits = range(int(times.max(initial=1) - 1).bit_length())
        for plane, held in enumerate([times > 0, *((times - 1 >> k & 1) > 0 for k in digits)]):
            for own, counts, bits in _bitmaps(pairs[held], docs[held], n_docs):
                yield listed(block, {"pair": own, "plane": np.full(len(own), plane), "n": counts, "bits": bits})

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for every text, and after those of each block a row without ``at`` for every bitmap."""
        tools = _tokenizers(path_a, path_b)
        block, links, n_docs = TaskContext.get().partitionId() << 32, [], 0
        for batch in slices(batches, "text", SLICE_BYTES, BLOCK_DOCS):
            if n_docs + batch.num_rows > BLOCK_DOCS or sum(x.shape[1] for x in links) > BLOCK_LINKS:
                yield from index(block, links, n_docs)
                block, links, n_docs = block + 1, [], 0
            columns, text_of, pairs = _aligned(tools, batch.column("text").to_pylist())
            own, times = np.unique(pairs * batch.num_rows + text_of, return_counts=True)
            links.append(np.stack([own // batch.num_rows, own % batch.num_rows + n_docs, times]))
            yield listed(block, columns | {"at": np.arange(n_docs, n_docs + batch.num_rows)}, batch.column("id"))
            n_docs += batch.num_rows
        if links:
            yield from index(block, links, n_docs)

    found = stored(rows.mapInArrow(encode, schema), "token-alignment")
    texts = found.where("at IS NOT NULL").select("block", F.col("id").alias(id_col), *_TEXTS)
    return Alignment(texts, found.where("at IS NULL").select("block", *_INDEX), len(_tokenizers(path_a, path_b).bytes_b))
