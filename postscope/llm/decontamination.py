"""Find benchmark passages in training texts with a generalised suffix automaton of the items' words.

Texts are streamed through the automaton, which keeps the length of the longest run of words, ending
at the current word, that occurs in any item. Where that run covers a whole window, its words are hit.
A window is ``window`` consecutive words of an item, or all words of a shorter item.
"""

from __future__ import annotations

import pickle
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from postscope.llm.arrowtext import ALNUM_WORDS, slices, split_words
from postscope.sources.tables import stored

WINDOW = 13
#: Items are put into automata of about this many bytes of text each, built by one task each.
AUTOMATON_BYTES = 1 << 20
#: Automata that tasks hold at once. Texts stream through those of larger benchmarks in several rounds.
AUTOMATA_AT_ONCE = 8
#: The same words as ``ALNUM_WORDS`` gives, in texts with capitals.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class Automaton:
    """All runs of words of some items; states are numbered, 0 is the empty run."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = WINDOW) -> None:
        self.window = window
        self.length, self.link, self.next = [0], [-1], [{}]
        self.words: dict[str, int] = {}
        texts = [(name, self._coded(text)) for name, text in items]
        texts = [(name, words) for name, words in texts if words]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        order = sorted(range(1, len(self.length)), key=self.length.__getitem__)
        # The state of a longer run's last ``window`` words.
        self.last_window = [0] * len(self.length)
        for s in order:
            if self.length[s] >= window:
                self.last_window[s] = s if self.length[self.link[s]] < window else self.last_window[self.link[s]]
        self.items: dict[int, set[str]] = defaultdict(set)
        own: dict[int, set[tuple[int, str | None]]] = defaultdict(set)
        for name, words in texts:
            s = 0
            for word in words:
                s = self.next[s][word]
                if self.last_window[s] and name is not None:
                    self.items[self.last_window[s]].add(name)
            if len(words) < window:
                own[s].add((len(words), name))
        # Whole short items that end where a run ends, from the state and its suffixes.
        self.short: dict[int, tuple[tuple[int, str | None], ...]] = {}
        for s in order:
            if found := (*own.get(s, ()), *self.short.get(self.link[s], ())):
                self.short[s] = found
        self.shortest = min([window, *(len(w) for _, w in texts)])

    def _coded(self, text: str | None) -> list[int]:
        _, words = split_words(pa.array([text], pa.string()), ALNUM_WORDS)
        return [self.words.setdefault(w, len(self.words)) for w in words.to_pylist()]

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:  # this run is known from an earlier item
            known = self.next[last][word]
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            fits = self.length[known] == self.length[last] + 1
            self.link[new] = known if fits else self._split(last, word, known)
        return new

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.length) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        twin = self._state(self.length[last] + 1, self.link[known], dict(self.next[known]))
        self.link[known] = twin
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = twin
            last = self.link[last]
        return twin

    def scan(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans [from, to) of hit words, merged and in order, and the ids of items with a window in them."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        state = length = 0
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            if length < self.shortest:
                continue
            covered = 0
            if length >= self.window:
                covered = self.window
                found |= self.items.get(self.last_window[state], set())
            for n, name in self.short.get(state, ()):
                if n <= length:
                    covered = max(covered, n)
                    if name is not None:
                        found.add(name)
            if covered:
                start = at - covered
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at))
        return spans, found


_SPANS_DDL = "array<struct<start: bigint, end: bigint>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _found(automaton: Automaton, vocabulary: pa.Array, offsets: np.ndarray, words: pa.Array) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
    """Texts with hits: their number, spans of words and items, once or several times each."""
    codes = pc.fill_null(pc.index_in(words, value_set=vocabulary), -1).to_numpy(zero_copy_only=False)
    # Only unbroken runs of the items' words that are as long as the shortest window can be hit.
    edges = np.flatnonzero(codes < 0)
    cuts = np.unique(np.concatenate([offsets, edges, edges + 1])).astype(np.int64)
    long = np.flatnonzero(np.diff(cuts) >= automaton.shortest)
    for a, b in zip(cuts[long].tolist(), cuts[long + 1].tolist()):
        if codes[a] < 0:
            continue
        hit, items = automaton.scan(codes[a:b].tolist())
        if hit:
            row = int(np.searchsorted(offsets, a, side="right")) - 1
            base = a - int(offsets[row])
            yield row, [(base + s, base + e) for s, e in hit], items


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Spans in order, those that touch as one."""
    out: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def _scanned(rows: DataFrame, automata: list[bytes], keeps_text: bool) -> DataFrame:
    """``rows`` with the spans and items that these automata find added to those found before."""
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {'text string, ' * keeps_text}n_words bigint, spans {_SPANS_DDL}, items array<string>"
    shared = rows.sparkSession.sparkContext.broadcast(automata)

    def stream(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [pickle.loads(a) for a in shared.value]
        known = [(a, pa.array(list(a.words), pa.large_string())) for a in known]
        for batch in slices(batches, "text"):
            offsets, words = split_words(batch.column("text"), ALNUM_WORDS)
            spans = [[(s["start"], s["end"]) for s in found] for found in batch.column("spans").to_pylist()]
            items = [set(found) for found in batch.column("items").to_pylist()]
            for automaton, vocabulary in known:
                for row, hit, names in _found(automaton, vocabulary, offsets, words):
                    spans[row] += hit
                    items[row] |= names
            found = [pa.array(map(_merged, spans), _SPANS), pa.array(map(sorted, items), pa.list_(pa.string()))]
            names = ["id", "text"] if keeps_text else ["id"]
            columns = [*(batch.column(name) for name in names), pa.array(np.diff(offsets)), *found]
            yield pa.RecordBatch.from_arrays(columns, [*names, "n_words", "spans", "items"])

    return rows.mapInArrow(stream, schema)


def _automata(benchmark: DataFrame, window: int, automaton_bytes: int) -> DataFrame:
    """``part`` and ``automaton``: the items dealt by text into automata, each built by a task."""
    names = benchmark.select(F.col("item_id").cast("string").alias("name"), "text").where("text IS NOT NULL")
    size = names.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part = F.pmod(F.xxhash64("text"), F.lit(-(-size // automaton_bytes) or 1))

    def build(table: pa.Table) -> pa.Table:
        automaton = Automaton(zip(table["name"].to_pylist(), table["text"].to_pylist()), window)
        return pa.table({"part": table["part"][:1], "automaton": pa.array([pickle.dumps(automaton)], pa.binary())})

    return stored(names.withColumn("part", part).groupBy("part").applyInArrow(build, "part bigint, automaton binary"), "automata")


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    automaton_bytes: int = AUTOMATON_BYTES,
    id_col: str = "doc_id",
) -> DataFrame:
    """Per document: the id, ``n_words``, ``n_hit``, the hit ``spans`` (word positions) and the ``items`` found.

    ``docs`` has ``text``; ``benchmark`` has ``item_id`` and ``text``. Null texts have no words and items
    without words no window. A null item id marks words but names no item; repeated ids count once. Repeated
    and null document ids each keep their own row, however large the benchmark is.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col("text").alias("text"))
    rows = rows.withColumns({"spans": F.array().cast(_SPANS_DDL), "items": F.array().cast("array<string>")})
    automata = _automata(benchmark, window, automaton_bytes)
    parts = sorted(r.part for r in automata.select("part").collect())
    for at in range(0, len(parts) or 1, AUTOMATA_AT_ONCE):
        if at:  # texts and what was found so far are kept for the next round
            rows = stored(rows, "benchmark-hits")
        some = automata.where(F.col("part").isin(parts[at : at + AUTOMATA_AT_ONCE]))
        rows = _scanned(rows, [bytes(r.automaton) for r in some.collect()], at + AUTOMATA_AT_ONCE < len(parts))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return rows.select(F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"), "spans", "items")


def is_contaminated(coverage_percent: int = 5):
    """Whether the hit words make up at least ``coverage_percent`` of a document's words."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= coverage_percent * F.col("n_words"))


@F.pandas_udf(StringType())
def cut_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts without the words in their ``spans`` and what stands between them; null texts stay null."""

    def cut(text: str | None, found) -> str | None:
        if not text or found is None or not len(found):
            return text
        words = [m.span() for m in _WORD.finditer(text)]
        out, at = [], 0
        for s in found:
            out.append(text[at : words[s["start"]][0]])
            at = words[s["end"] - 1][1]
        return "".join([*out, text[at:]])

    return pd.Series([cut(text, found) for text, found in zip(texts, spans)], dtype=object)
