"""A hidden Markov language model: latent states that each have their own word distribution.

Word counts cover the whole training corpus. The states emit every word with at least ``STATE_COUNT``
occurrences, the end of the text, or "a rare word"; which rare word follows from its count. Training is
incremental Baum-Welch: the texts are dealt into parts, and each step renews the expected counts of one part
and estimates the model from the counts of all parts. Tasks add up the counts over their documents and Spark
sums them. Every task holds the emissions of the most frequent words; those of all others stay in a table
that is joined to the texts. Texts are scored by the scaled forward recursion over all their tokens.

Every known token weighs its count plus one, and all unknown tokens together weigh one, so the model and the
plain word frequencies (``base_score``) are distributions over the same tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscope.llm.arrowtext import slices, split_words
from postscope.session import scratch_path
from postscope.sources.tables import stored

STATES = 8
#: Passes over all texts, and parts of a pass after each of which the model is estimated anew.
ROUNDS = 2
PARTS = 5
#: Words with so many occurrences have an emission probability of their own in every state.
STATE_COUNT = 10
#: Occurrences that each word has besides its own, spread over the states as all tokens are.
PULL = 10.0
#: Most frequent emitted words whose counts and emissions every task holds; those of other words are joined.
SHARED_WORDS = 1 << 19
#: Training sequences are texts cut into stretches of at most this many tokens.
STRETCH = 1024
#: Steps of the recursions between two scalings.
SCALE_EVERY = 4


@dataclass(frozen=True)
class LanguageModel:
    """Counts and state parameters. Symbols are the ranks of frequent words, then "rare", then the end."""

    words: pa.Array  # the most frequent of the words that states emit, by rank
    counts: np.ndarray
    tokens: int  # in the training texts, ends included
    distinct: int
    ends: int
    own: int  # how many these are
    rare_weight: float  # of all words that are not, and of unknown ones
    start: np.ndarray  # states
    move: np.ndarray  # states x states
    emit: np.ndarray  # symbols x states
    table: DataFrame | None = None  # word, c: the counts of all words
    tail: DataFrame | None = None  # word, prior, s0..: emissions of words that are not shared, if any emit

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Offsets of each text's tokens (its end included), their ranks (-1: not shared, -2: end), the words."""
        offsets, words = split_words(texts)
        ranks = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy(zero_copy_only=False)
        return offsets + np.arange(len(offsets)), np.insert(ranks, offsets[1:], -2), words

    def coded(self, ranks: np.ndarray) -> np.ndarray:
        coded = np.where(ranks < 0, self.own, ranks)
        coded[ranks == -2] = self.own + 1
        return coded.astype(np.int32)


def _unshared(offsets: np.ndarray, ranks: np.ndarray, words: pa.Array) -> pa.Array:
    """Each text's words that tasks do not share, in order."""
    counts = np.concatenate([[0], np.cumsum(ranks == -1)])[offsets]
    own = words.filter(pa.array(ranks[ranks != -2] == -1))
    return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), own.cast(pa.string()))


def _forward(model: LanguageModel, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
    """Scaled forward recursion over sequences sorted from long to short.

    Per step: symbols, their emissions and the states (both states x sequences), and what the states were
    divided by. That is done at every fourth step only, which keeps them far from underflow; else None.
    """
    emit, move, states = np.ascontiguousarray(model.emit.T), np.ascontiguousarray(model.move.T), None
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    for step, n in enumerate(active.tolist()):
        here = codes[starts[:n] + step]
        emitted = emit.take(here, axis=1, mode="clip")
        states = emitted * (model.start[:, None] if step == 0 else move @ states[:, :n])
        scale = None
        if step % SCALE_EVERY == 0:
            scale = states.sum(0)
            states /= scale
        yield here, emitted, states, scale


def log10_likelihoods(model: LanguageModel, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The exact log10 probability of each whole sequence of symbols."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    out = np.zeros(len(lengths))
    for step, (_, _, states, scale) in enumerate(_forward(model, codes, offsets[:-1][order], lengths)):
        n = states.shape[1]
        if scale is not None:
            out[:n] += np.log10(scale)
        if lengths[n - 1] == step + 1:  # the shortest of these sequences end here
            longer = np.searchsorted(-lengths, -step - 1, side="left")
            out[longer:n] += np.log10(states[:, longer:].sum(0))
    result = np.empty_like(out)
    result[order] = out
    return result


def expected_counts(model: LanguageModel, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch sums over sequences: states at the start, moves between states, symbols by state."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    steps = list(_forward(model, codes, offsets[:-1][order], lengths[order]))
    moves = np.zeros_like(model.move)
    if not steps:
        return np.zeros(len(model.start)), moves, np.zeros_like(model.emit)
    seen, weights, filled = np.empty(len(codes), np.intp), np.empty((len(model.start), len(codes))), 0
    after = np.empty((len(model.start), 0))  # what the next step tells about this one's states
    while steps:
        here, emitted, states, _ = steps.pop()
        back = np.ones_like(states)
        back[:, : after.shape[1]] = model.move @ after
        states /= (states * back).sum(0)
        own = states * back
        moves += states[:, : after.shape[1]] @ after.T
        after = emitted * back
        if len(steps) % SCALE_EVERY == 0:
            after /= after.sum(0)
        seen[filled : filled + len(here)] = here
        weights[:, filled : filled + len(here)] = own
        filled += len(here)
    symbols = np.stack([np.bincount(seen, by_state, len(model.emit)) for by_state in weights], 1)
    return own.sum(1), moves * model.move, symbols


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        counted = pc.value_counts(split_words(batch.column("text"))[1])
        yield pa.RecordBatch.from_arrays([counted.field(0).cast(pa.string()), counted.field(1)], ["word", "c"])


def _packed(codes: np.ndarray) -> bytes:
    """Symbols by byte position: the high bytes, mostly zeros, compress to almost nothing."""
    return codes.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.int32).ravel()


def _states(model: LanguageModel) -> list[str]:
    return [f"s{i}" for i in range(len(model.start))]


def _with_emissions(coded: DataFrame, model: LanguageModel) -> DataFrame:
    """``coded`` with ``met``: which of a row's ``unshared`` words the states emit, and how likely."""
    if model.tail is None:
        return coded.withColumn("met", F.lit(None).cast("array<struct<at: int, word: string>>"))
    met = coded.select("row", F.posexplode("unshared").alias("at", "word")).join(model.tail, "word")
    met = met.groupBy("row").agg(F.collect_list(F.struct("at", "word", *_states(model))).alias("met"))
    return coded.join(met, "row", "left")


def _opened(model: LanguageModel, batch: pa.RecordBatch) -> tuple[LanguageModel, np.ndarray, np.ndarray, pa.Array]:
    """The batch's symbols and where each text begins. Words of ``met``, given last, are symbols after the model's."""
    texts = [_unpacked(x) for x in batch.column("codes").to_pylist()]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in texts])]).astype(np.int64)
    codes, met = np.concatenate(texts), batch.column("met")
    found = pc.list_flatten(met)
    if not len(found):
        return model, codes, offsets, pa.array([], pa.string())
    rare = np.flatnonzero(codes == model.own)
    first = np.searchsorted(rare, offsets[pc.list_parent_indices(met).to_numpy()])
    words = found.field("word").dictionary_encode()
    symbols = words.indices.to_numpy()
    codes[rare[first + found.field("at").to_numpy()]] = len(model.emit) + symbols
    once = np.unique(symbols, return_index=True)[1]
    more = np.stack([found.field(s).to_numpy()[once] for s in _states(model)], 1)
    return replace(model, emit=np.vstack([model.emit, more])), codes, offsets, words.dictionary


def _summed(model: LanguageModel, coded: DataFrame) -> tuple[np.ndarray, DataFrame | None]:
    """Expected counts over all sequences of ``coded``: a row per symbol, then the moves, then the starts.

    Those of emitting words that tasks do not share are a table of their own.
    """
    k, size, names = len(model.start), len(model.emit), _states(model)
    shared = coded.sparkSession.sparkContext.broadcast(replace(model, table=None, tail=None, words=None, counts=None))

    def listed(sums: np.ndarray, rows: pa.Array, words: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([rows, words, *(pa.array(sums[:, i]) for i in range(k))], ["row", "word", *names])

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + k + 1, k))
        for batch in slices(batches, "codes", 2 << 20):
            known, codes, offsets, words = _opened(shared.value, batch)
            cuts = [n for x in np.diff(offsets).tolist() for n in [*[STRETCH] * (x // STRETCH), x % STRETCH] if n]
            start, moves, symbols = expected_counts(known, codes, np.concatenate([[0], np.cumsum(cuts)]).astype(np.int64))
            total[:size] += symbols[:size]
            total[size:-1] += moves
            total[-1] += start
            if len(words):
                yield listed(symbols[size:], pa.nulls(len(words), pa.int64()), words)
        rows = np.flatnonzero(total.sum(1))
        yield listed(total[rows], pa.array(rows), pa.nulls(len(rows), pa.string()))

    sums = _with_emissions(coded, model).mapInArrow(add_up, "row bigint, word string, " + ", ".join(f"{s} double" for s in names))
    sums = sums.groupBy("row", "word").agg(*(F.sum(s).cast("float").alias(s) for s in names))
    tail = None
    if model.tail is not None:
        sums = stored(sums, "expected-counts")
        tail = sums.where("word IS NOT NULL").drop("row")
    own = sums.where("row IS NOT NULL").drop("word").toArrow()
    shared.destroy()
    total = np.zeros((size + k + 1, k), np.float32)
    total[own["row"].to_numpy()] = np.stack([own[s].to_numpy() for s in names], 1)
    return total, tail


def _estimated(model: LanguageModel, sums: list[tuple[np.ndarray, DataFrame | None]], prior: np.ndarray) -> LanguageModel:
    """The model from expected counts. Each word keeps its overall frequency; the counts tell how states share it.

    ``PULL`` occurrences spread over the states as all tokens are keep rare words from being tied to one state.
    """
    size, names = len(model.emit), _states(model)
    total = sum(own for own, _ in sums)
    by_state = total[:size].sum(0, dtype=np.float64) + 1e-3
    if model.tail is not None:
        tail = reduce(DataFrame.unionByName, [t for _, t in sums]).groupBy("word").agg(*(F.sum(s).alias(s) for s in names))
        by_state += [x or 0.0 for x in tail.agg(*(F.sum(s) for s in names)).first()]
    share = by_state / by_state.sum()
    emit = prior[:, None] * (total[:size] / share + PULL) / (total[:size].sum(1, keepdims=True) + PULL)
    whole, spread = emit.sum(0), None
    if model.tail is not None:
        counts = model.tail.select("word", "prior").join(tail, "word", "left").na.fill(0.0, names)
        seen = sum(F.col(s) for s in names) + PULL
        spread = [(F.col("prior") * (F.col(s) / float(x) + PULL) / seen).alias(s) for s, x in zip(names, share)]
        spread = stored(counts.select("word", "prior", *spread), "emissions")
        whole = whole + list(spread.agg(*(F.sum(s) for s in names)).first())
        spread = spread.select("word", "prior", *((F.col(s) / float(x)).alias(s) for s, x in zip(names, whole)))
    move, start = total[size:-1] + 0.1, total[-1] + 0.1
    return replace(model, start=start / start.sum(), move=move / move.sum(1, keepdims=True), emit=(emit / whole).astype(np.float32), tail=spread)


def fit(texts: DataFrame, states: int = STATES, rounds: int = ROUNDS) -> LanguageModel:
    """Learn from the ``text`` of all rows; null counts as an empty text, which has only its end."""
    texts = texts.select("text")
    table = stored(texts.mapInArrow(_count_words, "word string, c bigint").groupBy("word").agg(F.sum("c").alias("c")), "word-counts")
    emits = F.col("c") >= STATE_COUNT
    in_words, distinct, in_emitting, emitting = table.agg(
        F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1)), F.coalesce(F.sum(F.when(emits, F.col("c"))), F.lit(0)), F.count_if(emits)
    ).first()
    ends = texts.count()
    top = table.where(emits).orderBy(F.col("c").desc(), "word").limit(SHARED_WORDS)
    # States start with slightly different frequencies of each word.
    names = [f"s{i}" for i in range(states)]
    noise = [(F.pmod(F.xxhash64("word", F.lit(i)), F.lit(1 << 20)) / float(1 << 20) + 0.5).alias(s) for i, s in enumerate(names)]
    top = top.select("word", "c", *(n.cast("float").alias(s) for n, s in zip(noise, names))).toArrow()
    counts = top["c"].to_numpy().astype(np.int64)
    own = len(counts)
    rare = float(in_words - in_emitting + distinct - emitting + 1)
    weight = float(in_words + distinct + 1 + ends + 1)
    prior = np.concatenate([counts + 1.0, [rare, ends + 1.0]]) / weight
    emit = prior[:, None] * np.vstack([np.stack([top[s].to_numpy() for s in names], 1), np.ones((2, states))])
    whole, tail = emit.sum(0), None
    if emitting > own:
        last = top.slice(len(top) - 1).to_pylist()[0]
        beyond = (F.col("c") < last["c"]) | ((F.col("c") == last["c"]) & (F.col("word") > last["word"]))
        tail = table.where(emits & beyond).withColumn("prior", (F.col("c") + 1) / weight).select("word", "prior", *noise)
        tail = tail.select("word", "prior", *((F.col("prior") * F.col(s)).alias(s) for s in names))
        whole = whole + list(tail.agg(*(F.sum(s) for s in names)).first())
        tail = tail.select("word", "prior", *((F.col(s) / float(x)).alias(s) for s, x in zip(names, whole)))
    model = LanguageModel(
        words=pa.array(top["word"].to_pylist(), pa.large_string()),
        counts=counts,
        tokens=in_words + ends,
        distinct=distinct + (ends > 0),
        ends=ends,
        own=own,
        rare_weight=rare,
        start=np.full(states, 1 / states),
        move=np.full((states, states), 0.05 / states) + 0.95 * np.eye(states),
        emit=(emit / whole).astype(np.float32),
        table=table,
        tail=tail,
    )
    if not ends:
        return model
    shared = texts.sparkSession.sparkContext.broadcast(replace(model, table=None, tail=None, emit=None))
    has_tail = tail is not None

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            offsets, ranks, words = shared.value.symbols(batch.column("text"))
            codes = shared.value.coded(ranks)
            rows = [_packed(codes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            parts = np.arange(len(rows), dtype=np.int32) % PARTS
            unshared = _unshared(offsets, ranks, words) if has_tail else pa.nulls(len(rows), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), unshared, pa.array(parts)], ["codes", "unshared", "part"])

    path, kind = scratch_path(texts.sparkSession, "coded-texts"), "codes binary, unshared array<string>, part int"
    coded = texts.mapInArrow(encode, kind).withColumn("row", F.monotonically_increasing_id())
    coded.write.partitionBy("part").parquet(path)
    coded = texts.sparkSession.read.schema(f"{kind}, row bigint").parquet(path)
    sums = {}
    for step in range(rounds * PARTS):
        part = step % PARTS
        sums[part] = _summed(model, coded.where(F.col("part") == part).select("row", "codes", "unshared"))
        model = _estimated(model, list(sums.values()), prior)
    return model


def score(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id") -> DataFrame:
    """Per row: the id, ``n_tokens``, ``n_known`` tokens, ``base_score`` and ``score``, both log10 probabilities.

    Tokens are words (runs without ASCII white space, A-Z lower-cased) and one end per text; null counts as
    empty. ``base_score`` uses the plain word frequencies. Repeated and null ids each keep their own row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(replace(model, table=None, tail=None))
    rows = docs.select(F.col(id_col).alias("id"), F.col("text").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        logs = np.log10(np.concatenate([known.counts + 1.0, [known.ends + 1.0, 1.0]]))  # -2: the end, -1: joined
        for batch in slices(batches, "text"):
            offsets, ranks, words = known.symbols(batch.column("text"))
            codes = known.coded(ranks)
            add = lambda x: np.add.reduceat(x, offsets[:-1], dtype=np.float64)
            is_known = (ranks >= 0) | ((ranks == -2) & (known.ends > 0))
            columns = {
                "id": batch.column("id"),
                "n_tokens": pa.array(np.diff(offsets)),
                "n_known": pa.array(add(is_known).astype(np.int64)),
                "base": pa.array(add(logs[ranks])),
                "unshared": _unshared(offsets, ranks, words),
                "codes": pa.array([_packed(codes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "codes", 4 << 20):
            known, codes, offsets, _ = _opened(shared.value, batch)
            rare = np.add.reduceat(codes == known.own, offsets[:-1], dtype=np.int64)
            states = log10_likelihoods(known, codes, offsets) - rare * np.log10(known.rare_weight)
            columns = {c: batch.column(c) for c in ("id", "row", "n_tokens", "n_known", "base", "unshared")}
            yield pa.RecordBatch.from_pydict(columns | {"states": pa.array(states)})

    kept = "n_tokens bigint, n_known bigint, base double, unshared array<string>"
    coded = rows.mapInArrow(read, f"id {kind}, {kept}, codes binary").withColumn("row", F.monotonically_increasing_id())
    coded = stored(coded, "coded-texts")  # else each task would run two Python workers, both with the model
    read_once = stored(_with_emissions(coded, model).mapInArrow(weigh, f"id {kind}, row bigint, {kept}, states double"), "scored-texts")
    joined = read_once.select("row", F.explode("unshared").alias("word")).join(model.table, "word")
    weight = F.log10(F.col("c") + 1)
    joined = joined.groupBy("row").agg(
        F.sum(weight).alias("more"),
        F.sum(F.when(F.col("c") < STATE_COUNT, weight)).alias("more_rare"),  # the states' emissions cover the others
        F.count(F.lit(1)).alias("more_known"),
    )
    more, more_rare = F.coalesce("more", F.lit(0.0)), F.coalesce("more_rare", F.lit(0.0))
    return read_once.join(joined, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("base") + more - F.col("n_tokens") * float(np.log10(model.tokens + model.distinct + 1))).alias("base_score"),
        (F.col("states") + more_rare).alias("score"),
    )
