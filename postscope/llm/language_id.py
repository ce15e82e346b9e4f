"""Language identification: the family first, then pairwise linear support vector machines inside it.

Texts become relative frequencies of hashed byte trigrams of their letters. One machine per language
family separates it from the others; inside the winning family, one machine per pair of languages
votes. The machines are fitted on a bounded sample of labelled rows, with the same number of rows
wanted for each language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postscope.llm.arrowtext import byte_table, slices

UNDETERMINED = "und"
FEATURES = 4096
#: Buckets in which the training rows of each language are ranked first.
PICK_BUCKETS = 256
#: Bytes of text whose trigrams a task holds at a time; each byte takes some thirty in these arrays.
TEXT_BYTES = 1 << 20
#: Families of widespread languages by ISO 639-1 code; other codes form families of their own.
FAMILIES = {
    "germanic": "af da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "semitic": "ar he mt",
    "turkic": "az kk tr uz",
    "indic": "bn gu hi mr ne pa ur",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
_LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))


@dataclass(frozen=True)
class Machines:
    """Linear machines: a weight per trigram and an offset each; positive means the first side."""

    families: tuple[str, ...]
    languages: tuple[str, ...]
    pairs: tuple[tuple[str, str], ...]
    weights: np.ndarray  # FEATURES x (families, then pairs)
    offsets: np.ndarray


def _family(language: str) -> str:
    return _FAMILY_OF.get(language.lower().split("-")[0], language)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of all texts in a row, each text between two spaces, and where each text begins."""
    parts = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    data = np.frombuffer((b" " + b" ".join(parts) + b"  ").translate(_LETTERS), np.uint8).astype(np.uint32)
    codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    starts = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])]).astype(np.int64)
    hashed = (codes * np.uint32(2654435761)) >> np.uint32(20)
    hashed[data[1:-1] == 0x20] = FEATURES  # a trigram around a space belongs to no word
    return hashed.astype(np.int64), starts


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(c.isalpha() for c in text)


def _frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", TEXT_BYTES):
        codes, starts = _trigrams(batch.column("text"))
        rows = []
        for a, b in zip(starts[:-1], starts[1:]):
            counts = np.bincount(codes[a:b], minlength=FEATURES + 1)[:FEATURES]
            rows.append((counts / max(1, counts.sum())).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], ["lang", "x"])


def _machine(x: np.ndarray, y: np.ndarray, steps: int = 300, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Squared-hinge linear machine by accelerated gradient steps; both sides weigh the same."""
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    rate = 1 / (2 * (1 + (share[:, None] * x * x).sum()) + penalty)
    w = v = np.zeros(x.shape[1])
    b = c = 0.0
    for step in range(steps):
        slack = share * y * np.maximum(0, 1 - y * (x @ v + c))
        w_new, b_new = v + rate * (2 * x.T @ slack - penalty * v), c + rate * 2 * slack.sum()
        pull = step / (step + 3)
        v, c = w_new + pull * (w_new - w), b_new + pull * (b_new - b)
        w, b = w_new, b_new
    return w, float(b)


def fit(labelled: DataFrame, rows_per_language: int = 400, id_col: str = "doc_id") -> Machines | None:
    """Fit on at most ``rows_per_language`` labelled rows of each language, picked by a hash of their id.

    Rows need ``text`` and ``lang``; rows where either is null are ignored. None without usable rows.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    hashed = F.xxhash64(F.col("id").cast("string"))
    ids = usable.select(F.col(id_col).alias("id"), "lang").withColumn("bucket", F.pmod(hashed, F.lit(PICK_BUCKETS)))
    # The first of each bucket hold the first of all, so no task ranks all rows of a language.
    for groups in (["lang", "bucket"], ["lang"]):
        order = Window.partitionBy(*groups).orderBy(hashed, "id")
        ids = ids.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rows_per_language).drop("rank")
    ids = ids.select("id").distinct()
    rows = usable.select(F.col(id_col).alias("id"), "text", "lang").join(F.broadcast(ids), "id", "left_semi")
    sample = rows.select("text", "lang").mapInArrow(_frequencies, "lang string, x binary").toArrow()
    x = np.frombuffer(b"".join(sample["x"].to_pylist()), np.float32).reshape(-1, FEATURES).astype(np.float64)
    langs = np.array(sample["lang"].to_pylist(), object)
    order_ = np.lexsort([x.argmax(1), x.max(1), langs.astype(str)])  # the same sum whatever the order of arrival
    x, langs = x[order_], langs[order_]
    full = x.sum(1) > 0
    x, langs = x[full], langs[full]
    if not len(x):
        return None
    scale = np.sqrt(x.mean(0)) + 1e-3  # frequent trigrams must not drown the telling ones
    x = x / scale
    kinds = np.array([_family(lang) for lang in langs], object)
    families, languages = sorted(set(kinds)), sorted(set(langs))
    pairs = [p for p in combinations(languages, 2) if _family(p[0]) == _family(p[1])]
    fitted = [_machine(x, np.where(kinds == f, 1, -1)) if len(families) > 1 else (np.zeros(FEATURES), 1.0) for f in families]
    for a, b in pairs:
        own = (langs == a) | (langs == b)
        fitted.append(_machine(x[own], np.where(langs[own] == a, 1, -1)))
    weights = np.stack([w / scale for w, _ in fitted], 1)
    weights = np.vstack([weights, np.zeros(weights.shape[1])]).astype(np.float32)
    return Machines(tuple(families), tuple(languages), tuple(pairs), weights, np.array([b for _, b in fitted]))


def _decide(machines: Machines, margins: np.ndarray) -> tuple[str, float]:
    """The language of one text and a score between 0 and 1 from the weakest margin that decided it."""
    k = len(machines.families)
    best = int(margins[:k].argmax())
    members = [x for x in machines.languages if _family(x) == machines.families[best]]
    votes, sums = dict.fromkeys(members, 0), dict.fromkeys(members, 0.0)
    for (a, b), margin in zip(machines.pairs, margins[k:]):
        if a in votes:
            votes[a if margin >= 0 else b] += 1
            sums[a] += margin
            sums[b] -= margin
    language = max(members, key=lambda x: (votes[x], sums[x]))
    own = [m if a == language else -m for (a, b), m in zip(machines.pairs, margins[k:]) if language in (a, b)]
    return language, float(1 / (1 + np.exp(-3 * min([margins[best], *own]))))


def identify(docs: DataFrame, machines: Machines | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``lang_pred`` and ``score`` (0 to 1), read from the whole text alone.

    Null texts and texts without a letter give ``und`` with score 0, as do all texts without machines.
    """

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            found = [(UNDETERMINED, 0.0)] * batch.num_rows
            if machines is not None and batch.num_rows:
                codes, starts = _trigrams(batch.column("text"))
                counted = np.add.reduceat(codes < FEATURES, starts[:-1], dtype=np.int64)
                sums = np.stack([np.add.reduceat(w[codes], starts[:-1], dtype=np.float64) for w in machines.weights.T], 1)
                margins = sums / np.maximum(1, counted)[:, None] + machines.offsets
                texts = batch.column("text")
                for i, n in enumerate(counted):
                    if n and _has_letter(texts[i].as_py()):
                        found[i] = _decide(machines, margins[i])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                ["id", "lang_pred", "score"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
