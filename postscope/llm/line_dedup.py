"""Drop lines that many documents share, with sorted runs of line hashes in levels.

Documents arrive in batches. Each batch adds one run: per line key, the documents that hold it and the
largest id among them, hashed and sorted by key. When a level has ``FAN_IN`` runs they are merged into
one run of the next level, so a key is rewritten once per level. Lines are then merged with the runs
and leave the documents that do not keep them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postscope.llm.arrowtext import SPACE_BYTES, slices
from postscope.operators.skew import hot_keys, salted_join
from postscope.session import remove_scratch, scratch_path
from postscope.sources.tables import stored

MIN_CHARS = 20
MIN_DOCS = 3
FAN_IN = 4
_SPACES = SPACE_BYTES.decode()


def _key(line: str, min_chars: int) -> bytes | None:
    """The hashed key of a line: outer white space stripped, A-Z lower-cased; None for short keys."""
    line = line.strip(_SPACES)
    return blake2b(line.encode().lower(), digest_size=16).digest() if len(line) >= min_chars else None


def line_keys(docs: DataFrame, id_col: str = "doc_id", min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per document and distinct line key of at least ``min_chars`` code points: ``key``, ``id``."""

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, rows = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                own = {_key(line, min_chars) for line in (text or "").split("\n")} - {None}
                found += own
                rows += [row] * len(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.binary()), batch.column("id").take(pa.array(rows, pa.int64()))], ["key", "id"]
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col("text").alias("text"))
    return rows.mapInArrow(keys, f"key binary, id {rows.schema['id'].dataType.simpleString()}")


class LineRuns:
    """Runs of line keys in levels, each a stored table dealt and sorted by key."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.levels: list[list[str]] = []

    def add(self, keys: DataFrame) -> None:
        """Add a batch of ``line_keys`` as one run and compact the levels that are full."""
        run = self._write(keys.groupBy("key").agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("keeper")))
        level = 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < FAN_IN:
                return
            full, self.levels[level] = self.levels[level], []
            run = self._write(self._merged(full))
            for path in full:
                remove_scratch(self.spark, path)
            level += 1

    def totals(self) -> DataFrame:
        """Per key over all batches so far: ``docs`` that hold it and the largest id, ``keeper``."""
        return self._merged([run for level in self.levels for run in level])

    def _merged(self, runs: list[str]) -> DataFrame:
        rows = self.spark.read.schema(self.schema).parquet(*runs)
        return rows.groupBy("key").agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))

    def _write(self, run: DataFrame) -> str:
        self.schema, path = run.schema, scratch_path(self.spark, "line-run")
        run.sortWithinPartitions("key").write.parquet(path)
        return path


def dedup_lines(
    docs: DataFrame,
    batches: int = FAN_IN,
    id_col: str = "doc_id",
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Per document: the id, ``n_lines`` before dropping, ``n_dropped`` and the remaining ``text``.

    The columns named in ``carry`` follow unchanged.

    A line whose key (white space stripped, A-Z lower-cased) has at least ``min_chars`` code points and
    stands in at least ``min_docs`` documents stays only in the largest id that holds it. Null or empty
    text is one empty line and stays empty. Ids should be unique and not null: repeated ids count as
    documents of their own and all keep the line, and rows without an id keep all lines.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "line-keys")
    part = F.pmod(F.xxhash64("id"), F.lit(batches)).alias("part")
    line_keys(docs, id_col, min_chars).select("*", part).write.partitionBy("part").parquet(path)
    carried = F.struct(*carry) if carry else F.lit(None).cast("boolean")
    rows = docs.select(F.col(id_col).alias("id"), F.col("text").alias("text"), carried.alias("carried"))
    kind, carried_kind = (rows.schema[c].dataType.simpleString() for c in ("id", "carried"))
    keys = spark.read.schema(f"key binary, id {kind}, part int").parquet(path)
    runs = LineRuns(spark)
    for batch in range(batches):
        runs.add(keys.where(F.col("part") == batch))
    shared = stored(runs.totals().where(F.col("docs") >= min_docs), "shared-lines")
    # A line that very many documents hold is spread over several tasks.
    hot = hot_keys(shared, "key", "docs", int(spark.conf.get("spark.sql.shuffle.partitions")))
    leaving = salted_join(keys, shared, "key", hot, "id").where(F.col("id") != F.col("keeper"))
    leaving = leaving.groupBy("id").agg(F.collect_set("key").alias("leaving"))

    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            totals, dropped, texts = [], [], []
            for text, gone in zip(batch.column("text").to_pylist(), batch.column("leaving").to_pylist()):
                lines = (text or "").split("\n")
                gone = set(gone or ())
                kept = [x for x in lines if _key(x, min_chars) not in gone] if gone else lines
                totals.append(len(lines))
                dropped.append(len(lines) - len(kept))
                texts.append("\n".join(kept))
            counts = [pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())]
            columns = [batch.column("id"), *counts, pa.array(texts, pa.string()), batch.column("carried")]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_lines", "n_dropped", "text", "carried"])

    joined = rows.join(leaving, "id", "left").select("id", "text", "carried", "leaving")
    done = joined.mapInArrow(rewrite, f"id {kind}, n_lines bigint, n_dropped bigint, text string, carried {carried_kind}")
    return done.select(F.col("id").alias(id_col), "n_lines", "n_dropped", "text", *(F.col("carried")[c].alias(c) for c in carry))
