"""Turn raw documents into training sequences, in stages that each read what the last one kept.

1. Language ID: documents without a recognisable language go.
2. Line dedup: lines shared by many documents stay in one of them; documents with nothing left go.
3. Near duplicates: one document of each group of near duplicates stays.
4. Decontamination: documents that largely repeat benchmark passages go; from the others, passages of 13 or
   more words are cut.
5. Packing: the remaining documents are placed in training sequences.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the last keep the columns of
``documents``. Null and empty texts have no language and leave in the first stage. Of rows repeated with the
same id and text, one stays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postscope.llm import decontamination, language_id, line_dedup, packing, shingle_join, token_counts
from postscope.sources.tables import stored


def _whole_rows(docs: DataFrame) -> DataFrame:
    """``text`` beside the whole row as ``row``, for operators that hand on an id."""
    return docs.select(F.struct(*docs.columns).alias("row"), "text")


def _with_text(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from the rows in ``row``, with the new ``text`` and its length."""
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return kept.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    machines = language_id.fit(docs)
    if machines is None:  # no labelled text to learn from: every text with a letter may have a language
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(_whole_rows(docs), machines, "row")
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    kept = line_dedup.dedup_lines(rows, carry=["row"]).where("n_dropped = 0 OR text RLIKE '[^ \\t\\n\\r]'")
    return _with_text(kept, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    groups = stored(shingle_join.near_duplicates(docs), "near-duplicate-groups")
    repeated = groups.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id", F.lit(False).alias("leaves"))
    leaving = groups.where("doc_id <> component_id").select("doc_id", F.lit(True).alias("leaves")).distinct()
    marked = docs.join(leaving.unionByName(repeated.join(leaving, "doc_id", "left_anti")), "doc_id", "left")
    kept = marked.where("leaves IS NULL").unionByName(marked.where("NOT leaves").dropDuplicates(["doc_id", "text"]))
    return kept.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    hits = decontamination.benchmark_hits(_whole_rows(docs), benchmark, id_col="row")
    # Short items may be common phrases, so only passages as long as a whole window are cut.
    passages = F.filter("spans", lambda s: s["end"] - s["start"] >= decontamination.WINDOW)
    kept = hits.where(~decontamination.is_contaminated()).select("row", passages.alias("spans"))
    kept = stored(kept, "benchmark-passages")  # else each task would run two Python workers
    text = F.when(F.size("spans") > 0, F.col("row.text"))  # only texts with passages are sent to be cut
    kept = kept.withColumn("cut", decontamination.cut_spans(text, "spans"))
    kept = kept.select("row", F.coalesce("cut", "row.text").alias("text"))
    return _with_text(kept, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(token_counts.token_counts(docs, path))


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the result of each is stored and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
