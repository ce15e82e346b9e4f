"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

Every function takes (spark, folder) and reads ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postscope.llm import decontamination, fingerprints, language_id, language_model, line_dedup, main_text, near_copies, packing, shingle_join, token_alignment, url_rules

#: Texts beyond this many tokens do not fit one training sequence.
TOKEN_LIMIT = 2048
#: Verdict, host and path of the rules that pages are judged by.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(parts: int):
    """Documents kept from training: those whose hashed id has remainder 2."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    machines = language_id.fit(docs.where(~_held_out(4)))
    found = language_id.identify(docs, machines)
    return found.select("doc_id", _held_out(4).alias("held_out"), "lang_pred", "score")


def document_benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and of which items."""
    hits = decontamination.benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that it shares with a later one, as a digest of what remains."""
    kept = line_dedup.dedup_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, with their likeness."""
    return fingerprints.compare_with_edited(_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the url rules let through."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_rules.judge_urls(_table(spark, folder, "pages"), rules)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return shingle_join.near_duplicates(_table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a language model learned from six sevenths of them."""
    docs = _table(spark, folder, "documents")
    model = language_model.fit(docs.where(~_held_out(7)))
    return language_model.score(docs, model).select(
        "doc_id",
        _held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages")
    addressed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    texts = main_text.extract(addressed, main_text.fit(pages), "page")
    return texts.select("page.page_id", "page.url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer meet in every document."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    scores = token_alignment.align(_table(spark, folder, "documents"), *paths).scores()
    return scores.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to, and which one of each group is kept."""
    return near_copies.near_copies(_table(spark, folder, "documents"))
