"""What tasks hold at a time: bounded slices of text, and one Python worker each."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline
from postscope.llm import language_id, language_model


def python_steps(df) -> int:
    """Python steps that one job runs for ``df``; each step of a task has a worker of its own."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return plan.count("MapInArrow") + plan.count("ArrowEvalPython")


def noted_steps(monkeypatch, module) -> list[int]:
    steps, store = [], module.stored
    monkeypatch.setattr(module, "stored", lambda df, purpose: steps.append(python_steps(df)) or store(df, purpose))
    return steps


def test_trigrams_are_made_of_bounded_slices(monkeypatch):
    sizes, trigrams = [], language_id._trigrams
    monkeypatch.setattr(language_id, "_trigrams", lambda texts: sizes.append(texts.nbytes) or trigrams(texts))
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 4, "text": ["some words " * 60_000] * 4})
    assert sum(b.num_rows for b in language_id._frequencies([batch])) == 4
    assert len(sizes) == 4


def test_passages_are_cut_by_one_worker_a_task(spark, tmp_path, monkeypatch):
    steps = noted_steps(monkeypatch, corpus_pipeline)
    spark.createDataFrame([("a", "none of this")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "a text", 6)], "doc_id long, text string, n_chars long")
    done = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert max([*steps, python_steps(done)]) == 1


def test_texts_are_scored_by_one_worker_a_task(spark, monkeypatch):
    texts = spark.createDataFrame([(1, "to be or not to be")], "doc_id long, text string")
    model = language_model.fit(texts, states=2, rounds=1)
    steps = noted_steps(monkeypatch, language_model)
    assert language_model.score(texts, model).count() == 1
    assert max(steps) == 1
