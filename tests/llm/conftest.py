"""Rows made up for the corpus tests: odd texts, repeated texts and clashing column names."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    shared = "This line stands in several documents, with Capitals."
    prose = " ".join(f"word{i}" for i in range(120))
    return {
        1: None,
        2: "",
        3: " \n\t ",
        4: "one two three",
        5: "One  two THREE",
        6: f"{shared}\nown line of six\n{shared}",
        7: f"  {shared.upper()}  \nown line of seven",
        8: f"{shared}\n\nown line of eight",
        9: prose,
        10: prose.replace("word5 ", "changed "),
        11: prose,
        12: " ".join(f"other{i % 400}" for i in range(30_000)),
        13: "Ünï çødé 漢字 \U0001f600 don't <|endoftext|> 123",
    }


@pytest.fixture(scope="session")
def docs(spark, odd_texts):
    rows = [(i, t, "x", None, 0) for i, t in odd_texts.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string, key string, n bigint").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("doc_id < 0")
