"""Tokens of two tokenizers, aligned and scored by brute force on small made-up texts."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import pytest

from postscope.llm import token_alignment


@pytest.fixture(scope="module")
def paths(tokenizer):
    return [os.path.join(os.path.dirname(tokenizer), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def encoded(paths, text):
    """Both tokenizers' (end, id) in order, by their own libraries; none where a token's bytes differ from the text's."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    whole, out = (" " + text).encode(), []
    byte = {c: i for c, i in zip(sorted(map(chr, [*range(33, 127), *range(161, 173), *range(174, 256)])), [*range(33, 127), *range(161, 173), *range(174, 256)])}
    byte |= {chr(256 + i): b for i, b in enumerate(x for x in range(256) if x not in byte.values())}
    of_a = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    of_b = [(i, piece(i)) for i in b.encode(text)]
    for tokens in (of_a, of_b):
        if not text or b"".join(t for _, t in tokens) != whole:
            return [], []
        end = 0
        out.append([(end := end + len(t), i) for i, t in tokens])
    return out


def expected(paths, texts):
    rows, counts = {}, Counter()
    for key, text in texts.items():
        a, b = encoded(paths, text or "")
        common = sorted({end for end, _ in a} & {end for end, _ in b})
        links = [(dict(a)[end], dict(b)[end]) for end in common]
        inside = lambda tokens, low, high: ",".join(str(i) for end, i in tokens if low < end <= high)
        groups = ";".join(f"{inside(a, x, y)}|{inside(b, x, y)}" for x, y in zip([0, *common], common))
        rows[key] = (len(a), len(b), links, sha256(groups.encode()).hexdigest() if groups else "")
        counts.update(links)
    most = {y: max(n for (_, z), n in counts.items() if z == y) for _, y in counts}
    return {
        key: (a, b, len(links), digest, sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
        for key, (a, b, links, digest) in rows.items()
    }


COLUMNS = ("n_a", "n_b", "n_groups", "groups_sha256", "n_best", "count_sum")


def test_alignment_matches_brute_force(spark, docs, odd_texts, paths, monkeypatch):
    texts = {i: t for i, t in odd_texts.items() if i != 12} | {20: "a ▁ b", 21: "the the the", 22: "the  the <s>"}
    rows = spark.createDataFrame([(i, t, 0, "x") for i, t in texts.items()], "doc_id bigint, text string, n bigint, block string")
    wanted = expected(paths, texts)
    assert wanted[20][:3] == (0, 0, 0)  # the piece for a space cannot be told from the letter itself
    for most_docs in (1 << 15, 2):
        monkeypatch.setattr(token_alignment, "BLOCK_DOCS", most_docs)
        found = token_alignment.align(rows, *paths).scores().collect()
        assert {r.doc_id: tuple(r[c] for c in COLUMNS) for r in found} == wanted


def test_repeated_and_null_ids_keep_their_rows(spark, paths):
    rows = spark.createDataFrame([(1, "one text"), (1, "another text here"), (None, "one text"), (None, None)], "doc_id int, text string")
    alignment = token_alignment.align(rows, *paths)
    wanted = expected(paths, {0: "one text", 1: "another text here", 2: "one text", 3: None})
    assert Counter(tuple(r[c] for c in COLUMNS) for r in alignment.scores().collect()) == Counter(wanted.values())
    pairs = alignment.pairs().collect()
    assert max(p.links for p in pairs) == 3 and all(p.docs <= p.links for p in pairs)
    assert alignment.scores().count() == 4


def test_no_documents_give_no_rows(no_docs, paths):
    assert token_alignment.align(no_docs, *paths).scores().count() == 0


def test_bitmaps_return_their_documents():
    import numpy as np

    rng = np.random.default_rng(1)
    held = rng.random((6, 1000)) < np.array([0.001, 0.01, 0.05, 0.1, 0.5, 1])[:, None]
    pairs, docs = np.nonzero(held)
    back = np.zeros_like(held)
    for own, counts, bits in token_alignment._bitmaps(pairs, docs, 1000):
        rows, of_row = token_alignment._documents_of(counts, bits)
        back[own[rows], of_row] = True
    assert (back == held).all()
