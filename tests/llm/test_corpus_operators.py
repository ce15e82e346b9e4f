"""Corpus operators against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postscope.llm import (
    decontamination,
    fingerprints,
    language_id,
    language_model,
    line_dedup,
    main_text,
    packing,
    set_links,
    shingle_join,
    url_rules,
)
from postscope.llm.page_layouts import training_page


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def words(text):
    return (text or "").encode().lower().split()


def test_shared_lines_stay_in_the_largest_id(docs, odd_texts):
    kept = by_id(line_dedup.dedup_lines(docs, carry=["key"]))
    assert len(kept) == len(odd_texts)
    assert kept[6].text == "own line of six" and (kept[6].n_lines, kept[6].n_dropped) == (3, 2)
    assert kept[7].text == "own line of seven"
    assert kept[8].text == odd_texts[8]
    assert kept[1].text == "" and kept[1].n_lines == 1


def test_line_runs_are_merged_in_levels(spark, docs):
    runs = line_dedup.LineRuns(spark)
    keys = line_dedup.line_keys(docs, min_chars=5)
    for part in range(9):
        runs.add(keys.where(f"id % 9 = {part}"))
    assert [len(level) for level in runs.levels] == [1, 2]
    expected = keys.groupBy("key").count().collect()
    assert {r.key: r.docs for r in runs.totals().collect()} == {r.key: r["count"] for r in expected}


def test_near_duplicates_match_all_pairs(docs, odd_texts):
    sets = {}
    for i, text in odd_texts.items():
        own = words(text)
        sets[i] = set(zip(*(own[k:] for k in range(5)))) or ({tuple(own)} if own else set())
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    found = by_id(shingle_join.near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), component[i]) for i in sets}


def test_sets_larger_than_a_block_are_compared(spark, monkeypatch):
    monkeypatch.setattr(set_links, "BLOCK_SHINGLES", 16)
    shared = [f"shared{i}" for i in range(200)]
    half_alike = {i: " ".join(shared + [f"own{i}of{j}" for j in range(100)]) for i in range(1, 5)}
    texts = half_alike | {5: half_alike[2].replace("own2of50 ", "changed ")}
    found = by_id(shingle_join.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")))
    assert {i: r.component_id for i, r in found.items()} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 2}


def test_prefix_tree_finds_exactly_the_similar_sets():
    rng = np.random.default_rng(3)
    base = np.unique(rng.integers(0, 1 << 63, 300, dtype=np.uint64))
    sets = [np.unique(np.concatenate([base[rng.random(len(base)) > p], rng.integers(0, 1 << 63, 20, dtype=np.uint64)])) for p in (0, 0.02, 0.05, 0.1, 0.2, 0.4) * 5]
    sets.append(sets[0][:40])
    tree = shingle_join.PrefixTree(sets)
    for query in sets:
        near = [i for i, s in enumerate(sets) if 100 * len(np.intersect1d(s, query)) >= 80 * len(np.union1d(s, query))]
        assert sorted(tree.similar(query, 80, np.zeros(len(sets), bool))) == near


def test_fingerprints_recover_the_differing_lines(docs, odd_texts):
    found = by_id(fingerprints.compare_with_edited(docs))
    ids = sorted(odd_texts, reverse=True)
    for i, following in zip(ids, [*ids[1:], ids[0]]):
        text, other = odd_texts[i] or "", odd_texts[following] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + other[:cut]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for value, with_ in ((found[i].near_edited, edited), (found[i].near_next, other)):
            a, b = set(text.split("\n")), set(with_.split("\n"))
            assert value == pytest.approx(len(a & b) / len(a | b))
    assert found[9].fingerprint == found[11].fingerprint != found[10].fingerprint


def test_larger_tables_tell_more_digests(spark):
    row = spark.range(1).select(*(F.transform(F.sequence(F.lit(a), F.lit(b)), lambda i: F.xxhash64(i)).alias(n) for n, a, b in (("a", 1, 100), ("b", 31, 130))))
    peeled = [fingerprints.peel(fingerprints.subtract(*(fingerprints.table(F.col(c), m) for c in "ab")), m) for m in (36, 144)]
    small, large = row.select(*peeled).first()
    digests = row.first()
    assert small is None
    assert sorted((n, d) for n, d in large) == sorted([(1, d) for d in set(digests.a) - set(digests.b)] + [(-1, d) for d in set(digests.b) - set(digests.a)])


def test_languages_are_told_apart(spark):
    # Made-up sentences with typical words of each language.
    typical = {
        "en": "the and that with from this have which their would",
        "de": "der und nicht eine werden durch auch über zwischen können",
        "fr": "les des une dans pour avec être cette sont plus",
        "es": "los las una para como pero este más entre también",
    }
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(rng.choice(typical[lang].split(), 30)), lang) for i in range(200) for lang in [list(typical)[i % 4]]]
    rows += [(900, None, "en"), (901, "", None), (902, "123 !?", "de")]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    machines = language_id.fit(labelled.where("doc_id % 3 <> 0"))
    found = by_id(language_id.identify(labelled, machines))
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang in rows[:200])
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"}
    assert language_id.fit(labelled.where("doc_id < 0")) is None


def test_unlabelled_corpora_keep_their_texts(spark):
    texts = {1: "plain words", 2: None, 3: "", 4: "12 - 34", 5: "漢字", 6: "é"}
    docs = spark.createDataFrame([(i, t, None) for i, t in texts.items()], "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert set(by_id(kept)) == {1, 5, 6}


def benchmark_hit_words(text, items, window=13):
    """Number of words, positions of hit words and ids of found items, by comparing all windows."""
    split = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    own, hit, found = split(text), set(), set()
    for name, item in items:
        item = split(item)
        size = min(window, len(item))
        wanted = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if item else set()
        for k in range(len(own) - size + 1):
            if tuple(own[k : k + size]) in wanted:
                hit |= set(range(k, k + size))
                found |= {name} - {None}
    return len(own), sorted(hit), sorted(found)


@pytest.mark.parametrize("automaton_bytes, at_once", [(1 << 20, 8), (40, 8), (40, 1)])
def test_benchmark_windows_match_brute_force(spark, odd_texts, monkeypatch, automaton_bytes, at_once):
    monkeypatch.setattr(decontamination, "AUTOMATA_AT_ONCE", at_once)
    passage = " ".join(f"Word{i}" for i in range(10, 30))
    items = [("a", passage), ("b", "one, two"), ("c", None), (None, "own line of six"), ("a", ""), ("d", f"start {passage.lower()} end"), ("e", "two three")]
    texts = [(i, t) for i, t in odd_texts.items() if i != 12]
    texts += [(9, f"{passage} and one two three"), (9, "one two"), (None, "own line of six, twice: own line of six"), (None, "clean")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").selectExpr("*", "'x' AS items", "1 AS part")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    hits = decontamination.benchmark_hits(docs, benchmark, automaton_bytes=automaton_bytes)
    found = [(r.doc_id, r.n_words, [x for s in r.spans for x in range(s.start, s.end)], r["items"]) for r in hits.collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(found, key=order) == sorted(((i, *benchmark_hit_words(t, items)) for i, t in texts), key=order)
    assert all(r.n_hit == sum(s.end - s.start for s in r.spans) for r in hits.collect())


def test_hit_words_are_cut_from_texts(spark):
    rows = [("One, two. Three four!", [(1, 3)]), ("a b c d", [(0, 1), (2, 4)]), ("as it is", []), (None, None)]
    df = spark.createDataFrame(rows, "text string, spans array<struct<start: bigint, end: bigint>>")
    assert [r[0] for r in df.select(decontamination.cut_spans("text", "spans")).collect()] == ["One,  four!", " b ", "as it is", None]


def test_words_in_capitals_count_when_passages_are_cut(spark):
    rows = [("THE END of iPhones, I SAY", [(0, 2), (5, 6)])]
    df = spark.createDataFrame(rows, "text string, spans array<struct<start: bigint, end: bigint>>")
    assert df.select(decontamination.cut_spans("text", "spans")).first()[0] == " of iPhones, I "


def test_longest_rule_decides(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", None, "/")]
    rules = spark.createDataFrame(rules, "verdict string, host string, path string")
    expected = {
        "http://WWW.example.com/en/x?q": ("www.example.com/en/", "allow"),
        "https://a.example.com/en/": ("example.com/en/", "block"),
        "https://notexample.com/en/": ("com/", "allow"),
        "http://example.com.org/en/": (None, "allow"),
        "http://example.com": (None, "allow"),
        "no scheme": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(expected)), "page_id bigint, url string")
    found = by_id(url_rules.judge_urls(pages, rules), "page_id")
    assert [(found[i].rule, found[i].verdict) for i in range(len(expected))] == list(expected.values())


def test_main_text_of_unseen_layouts(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p>some words for the made-up pages, and more of them")], "page_id int, html string")
    trees = main_text.fit(pages)
    vocabulary = [f"w{i}" for i in range(500)]
    html = {i: training_page(vocabulary, 10_000 + i) for i in range(100)}
    found = by_id(main_text.extract(spark.createDataFrame([*html.items(), (-1, None)], "page_id int, html string"), trees), "page_id")
    right = 0
    for i, source in html.items():
        page = main_text.Page(source)
        right += found[i].text == " ".join(text for element, text in page.texts if page.marked[element])
    assert right >= 95
    assert found[-1].text == ""


def test_packing_places_every_token_once(spark):
    lengths = {i: int(n) for i, n in enumerate(np.random.default_rng(2).integers(0, 3000, 400))} | {900: 20_000, 901: None}
    docs = spark.createDataFrame(list(lengths.items()), "doc_id bigint, n_tokens bigint")
    rows = packing.pack(docs, group_tokens=100_000).collect()
    total = Counter()
    sequences = {}
    for row in rows:
        total[row.doc_id] += row.length
        sequences.setdefault(row.sequence_id, []).append(row)
    assert total == {i: n for i, n in lengths.items() if n}
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        used = sum(p.length for p in pieces)
        assert pieces[0].capacity == min(c for c in packing.CAPACITIES if c >= used)
    assert sum(lengths[i] or 0 for i in lengths) > 0.9 * sum(p[0].capacity for p in sequences.values())


def test_forward_recursion_sums_over_all_state_paths():
    rng = np.random.default_rng(4)
    emit, move, start = rng.random((5, 2)), rng.random((2, 2)), rng.random(2)
    emit, move, start = emit / emit.sum(0), move / move.sum(1, keepdims=True), start / start.sum()
    model = language_model.LanguageModel(None, np.zeros(0), 0, 0, 0, 3, 1.0, start, move, emit)
    codes, offsets = rng.integers(0, 5, 9), np.array([0, 4, 5, 9])
    for a, b, found in zip(offsets, offsets[1:], language_model.log10_likelihoods(model, codes, offsets)):
        paths = 0.0
        for bits in range(2 ** (b - a)):
            path = [bits >> k & 1 for k in range(b - a)]
            p = start[path[0]] * math.prod(emit[codes[a + k], s] for k, s in enumerate(path))
            paths += p * math.prod(move[x, y] for x, y in zip(path, path[1:]))
        assert found == pytest.approx(math.log10(paths))


def test_base_score_uses_counts_of_all_words(docs, odd_texts, monkeypatch):
    monkeypatch.setattr(language_model, "SHARED_WORDS", 50)
    monkeypatch.setattr(language_model, "STATE_COUNT", 4)
    training = docs.where("doc_id % 2 = 1")
    found = by_id(language_model.score(docs, language_model.fit(training, states=2, rounds=2)))
    counts = Counter(w for i, t in odd_texts.items() if i % 2 for w in [*words(t), None])
    total = sum(counts.values()) + len(counts) + 1
    for i, text in odd_texts.items():
        own = [*words(text), None]
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / total) for w in own))
        assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(w in counts for w in own))
        assert found[i].score < 0


def test_states_emit_all_words_above_the_count(docs, monkeypatch):
    monkeypatch.setattr(language_model, "STATE_COUNT", 2)
    found = []
    for held_by_tasks in (1 << 19, 50):
        monkeypatch.setattr(language_model, "SHARED_WORDS", held_by_tasks)
        model = language_model.fit(docs, states=2, rounds=1)
        emitted = model.emit.sum(0, dtype=float)
        if model.tail is not None:
            emitted = emitted + list(model.tail.selectExpr("sum(s0)", "sum(s1)").first())
        assert emitted == pytest.approx(np.ones(2))
        found.append({i: r.score for i, r in by_id(language_model.score(docs, model)).items()})
    assert model.own == 50 and model.tail.count() > 400
    assert found[0] == pytest.approx(found[1])


def test_main_text_of_hand_written_pages(spark):
    # Pages made up by hand, with markup that the training layouts don't have.
    filler = "A sentence of the story, long enough to read. " * 6
    pages = {
        1: ("Just some words, no markup &amp; no tags.", "Just some words, no markup & no tags."),
        2: (f'<html><body><article><p>{filler}<a title="a > b" href="/x">link</a> end.</p></article></body></html>', f"{filler}link end."),
        3: (f'<body><nav><a href="/">Home</a></nav><article><section class="widget-intro"><p>{filler}</p></section></article></body>', filler.strip()),
        4: (f"<body><div id=a><p title='it's odd'>{filler}</p></div><footer>Legal</footer></body>", filler.strip()),
        5: ("<body><nav><a href='/'>Home</a></nav></body>", ""),
        6: (None, ""),
    }
    rows = spark.createDataFrame([(i, html) for i, (html, _) in pages.items()] * 2, "page_id int, html string")
    trees = main_text.fit(rows)
    found = main_text.extract(rows, trees).collect()
    assert len(found) == 12 and {r.page_id: r.text for r in found} == {i: text for i, (_, text) in pages.items()}
    assert main_text.extract(rows.where("page_id < 0"), trees).count() == 0


def test_repeated_and_null_ids_are_scored_alone(spark):
    texts = [(1, "a b c d"), (1, "a a b new words here"), (None, "a b"), (None, None), (2, "c d e f g")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    counts = Counter(w for _, t in texts for w in [*words(t), None])
    rows = language_model.score(docs, language_model.fit(docs, states=2, rounds=1)).collect()
    wanted = sorted((i or 0, len(words(t)) + 1, sum(math.log10((counts[w] + 1) / (sum(counts.values()) + len(counts) + 1)) for w in [*words(t), None])) for i, t in texts)
    found = sorted((r.doc_id or 0, r.n_known, r.base_score) for r in rows)
    assert [f[:2] for f in found] == [w[:2] for w in wanted] and [f[2] for f in found] == pytest.approx([w[2] for w in wanted])


def test_pipeline_stages_keep_columns_and_clean_rows(spark):
    line = "A line that stands in several documents."
    prose = " ".join(f"word{i}" for i in range(40))
    texts = [(1, f"{line}\nfirst"), (2, f"{line}\nsecond"), (3, f"{line}\nthird"), (4, prose), (4, prose), (5, prose), (6, None), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in texts], "doc_id bigint, text string, n_chars int, n_dropped int")
    lines = corpus_pipeline.drop_shared_lines(spark, docs, "")
    assert lines.columns == docs.columns
    left = {r.doc_id: (r.text, r.n_dropped) for r in lines.collect()}
    # The line of 4 and 4 stays in 5, so nothing is left of them.
    assert left == {1: ("first", 2), 2: ("second", 2), 3: (texts[2][1], 2), 5: (prose, 2), 6: ("", 2), None: ("no id", 2)}
    once = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert once.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in once.collect()) == [0, 1, 2, 3, 4, 6]


def test_pipeline_cuts_benchmark_passages(spark, tmp_path):
    # Made-up benchmark items: a long passage and a phrase that any text may contain.
    passage = " ".join(f"item{i}" for i in range(15))
    items = spark.createDataFrame([("a", passage), ("b", "word1 word2")], "item_id string, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    prose = " ".join(f"word{i}" for i in range(400))
    texts = [(1, prose), (2, f"{prose} {passage}, end"), (3, f"few words {passage}"), (4, None)]
    docs = spark.createDataFrame([(i, t, len(t or ""), "x") for i, t in texts], "doc_id bigint, text string, n_chars int, spans string")
    left = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    cut = f"{prose} , end"
    assert sorted(tuple(r) for r in left.collect()) == [(1, prose, len(prose), "x"), (2, cut, len(cut), "x"), (4, None, None, "x")]
