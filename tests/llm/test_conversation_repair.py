"""The repair of conversations against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from postscope.llm import conversation_repair

SPACES = " \t\n\x0b\x0c\r"


def best_repair(turns):
    """(cost, audit, lines) by trying every edit at every turn; ``turns`` are in order, with their fault."""
    after = {"": (0, "", []), "a": (0, "", [])}
    for turn in [*reversed(turns), None]:
        for _ in range(3):  # inserts before the turn that follows
            for last in ("", "s", "u", "a"):
                due = ("a", "assistant:") if last == "u" else ("u", "user:")
                if due[0] in after:
                    cost, audit, lines = after[due[0]]
                    after[last] = min(after.get(last, (1 << 30,)), (cost + 2, "I" + audit, [due[1], *lines]))
        if turn is None:
            return after[""]
        (role, text), fault = turn
        before = {}
        for last in ("", "s", "u", "a"):
            due = ("a", "assistant") if last == "u" else ("u", "user")
            ways = [("D", 3, last, [])]
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                ways.append(("R", 2 + cut, due[0], [f"{due[1]}:{text}"]))
                if role[:1] == due[0] or (role[:1] == "s" and not last):
                    ways.append(("K", cut, role[:1], [f"{role}:{text}"]))
            found = [(after[to][0] + cost, letter + after[to][1], line + after[to][2]) for letter, cost, to, line in ways if to in after]
            if found:
                before[last] = min(found)
        after = before


def expected(rows):
    conversations = defaultdict(list)
    for conv, turn, role, text in rows:
        conversations[conv].append((turn, role or " ", text if text is not None else " "))
    out = {}
    for conv, turns in conversations.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        seen, faults = set(), []
        for _, *own in turns:
            end = own[1].rstrip(SPACES)[-1:]
            faults.append("blank" if not end else "duplicate" if tuple(own) in seen else None if end in ".!?" else "truncated")
            seen.add(tuple(own))
        numbers = {t[0] for t in turns} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit, lines = best_repair([(t[1:], f) for t, f in zip(turns, faults)])
        counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        out[conv] = (gaps, *counts, illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest())
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    texts = ["Yes.", "No!", "Why?\n", "well", "", " \t", None, "Yes.", "cut off.x", "Ünï 漢字."]
    made = []
    for conv in [*range(60), None]:
        for turn in range(rng.choice([1, 2, 5, 9, 30])):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            made.append((conv, rng.choice([turn, turn, turn + 3, None]), role, rng.choice(texts) if rng.random() < 0.5 else f"Text {turn}."))
    return made


@pytest.mark.parametrize("piece_turns", [1 << 16, 4])
def test_repairs_match_a_search_over_all_edits(spark, monkeypatch, rows, piece_turns):
    monkeypatch.setattr(conversation_repair, "PIECE_TURNS", piece_turns)
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").selectExpr("*", "1 AS position", "'x' AS audit")
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_report(turns).collect()}
    assert found == expected(rows)


def test_repaired_turns_alternate(spark, rows):
    turns = spark.createDataFrame(rows[:120], "conv_id int, turn int, role string, text string")
    kept = defaultdict(list)
    for r in conversation_repair.repaired_turns(turns).where("edit <> 'D'").orderBy("conv_id", "at").collect():
        kept[r.conv_id].append(f"{r.role}:{r.text}")
    wanted = expected(rows[:120])
    assert {c: sha256("\n".join(lines).encode()).hexdigest() for c, lines in kept.items()} == {c: w[-1] for c, w in wanted.items() if set(w[-2]) - {"D"}}


def test_no_turns_give_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id string, turn bigint, role string, text string")
    assert conversation_repair.repair_report(turns).count() == 0
    assert conversation_repair.repaired_turns(turns).count() == 0
