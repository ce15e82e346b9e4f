"""Repair the structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of user and assistant turns.
Every edit has a letter: K keeps a turn, R gives it the role that is due, D deletes it, I inserts an empty turn.
Of the cheapest edits the alphabetically least string of letters, the audit, decides.

A node is a turn that is still to be read and what was written last. Dynamic programming from the end gives
every node its cost, and an optimal arc is one that this cost allows. The letters of a node's optimal arcs differ,
so each node points along its least one. Pointers are then doubled: after k rounds they lead 2 ** k letters
ahead, and all nodes of the least path up to there are known.

Turns are put in one global order. The dynamic programming sees only a small number for each, in pieces of
at most ``PIECE_TURNS``: many whole conversations, or a part of a longer one. For parts, tasks first find the cost
between all states at both ends, and then the state that the least path arrives in.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from postscope.operators.ordering import with_positions
from postscope.operators.skew import hot_keys, salted_join
from postscope.sources.tables import stored

PIECE_TURNS = 1 << 16
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: What was written last: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn that is due: a user turn, but after one an assistant turn.
DUE = np.array([USER, USER, ASSISTANT, USER])
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
_SPACES = " \t\n\x0b\x0c\r"
_NEVER = np.int64(1) << 40
_DONE = np.array([0, _NEVER, _NEVER, 0])
_LETTERS = b"\0DIKR"
#: A turn's number: the state that it leads to by its initial (0: none), then whether it must go or was cut.
_MUST_GO, _CUT = 4, 8


def _with_inserts(cost: np.ndarray) -> np.ndarray:
    """The least cost of nodes (x states) when turns may be inserted before going on."""
    cost[:, USER] = np.minimum(cost[:, USER], INSERT + cost[:, ASSISTANT])
    for state in (NOTHING, SYSTEM, ASSISTANT):
        cost[:, state] = np.minimum(cost[:, state], INSERT + cost[:, USER])
    return cost


def _ways(codes: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Costs (turns x states) of deleting, keeping and re-roling turns, given the costs after them."""
    leads = codes & 3
    turn = np.where(codes & _MUST_GO, _NEVER, np.where(codes & _CUT, TRUNCATED, 0))[:, None]
    due = after[:, DUE]
    keep = np.where(leads[:, None] == DUE, due, _NEVER)
    keep[:, NOTHING] = np.where(leads == SYSTEM, after[:, SYSTEM], keep[:, NOTHING])
    return after + DELETE, keep + turn, due + turn + REROLE


def costs_to_go(codes: np.ndarray, lengths: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The cost of every node: per conversation a row for each turn and one for the end, whose costs are given."""
    first = np.cumsum(lengths + 1) - lengths - 1
    cost = np.zeros((len(codes) + len(lengths), 4), np.int64)
    cost[first + lengths] = ends
    order = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    for back, n in enumerate(active.tolist(), 1):
        own = order[:n]
        node = first[own] + lengths[own] - back
        cost[node] = _with_inserts(np.minimum.reduce(_ways(codes[node - own], cost[node + 1])))
    return cost


def least_arcs(codes: np.ndarray, lengths: np.ndarray, cost: np.ndarray, is_last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every node (4 a row), where its least optimal arc leads and which letter it has; ends lead to themselves.

    ``is_last`` tells for which conversations the end is known, so that turns may be inserted there.
    """
    rows, states = np.arange(len(cost))[:, None], np.arange(4)
    end = np.cumsum(lengths + 1) - 1
    is_turn = np.ones(len(cost), bool)
    is_turn[end] = False
    letter, leads = np.zeros((len(cost), 4), np.int8), rows * 4 + states
    delete, keep, rerole = (np.full((len(cost), 4), _NEVER) for _ in range(3))
    turns = np.flatnonzero(is_turn)
    delete[turns], keep[turns], rerole[turns] = _ways(codes, cost[turns + 1])
    kept = np.zeros(len(cost), np.int64)
    kept[turns] = codes & 3
    may_insert = is_turn.copy()
    may_insert[end] = is_last
    insert = np.where(may_insert[:, None], INSERT + cost[:, DUE], _NEVER)
    ways = (
        (rerole, 4 * (rows + 1) + DUE),
        (keep, 4 * (rows + 1) + kept[:, None]),
        (insert, 4 * rows + DUE),
        (delete, 4 * (rows + 1) + states),
    )
    for name, (way, target) in zip((4, 3, 2, 1), ways):  # the least letter comes last and stays
        optimal = (way == cost) & (cost < _NEVER)
        letter[optimal], leads[optimal] = name, np.broadcast_to(target, way.shape)[optimal]
    return leads.ravel(), letter.ravel()


def on_path(leads: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Which nodes the paths from ``entries`` visit."""
    visited = np.zeros(len(leads), bool)
    visited[entries] = True
    count = 0
    while (now := int(visited.sum())) > count:
        count = now
        visited[leads[np.flatnonzero(visited)]] = True
        leads = leads[leads]
    return visited


def audits(codes: np.ndarray, lengths: np.ndarray, ends: np.ndarray, is_last: np.ndarray, entry: np.ndarray) -> list[str]:
    """The letters of the least path at every turn; the last turn also has those after it."""
    cost = costs_to_go(codes, lengths, np.where(is_last[:, None], _with_inserts(_DONE[None].copy()), ends))
    leads, letter = least_arcs(codes, lengths, cost, is_last)
    first = np.cumsum(lengths + 1) - lengths - 1
    nodes = np.flatnonzero(on_path(leads, first * 4 + entry))
    nodes = nodes[letter[nodes] > 0]
    rows = nodes // 4
    # Inserts come before what happens to the turn.
    nodes = nodes[np.lexsort((nodes, letter[nodes] != 2, rows))]
    rows = nodes // 4
    conversation = np.searchsorted(first, rows, side="right") - 1
    turn = np.minimum(rows - conversation, np.cumsum(lengths)[conversation] - 1)
    text = np.frombuffer(_LETTERS, np.uint8)[letter[nodes]].tobytes().decode()
    cuts = np.searchsorted(turn, np.arange(len(codes) + 1)).tolist()
    return [text[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def _segments(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """A piece's turns in order, their numbers, and how many follow each other in the same conversation."""
    table = table.sort_by("position").combine_chunks()
    names = table["conv"].combine_chunks().dictionary_encode().indices.to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    return table, table["code"].to_numpy(), np.diff(np.append(starts, len(names)))


def _heads(table: pa.Table, lengths: np.ndarray) -> pa.Table:
    return table.take(pa.array(np.cumsum(lengths) - lengths))


def _part_states(turns: DataFrame) -> DataFrame:
    """For parts of long conversations: the costs after each part and the state in which the least path enters it.

    A conversation has one small row for each ``PIECE_TURNS`` of its turns, which one task puts together.
    """

    def between(table: pa.Table) -> pa.Table:
        table, codes, lengths = _segments(table)
        first = np.cumsum(lengths + 1) - lengths - 1
        goals = np.where(np.eye(4, dtype=bool), 0, _NEVER)
        costs = [costs_to_go(codes, lengths, np.tile(goal, (len(lengths), 1)))[first] for goal in goals]
        found = np.stack(costs, 2).reshape(len(lengths), 16)
        return _heads(table, lengths).select(["piece", "conv"]).append_column("between", pa.array(found.tolist(), pa.list_(pa.int64())))

    def after(table: pa.Table) -> pa.Table:
        table, cost, out = table.sort_by("piece"), _with_inserts(_DONE[None].copy())[0], []
        for costs in reversed(table["between"].to_pylist()):
            out.append(cost.tolist())
            cost = (np.array(costs).reshape(4, 4) + cost).min(1)
        return table.select(["piece", "conv"]).append_column("ends", pa.array(out[::-1], pa.list_(pa.int64())))

    def arrivals(table: pa.Table) -> pa.Table:
        table, codes, lengths = _segments(table)
        heads = _heads(table, lengths)
        ends, is_last = np.array(heads["ends"].to_pylist()), np.zeros(len(lengths), bool)
        leads, _ = least_arcs(codes, lengths, costs_to_go(codes, lengths, ends), is_last)
        at = (np.cumsum(lengths + 1) - lengths - 1)[:, None] * 4 + np.arange(4)
        while (leads[at] != at).any():
            at, leads = leads[at], leads[leads]
        return heads.select(["piece", "conv", "ends"]).append_column("exits", pa.array((at % 4).tolist(), pa.list_(pa.int64())))

    def entered(table: pa.Table) -> pa.Table:
        table, state, out = table.sort_by("piece"), NOTHING, []
        for exits in table["exits"].to_pylist():
            out.append(state)
            state = exits[state]
        return table.select(["piece", "conv", "ends"]).append_column("entry", pa.array(out, pa.int64()))

    key = "piece bigint, conv string"
    ends = turns.groupBy("piece").applyInArrow(between, f"{key}, between array<bigint>").groupBy("conv").applyInArrow(after, f"{key}, ends array<bigint>")
    ends = stored(ends, "part-costs")
    met = turns.join(ends, ["piece", "conv"])
    exits = met.groupBy("piece").applyInArrow(arrivals, f"{key}, ends array<bigint>, exits array<bigint>")
    return exits.groupBy("conv").applyInArrow(entered, f"{key}, ends array<bigint>, entry bigint")


def _ordered(turns: DataFrame, conv_col: str) -> DataFrame:
    """All turns with their ``position`` in the order of conversation, turn number (null first), role and text."""
    name = F.coalesce(F.concat(F.lit("="), F.col(conv_col).cast("string")), F.lit(""))
    texts = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select(name.alias("conv"), F.col(conv_col).alias("name"), F.col("turn").cast("bigint").alias("turn"), *texts)
    return with_positions(rows, [F.col(c).asc_nulls_first() for c in ("conv", "turn", "role", "text")])


def _numbered(ordered: DataFrame) -> DataFrame:
    """Per turn: ``conv``, ``position``, its ``fault`` and its number for the dynamic programming, ``code``."""
    parts = int(ordered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stripped = F.rtrim("text", F.lit(_SPACES))
    same = F.concat(F.length("conv"), F.lit(":"), "conv", F.length("role"), F.lit(":"), "role", "text")
    cut = ~F.right(stripped, F.lit(1)).isin(".", "!", "?")
    leads = F.coalesce(*(F.when(F.substring("role", 1, 1) == c, F.lit(n)) for c, n in _INITIALS.items()), F.lit(0))
    rows = ordered.select("conv", "position", leads.alias("leads"), (stripped == "").alias("blank"), cut.alias("cut"), F.unhex(F.md5(same)).alias("mark"))
    rows = stored(rows, "turn-marks")
    repeated = rows.where("NOT blank").groupBy("mark").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("copies"))
    repeated = stored(repeated.where("copies > 1"), "repeated-turns")
    rows = salted_join(rows, repeated.select("mark", "first"), "mark", hot_keys(repeated, "mark", "copies", parts), "position", "left")
    fault = F.when(F.col("blank"), "blank").when(F.col("position") > F.col("first"), "duplicate").when(F.col("cut"), "truncated")
    code = F.col("leads") + F.when(fault.isin("blank", "duplicate"), _MUST_GO).when(fault == "truncated", _CUT).otherwise(0)
    return rows.select("conv", "position", fault.alias("fault"), code.alias("code"))


def _audited(ordered: DataFrame) -> DataFrame:
    """Per turn: ``conv``, ``position``, ``fault`` and its letters of the conversation's ``audit``."""
    parts = int(ordered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = _numbered(ordered)
    sizes = stored(ordered.groupBy("conv").agg(F.count(F.lit(1)).alias("turns"), F.min("position").alias("start")), "conversation-sizes")
    whole = F.col("turns") <= PIECE_TURNS
    # Parts of long conversations are counted on from the pieces of whole ones, which keeps both apart.
    piece = F.expr(f"CASE WHEN turns <= {PIECE_TURNS} THEN start ELSE position + {1 << 50} END div {PIECE_TURNS}")
    last = whole | (F.expr(f"position div {PIECE_TURNS}") == F.expr(f"(start + turns - 1) div {PIECE_TURNS}"))
    turns = salted_join(numbered, sizes, "conv", hot_keys(sizes, "conv", "turns", parts), "position")
    turns = stored(turns.select("conv", "position", "fault", "code", piece.alias("piece"), whole.alias("whole"), last.alias("last")), "turn-pieces")
    joined = turns.where("whole").select("*", F.lit(None).cast("array<bigint>").alias("ends"), F.lit(NOTHING).cast("bigint").alias("entry"))
    if not sizes.where(~whole).isEmpty():
        long = turns.where("NOT whole")
        states = _part_states(long.select("conv", "position", "code", "piece"))
        joined = joined.unionByName(long.join(states, ["piece", "conv"]).select(joined.columns))

    def audit(table: pa.Table) -> pa.Table:
        table, codes, lengths = _segments(table)
        heads = _heads(table, lengths)
        ends = np.array([e or [0] * 4 for e in heads["ends"].to_pylist()])
        is_last = heads["last"].to_numpy()
        found = audits(codes, lengths, ends, is_last, heads["entry"].to_numpy())
        return table.select(["conv", "position", "fault"]).append_column("audit", pa.array(found, pa.string()))

    return joined.groupBy("piece").applyInArrow(audit, "conv string, position bigint, fault string, audit string")


def _edited(state: int, audit: str, role: str, text: str) -> tuple[int, list[tuple[str, str | None, str | None]]]:
    """What was written last after a turn's edits, and each edit with the role and text that it writes."""
    done: list[tuple[str, str | None, str | None]] = []
    for letter in audit:
        if letter == "D":
            done.append((letter, None, None))
            continue
        state = _INITIALS[role[0]] if letter == "K" else int(DUE[state])
        done.append((letter, role if letter == "K" else _ROLES[state], "" if letter == "I" else text))
    return state, done


def _read_in_order(turns: DataFrame, conv_col: str) -> DataFrame:
    """Every turn after a row with its audit, whole conversations in order in each partition."""
    ordered = _ordered(turns, conv_col)
    texts = ordered.withColumns({"fault": F.lit(None).cast("string"), "audit": F.lit(None).cast("string")})
    both = texts.unionByName(_audited(ordered), allowMissingColumns=True)
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return both.repartition(parts, "conv").sortWithinPartitions("conv", "position", F.col("audit").isNull())


def _edits(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, list[tuple[str, str | None, str | None]]]]:
    """Turns with their ``fault`` and edits, from rows as ``_read_in_order`` puts them."""
    conv, state, found = None, NOTHING, {}
    for batch in batches:
        for row in batch.to_pylist():
            if row["audit"] is not None:
                found = row
                continue
            if row["conv"] != conv:
                conv, state = row["conv"], NOTHING
            state, done = _edited(state, found["audit"], row["role"], row["text"])
            yield row | {"fault": found["fault"]}, done


def repaired_turns(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """All edits: the conversation's id, ``turn`` it belongs to, ``at`` (its number), ``edit``, ``role`` and ``text``.

    Rows other than deletions (D, whose role and text are null) are the repaired conversations in order of
    ``at``. See ``repair_report`` for rules and odd input.
    """
    kind = turns.schema[conv_col].dataType
    names = ["name", "turn", "at", "edit", "role", "text"]
    types = [to_arrow_type(kind), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, conv, at, size = [], None, 0, 0
        for turn, done in _edits(batches):
            at = at if turn["conv"] == conv else 0
            conv = turn["conv"]
            for edit in done:
                at, size = at + 1, size + len(edit[2] or "") + 100
                rows.append((turn["name"], turn["turn"], at, *edit))
            if size > 1 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    schema = f"name {kind.simpleString()}, turn bigint, at bigint, edit string, role string, text string"
    return _read_in_order(turns, conv_col).mapInArrow(write, schema).withColumnRenamed("name", conv_col)


class _Report:
    """Adds up one conversation while its turns pass by."""

    def __init__(self, name) -> None:
        self.name, self.letters, self.digest, self.written = name, [], sha256(), False
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.initial, self.first, self.turn, self.distinct = None, None, None, 0

    def add(self, row: dict, done: list[tuple[str, str | None, str | None]]) -> None:
        if row["turn"] is not None and row["turn"] != self.turn:
            self.first = row["turn"] if self.first is None else self.first
            self.turn, self.distinct = row["turn"], self.distinct + 1
        initial = _INITIALS.get(row["role"][:1], NOTHING)
        self.counts["illegal"] += self.initial is not None and (self.initial, initial) not in _LEGAL
        self.initial = initial
        if row["fault"]:
            self.counts[row["fault"]] += 1
        for letter, role, text in done:
            self.letters.append(letter)
            self.counts["cost"] += {"D": DELETE, "I": INSERT, "R": REROLE, "K": 0}[letter]
            self.counts["cost"] += TRUNCATED if letter in "KR" and row["fault"] == "truncated" else 0
            if letter != "D":
                self.digest.update(("\n" * self.written + f"{role}:{text}").encode())
                self.written = True

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.distinct if self.distinct else 0
        return (self.name, gaps, *self.counts.values(), "".join(self.letters), self.digest.hexdigest())


def repair_report(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Per conversation: what was wrong with it, and its cheapest repair.

    Columns: the id, ``gaps`` in the turn numbers, turns by their first fault (``blank``; ``duplicate``, with role
    and text seen before; ``truncated``, without an end of sentence), ``illegal`` neighbours by role, the ``cost`` of
    the repair, its ``audit`` and ``repaired_sha256`` of the lines ``role:text``.

    Blank and duplicate turns must go; keeping a truncated one costs 1. Deleting costs 3, re-roling and inserting
    2. Null roles and texts count as one space, null turn numbers come first and have no gaps, and turns of the
    same number are ordered by role and text. Rows without an id form one conversation.
    """
    kind = turns.schema[conv_col].dataType
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    types = [to_arrow_type(kind), *[pa.int64()] * len(counts), pa.string(), pa.string()]
    names = ["name", *counts, "audit", "repaired_sha256"]

    def listed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, conv, report = [], None, None
        for turn, done in _edits(batches):
            if turn["conv"] != conv:
                rows += [report.row()] if report else []
                conv, report = turn["conv"], _Report(turn["name"])
                if len(rows) >= 1000:
                    yield listed(rows)
                    rows = []
            report.add(turn, done)
        if report:
            yield listed([*rows, report.row()])

    schema = f"name {kind.simpleString()}, {', '.join(f'{c} bigint' for c in counts)}, audit string, repaired_sha256 string"
    return _read_in_order(turns, conv_col).mapInArrow(summarise, schema).withColumnRenamed("name", conv_col)
