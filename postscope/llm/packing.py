"""Pack documents into training sequences of several permitted lengths by best fit.

Documents are dealt into groups of a bounded number of tokens, and each group is packed on its own,
longest pieces first. A piece goes where it leaves the least room. If it fits nowhere, a sequence of the
length with the least cost per token that the group can still put into it is opened. A sequence costs a
fixed overhead, its length, and the square of its length for attention. At the end every sequence
shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscope.sources.tables import stored

CAPACITIES = (512, 1024, 2048, 4096)
GROUP_TOKENS = 1 << 22
OVERHEAD = 128
#: Length at which attention costs as much as everything else that grows with the tokens.
ATTENTION_LENGTH = 8192


def best_fit(lengths: Sequence[int], capacities: Sequence[int], overhead: int = OVERHEAD) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces given from longest to shortest: each piece's sequence and offset, each sequence's capacity.

    ``overhead`` is the fixed cost of a sequence in tokens.
    """
    capacities = sorted(capacities)
    cost = {c: overhead + c + c * c / ATTENTION_LENGTH for c in capacities}
    rest = sum(lengths)
    room: list[tuple[int, int]] = []  # (free tokens, sequence), sorted
    used: list[int] = []
    limit: list[int] = []
    bins, offsets = [], []
    for length in lengths:
        at = bisect_left(room, (length, -1))
        if at < len(room):
            free, chosen = room.pop(at)
        else:
            fitting = [c for c in capacities if c >= length]
            free = min(fitting, key=lambda c: (cost[c] / max(1, min(c, rest)), c))
            chosen = len(used)
            used.append(0)
            limit.append(free)
        bins.append(chosen)
        offsets.append(used[chosen])
        used[chosen] += length
        rest -= length
        if free > length:
            insort(room, (free - length, chosen))
    return bins, offsets, [next(c for c in capacities if c >= n) for n in used]


def pack(
    docs: DataFrame,
    capacities: Sequence[int] = CAPACITIES,
    overhead: int = OVERHEAD,
    group_tokens: int = GROUP_TOKENS,
    id_col: str = "doc_id",
    length_col: str = "n_tokens",
) -> DataFrame:
    """Place every document in sequences: one row per piece of a document.

    Columns: the id, ``start`` and ``length`` of the piece in the document's tokens, ``sequence_id``,
    ``capacity`` of the sequence and ``offset`` of the piece in it. Documents longer than the largest
    capacity are cut into pieces of that capacity and a rest. Null and zero lengths take no room and
    give no row. Repeated ids are packed as separate documents.
    """
    largest = max(capacities)
    rows = docs.select(F.col(id_col).alias("id"), F.col(length_col).cast("bigint").alias("tokens")).where("tokens > 0")
    rows = stored(rows, "lengths")  # counting tokens is dear, and the total is needed first
    total = rows.agg(F.sum("tokens")).first()[0] or 0
    groups = -(-total // group_tokens) or 1
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tokens") - 1, F.lit(largest).cast("bigint")))
    pieces = rows.select("id", "tokens", starts.alias("start")).select(
        # Pieces of one long document spread over the groups as well.
        F.pmod(F.xxhash64("id", "start"), F.lit(groups)).alias("pack_group"),
        "id",
        "start",
        F.least(F.lit(largest), F.col("tokens") - F.col("start")).cast("bigint").alias("length"),
    )

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("id", "ascending"), ("start", "ascending")])
        bins, offsets, sizes = best_fit(table["length"].to_pylist(), capacities, overhead)
        bins = np.array(bins, np.int64)
        return pa.table(
            {
                "id": table["id"],
                "start": table["start"],
                "length": table["length"],
                "sequence_id": pa.array((table["pack_group"][0].as_py() << 32) + bins),
                "capacity": pa.array(np.array(sizes, np.int64)[bins]),
                "offset": pa.array(offsets, pa.int64()),
            }
        )

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, start bigint, length bigint, sequence_id bigint, capacity bigint, offset bigint"
    return pieces.groupBy("pack_group").applyInArrow(place, schema).withColumnRenamed("id", id_col)
