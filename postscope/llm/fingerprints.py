"""Document fingerprints that can be subtracted: invertible Bloom lookup tables of paragraph digests.

A table has three parts. Every paragraph digest falls into one cell of each part, and a cell keeps how
many digests it got, their XOR and the XOR of their check hashes. Subtracting two tables cancels what
the documents share. Cells with one digest left then give it away, and removing it elsewhere frees more
cells until all differing digests are known. If the cells run out first, larger tables are tried, and
at last the digests themselves are compared. All of it is built-in column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 3
FINGERPRINT_CELLS = 12
#: Sizes of the tables that every document gets, in the order in which they are tried.
CELLS = (FINGERPRINT_CELLS, 36)
#: Sizes that are tried next, with tables made only for the pairs of documents that need them.
LARGER_CELLS = (144,)
ROUNDS = 8


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit hashes of the text's lines; null counts as one empty line."""
    return F.array_distinct(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.xxhash64(line)))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest)


def _place(digest: Column, part: Column, third: int) -> Column:
    """The digest's cell in a part of the table: each part reads its own 20 bits of the digest."""
    shifted = F.call_function("shiftrightunsigned", digest, (part * 20).cast("int"))
    return F.pmod(shifted.bitwiseAND(F.lit(0xFFFFF)), F.lit(third))


def _falls_in(digest: Column, cell: Column, cells: int) -> Column:
    """Whether ``digest`` belongs to ``cell``."""
    third = cells // PARTS
    return _place(digest, F.floor(cell / third), third) == cell % third


def _xor(values: Column, of=lambda x: x) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(of(x)))


def table(digests: Column, cells: int) -> Column:
    """The cells of a set of digests: an array of (n, digest, check)."""
    third = cells // PARTS

    def placed(digest: Column) -> Column:
        places = [_place(digest, F.lit(part), third).cast("int").alias(f"in{part}") for part in range(PARTS)]
        return F.struct(digest.alias("digest"), _check(digest).alias("check"), *places)

    def cell(own: Column) -> Column:
        sums = _xor(own, lambda p: p["digest"]), _xor(own, lambda p: p["check"])
        return F.struct(F.size(own).alias("n"), sums[0].alias("digest"), sums[1].alias("check"))

    def part_of(every: Column, part: int) -> Column:
        numbers = F.sequence(F.lit(0), F.lit(third - 1))
        return F.transform(numbers, lambda i: _let(F.filter(every, lambda p: p[f"in{part}"] == i), cell))

    return _let(F.transform(digests, placed), lambda every: F.concat(*(part_of(every, part) for part in range(PARTS))))


def subtract(a: Column, b: Column) -> Column:
    """Cells of what only one of two tables holds."""
    return F.zip_with(
        a,
        b,
        lambda x, y: F.struct(
            (x["n"] - y["n"]).alias("n"),
            x["digest"].bitwiseXOR(y["digest"]).alias("digest"),
            x["check"].bitwiseXOR(y["check"]).alias("check"),
        ),
    )


def peel(difference: Column, cells: int) -> Column:
    """The differing digests as an array of (n, digest), n being 1 or -1 by side; null if the table is too small."""

    def pure(state: Column) -> Column:
        alone = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["check"] == _check(c["digest"])))
        return F.array_distinct(F.transform(alone, lambda c: F.struct(c["n"].alias("n"), c["digest"].alias("digest"))))

    def without(cell: Column, gone: Column) -> Column:
        return F.struct(
            (cell["n"] - F.aggregate(gone, F.lit(0), lambda acc, p: acc + p["n"])).alias("n"),
            cell["digest"].bitwiseXOR(_xor(gone, lambda p: p["digest"])).alias("digest"),
            cell["check"].bitwiseXOR(_xor(gone, lambda p: _check(p["digest"]))).alias("check"),
        )

    def round_(state: Column, _: Column) -> Column:
        def remove(found: Column) -> Column:
            left = F.transform(
                state["cells"],
                lambda c, i: _let(F.filter(found, lambda p: _falls_in(p["digest"], i, cells)), lambda gone: without(c, gone)),
            )
            return F.struct(left.alias("cells"), F.concat(state["found"], found).alias("found"))

        return _let(pure(state), lambda found: F.when(F.size(found) == 0, state).otherwise(remove(found)))

    start = F.struct(difference.alias("cells"), F.array().cast("array<struct<n:int,digest:bigint>>").alias("found"))
    end = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, round_)
    emptied = lambda s: F.forall(s["cells"], lambda c: (c["n"] == 0) & (c["digest"] == 0) & (c["check"] == 0))
    return _let(end, lambda s: F.when(emptied(s), s["found"]))


def tables(digests: Column, sizes: tuple[int, ...] = CELLS) -> Column:
    """The tables of a set of digests in all sizes, with the digests themselves."""
    return F.struct(digests.alias("digests"), *(table(digests, m).alias(f"cells{m}") for m in sizes))


def differing_digests(a: Column, b: Column, sizes: tuple[int, ...] = CELLS, larger: tuple[int, ...] = LARGER_CELLS) -> Column:
    """Digests that only one of two documents' ``tables`` holds, from the smallest table that can be peeled."""

    def retried(m: int) -> Column:
        # A cell gives away one digest at most, so no table can tell more digests than it has cells.
        fits = F.abs(F.size(a["digests"]) - F.size(b["digests"])) <= m
        return F.when(fits, peel(subtract(table(a["digests"], m), table(b["digests"], m)), m))

    tries = [peel(subtract(a[f"cells{m}"], b[f"cells{m}"]), m) for m in sizes] + [retried(m) for m in larger]
    only = lambda x, y, n: F.transform(
        F.array_except(x["digests"], y["digests"]), lambda d: F.struct(F.lit(n).alias("n"), d.alias("digest"))
    )
    return F.coalesce(*tries, F.concat(only(a, b, 1), only(b, a, -1)))


def likeness(a: Column, b: Column) -> Column:
    """Shared digests over all digests of two documents, from the number of differing ones."""
    both = F.size(a["digests"]) + F.size(b["digests"])
    return _let(F.size(differing_digests(a, b)), lambda n: (both - n) / (both + n))


def fingerprint(tables: Column) -> Column:
    """The smallest table as text: per cell the number of digests, their XOR and their checks' XOR in hex."""
    cells = F.transform(
        tables[f"cells{FINGERPRINT_CELLS}"], lambda c: F.concat_ws(":", F.hex(c["n"]), F.hex(c["digest"]), F.hex(c["check"]))
    )
    return F.array_join(cells, ".")


def with_next(docs: DataFrame, id_col: str, parts: int) -> DataFrame:
    """``id``, ``text`` and the ``next_text`` of the next smaller id; the smallest id is followed by the largest.

    Ids are dealt into ranges of about equal size. The largest id of each range is copied to the range
    above it, so every range holds the next text of all its documents and no range is searched twice.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    cuts = rows.agg(F.percentile_approx("id", shares, 10_000)).first()[0] or []
    cuts = sorted(set(cuts))
    # Ranges are found by comparing with at most ``parts`` cuts: (.., cut 1], (cut 1, cut 2], ...
    place = reduce(lambda acc, c: acc + (F.col("id") > c).cast("int"), cuts, F.lit(0))
    tops = [r[1] for r in rows.groupBy(place.alias("r")).agg(F.max("id")).orderBy("r").collect() if r[1] is not None]
    place = reduce(lambda acc, c: acc + (F.col("id") > c).cast("int"), tops[:-1], F.lit(0))
    guest = F.when(F.col("id").isin(tops), F.struct(F.pmod(place + 1, F.lit(max(1, len(tops)))).alias("range"), F.lit(1).alias("guest")))
    own = F.struct(place.alias("range"), F.lit(0).alias("guest"))
    dealt = rows.select("id", "text", F.explode(F.array_compact(F.array(own, guest))).alias("at")).select("at.*", "id", "text")
    order = Window.partitionBy("range").orderBy("guest", F.col("id").desc_nulls_last(), "text")
    return dealt.withColumn("next_text", F.lead("text").over(order)).where("guest = 0").drop("range", "guest")


def compare_with_edited(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Fingerprint every document and an edited version whose last third comes from the next document.

    The last ``floor(n_chars / 3)`` code points are replaced by as many from the start of the document
    with the next smaller id, or by all of it if it is shorter; the smallest id is followed by the largest.
    Columns: the id, ``n_chars``, ``edited_sha256``, both fingerprints, and the likeness (0 to 1) of the
    document's digests to the edited version's and to the next document's. Null text counts as empty.
    Ids are integers and should be unique and not null; equal ids follow each other in text order.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n, cut = F.col("n_chars"), F.floor(F.col("n_chars") / 3).cast("int")
    rows = with_next(docs, id_col, parts).withColumn("n_chars", F.length("text"))
    rows = rows.withColumn("edited", F.concat(F.substring("text", F.lit(1), n - cut), F.substring(F.coalesce("next_text", "text"), F.lit(1), cut)))
    rows = rows.select(
        F.col("id"),
        n.cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        paragraph_digests(F.col("text")).alias("own"),
        paragraph_digests(F.col("edited")).alias("new"),
        paragraph_digests(F.coalesce("next_text", "text")).alias("next"),
    )
    rows = rows.select("id", "n_chars", "edited_sha256", *(tables(F.col(c)).alias(c) for c in ("own", "new", "next")))
    return rows.select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col),
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("new")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("new")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
