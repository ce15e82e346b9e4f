"""Group documents by links between similar sets that share a key, in blocks of bounded size.

Sets that are alike share at least one of their keys. They are compared in these steps:

1. Documents with equal sets become one set with one representative.
2. Under every key, the set with most company is compared with the others. That links the bulk of large
   groups without comparing all pairs.
3. Under keys whose other sets still form several components, every set outside the largest component is
   compared with all sets of other components, each pair under the first key that it shares.

Only keys, sizes and ids take part in finding out who meets whom. Sets are sent once these are known, to
blocks of at most about ``BLOCK_SHINGLES`` n-grams each. Keys and representatives with a large share of all
rows are dealt over several tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postscope.llm.arrowtext import slices
from postscope.llm.shingles import shingle_sets
from postscope.operators.graph import components
from postscope.operators.skew import hot_keys, salted_join
from postscope.sources.tables import stored

#: N-grams that one block of sets holds, about; larger groups are cut into several blocks.
BLOCK_SHINGLES = 1 << 19
#: Bits of the filter that keeps sets without company from being sent; its size does not depend on the input.
FILTER_BITS = 1 << 26
_TEXT_BYTES = 4 << 20

#: The keys of some sets (as many for each or none), and a sketch of each that helps to compare it, if any.
Describe = Callable[[list[np.ndarray]], tuple[list[np.ndarray], list[bytes | None]]]
#: Built from a block's members, it gives the positions of those similar to a query, but for the marked ones.
Matcher = Callable[[list[dict]], Callable[[dict, np.ndarray], Iterable[int]]]


def _block_links(matcher: Matcher):
    """Links between queries and members of each block; rows arrive sorted by block."""

    def of_block(rows: list[dict]) -> list[tuple]:
        members = [r for r in rows if not r["is_query"]]
        if not members:  # queries go to all blocks of their group, also to those that no member fell into
            return []
        similar = matcher(members)
        groups = np.array([r["component"] for r in members])
        keys = np.array([r["keys"] for r in members], np.int64)
        shared = rows[0]["shared"]
        found = []
        for r in rows:
            if r["is_query"]:
                done = groups == r["component"]
                if shared is not None:
                    own = np.array(r["keys"], np.int64)
                    done |= (keys == own).argmax(1) < (own == shared).argmax()
                found += [(r["id"], members[i]["id"]) for i in similar(r, done)]
        return found

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[dict] = []
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if block and block[0]["block"] != row["block"]:
                    found += of_block(block)
                    block = []
                block.append(row)
            yield _links(found, batch)
        if block:
            yield _links(of_block(block), batch)

    def _links(found: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
        kind = like.schema.field("id").type
        return pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], kind), pa.array([y for _, y in found], kind)], ["a", "b"])

    return links


def _compare(blocks: DataFrame, sets: DataFrame, matcher: Matcher) -> DataFrame:
    """Links (a, b) between the queries and members of ``blocks``."""
    kind = sets.schema["id"].dataType.simpleString()
    rows = blocks.join(sets, "id")
    parts = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(parts, "block").sortWithinPartitions("block")
    return rows.mapInArrow(_block_links(matcher), f"a {kind}, b {kind}")


def _dealt(big: DataFrame, small: DataFrame, key: str, counts: DataFrame, count: str) -> DataFrame:
    """``big`` joined to ``small`` on ``key``; by ``counts``, keys of many rows go to several tasks."""
    parts = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return salted_join(big, small, key, hot_keys(counts, key, count, parts), "id")


def _blocks(rows: DataFrame, group: str, part: Column, is_query: bool) -> DataFrame:
    """``rows`` as queries or members of the block ``part`` of their group, a hub or a key."""
    block = F.xxhash64(F.lit(group), group, part.cast("bigint")).alias("block")
    shared = F.col("key") if group == "key" else F.lit(None).cast("bigint")
    return rows.select(block, F.lit(is_query).alias("is_query"), "id", "component", shared.alias("shared"))


def _meetings(live: DataFrame, company: DataFrame) -> DataFrame:
    """The sets under each key, without its ``hub``, the one with most company."""
    busy = live.groupBy("id").agg(F.sum("company").alias("degree"))
    hubs = live.join(busy, "id").groupBy("key").agg(F.min_by("id", F.struct(-F.col("degree"), "id")).alias("hub"))
    return stored(_dealt(live, hubs, "key", company, "company").where("id <> hub"), "set-meetings")


def _hub_blocks(meetings: DataFrame) -> DataFrame:
    """Every hub as a query and the sets that it meets as members."""
    stars = meetings.select("hub", "id", "n").distinct()
    cut = stars.groupBy("hub").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("parts"), F.count(F.lit(1)).alias("members"))
    cut = stored(cut, "hubs")
    members = _dealt(stars, cut.select("hub", "parts"), "hub", cut, "members").withColumn("component", F.col("id"))
    queries = cut.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    queries = queries.withColumn("id", F.col("hub")).withColumn("component", F.col("hub"))
    return _blocks(members, "hub", F.pmod(F.xxhash64("id"), "parts"), False).unionByName(_blocks(queries, "hub", F.col("part"), True))


def _mixed_blocks(meetings: DataFrame, company: DataFrame, joined: DataFrame) -> DataFrame:
    """Under each key with several components, all sets as members and those outside the largest one as queries."""
    labelled = meetings.where("company > 2").join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = labelled.groupBy("key", "component").agg(F.count(F.lit(1)).alias("sets"), F.sum("n").alias("n"))
    mixed = sizes.groupBy("key").agg(
        F.max_by("component", F.struct("sets", "component")).alias("largest"),
        F.max_by("n", F.struct("sets", "component")).alias("largest_n"),
        F.sum("n").alias("all_n"),
        F.count(F.lit(1)).alias("components"),
    )
    mixed = mixed.where("components > 1").select(
        "key",
        "largest",
        F.ceil(F.col("all_n") / BLOCK_SHINGLES).alias("rows"),
        F.ceil((F.col("all_n") - F.col("largest_n")) / BLOCK_SHINGLES).alias("columns"),
    )
    dealt = _dealt(labelled, mixed, "key", company, "company")
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    row, column = F.pmod(F.xxhash64("id"), F.col("rows")), F.pmod(F.xxhash64("id"), F.col("columns"))
    members = dealt.withColumn("row", row).withColumn("column", each("columns"))
    queries = dealt.where("component <> largest").withColumn("column", column).withColumn("row", each("rows"))
    at = F.col("row") * F.col("columns") + F.col("column")
    return _blocks(members, "key", at, False).unionByName(_blocks(queries, "key", at, True))


def _spot() -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))


def _marked_spots(ids: DataFrame) -> np.ndarray:
    """A bit for every spot that one of ``ids`` falls on. Spots may be shared, so it only tells who is surely absent."""
    number = _spot() + 1  # bitmaps count from 1
    bits = ids.select(F.bitmap_bucket_number(number).alias("part"), F.bitmap_bit_position(number).alias("bit"))
    marked = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for part, found in bits.groupBy("part").agg(F.bitmap_construct_agg("bit")).collect():
        marked[part - 1] = np.frombuffer(found, np.uint8)
    return marked.ravel()


def similar_groups(docs: DataFrame, words: int, describe: Describe, matcher: Matcher, id_col: str) -> DataFrame:
    """Per document: the id, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    ``words`` is the length of an n-gram. Rows without an id stay alone.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col("text").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _TEXT_BYTES):
            own = list(shingle_sets(batch.column("text"), words))
            marks = [xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in own]
            sizes, keys = pa.array([len(x) for x in own], pa.int64()), pa.array(describe(own)[0], pa.list_(pa.int64()))
            columns = [batch.column("id"), sizes, pa.array(marks, pa.binary()), keys]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "mark", "keys"])

    every = stored(rows.mapInArrow(summarise, f"id {kind}, n bigint, mark binary, keys array<bigint>"), "set-keys")
    heads = every.where("mark IS NOT NULL").groupBy("mark").agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("copies"))
    heads = stored(heads, "set-heads")
    own = every.join(heads.select(F.col("head").alias("id"), "mark"), ["id", "mark"], "left_semi")
    own = own.select("id", "n", F.posexplode("keys").alias("order", "key"))
    company = own.groupBy("key", "order").agg(F.count(F.lit(1)).alias("company"), F.bit_xor(F.xxhash64("id")).alias("members"))
    # Several keys often hold the same sets; the first is enough.
    company = company.where("company > 1").groupBy("members", "company").agg(F.min_by("key", "order").alias("key"))
    company = stored(company.select("key", "company"), "set-company")
    live = stored(_dealt(own.select("id", "n", "key"), company, "key", company, "company"), "set-groups")
    marked = rows.sparkSession.sparkContext.broadcast(_marked_spots(live))

    def list_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spot = batch.column("spot").to_numpy()
            batch = batch.filter(pa.array((marked.value[spot >> 3] >> (spot & 7) & 1).astype(bool)))
            for part in slices([batch], "text", _TEXT_BYTES):
                own = list(shingle_sets(part.column("text"), words))
                keys, sketches = describe(own)
                columns = [pa.array([s.tobytes() for s in own], pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], ["id", "shingles", "keys", "sketch"])

    spotted = rows.where("id IS NOT NULL").withColumn("spot", _spot())
    sets = stored(spotted.mapInArrow(list_shingles, f"id {kind}, shingles binary, keys array<bigint>, sketch binary"), "sets")

    meetings = _meetings(live, company)
    joined = components(_compare(_hub_blocks(meetings), sets, matcher))
    more = _compare(_mixed_blocks(meetings, company, joined), sets, matcher)
    joined = components(more.unionByName(joined.select(F.col("id").alias("a"), F.col("component").alias("b"))))
    labels = heads.join(joined.select(F.col("id").alias("head"), "component"), "head", "left")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = salted_join(every.drop("keys"), labels, "mark", hot_keys(heads, "mark", "copies", parts), "id", "left")
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "head", "id").alias("component_id"))
