"""Shards of nearly equal size from a k-d tree over document metadata.

The tree splits the documents at the weighted median of the metadata dimension
in which they spread most, again and again, so a shard holds documents of
similar language, source and length.  Medians come from histograms that Spark
sums up and the driver narrows down; rows never meet in one place.  Texts that
would make the halves uneven get a shard first, and the tree fills up the rest.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heapreplace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from reviewlens.llm.components import stored

DIMENSIONS = ("language", "origin", "length")
BIN_BITS = 12
"""Each pass over the metadata narrows a median down by this many bits."""

VALUE_BITS, TIE_BITS = 20, 28
ROWS_A_BUCKET = 200_000


@dataclass
class Node:
    """A part of the documents for the shards from ``first`` on; a leaf if not split."""

    first: int
    shards: int
    dimension: str = ""
    cut: int = 0
    below: Node | None = None
    above: Node | None = None

    def leaves(self) -> list[Node]:
        return self.below.leaves() + self.above.leaves() if self.below else [self]

    def place(self) -> Column:
        """The first shard of the leaf that a row belongs to."""
        if not self.below:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) < self.cut, self.below.place()).otherwise(self.above.place())


def coordinate(value: Column) -> Column:
    """A place on a dimension: the value from 0 to 1, then the text's hash to tell equal values apart."""
    whole = F.floor(F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)) * ((1 << VALUE_BITS) - 1)).cast("long")
    return F.shiftleft(whole, TIE_BITS) + F.shiftrightunsigned("part", 64 - TIE_BITS)


def named_place(name: str) -> Column:
    """A fixed place from 0 to 1 for each name; null has one too."""
    return F.shiftrightunsigned(F.xxhash64(name), 11) / float(1 << 53)


def place_heavy(groups: list[Row], room: list[float]) -> list[tuple[int, int]]:
    """The text hash and shard of the ``groups``, largest first, that fit in the emptiest shard.

    Their bytes are taken from the ``room`` of their shards.
    """
    empty, placed = [(-bytes_, shard) for shard, bytes_ in enumerate(room)], []
    for group in groups:
        shard = empty[0][1]
        if group["bytes"] <= room[shard]:
            room[shard] -= group["bytes"]
            heapreplace(empty, (-room[shard], shard))
            placed.append((group["text_hash"], shard))
    return placed


def medians(groups: DataFrame, nodes: list[Node], place: Column, room: list[float]) -> None:
    """Set each node's cut so that its two halves get bytes in proportion to the room in their shards."""
    bits = VALUE_BITS + TIE_BITS
    low, before = {n.first: 0 for n in nodes}, {n.first: 0 for n in nodes}
    total: dict[int, int] = {}
    value = F.lit(None).cast("long")
    for n in nodes:
        value = F.when(F.col("node") == n.first, F.col(n.dimension)).otherwise(value)
    rows = groups.withColumn("node", place).withColumn("value", value)
    while bits > 0:
        bits = max(0, bits - BIN_BITS)
        start = F.lit(None).cast("long")
        for n in nodes:
            start = F.when(F.col("node") == n.first, F.lit(low[n.first])).otherwise(start)
        offset = F.shiftright(F.col("value") - start, bits)
        bins = (rows.where((F.col("value") >= start) & (offset < (1 << BIN_BITS)))
                .groupBy("node", offset.alias("bin")).agg(F.sum("bytes").alias("bytes")).collect())
        for n in nodes:
            own = sorted((r["bin"], r["bytes"]) for r in bins if r["node"] == n.first)
            total.setdefault(n.first, sum(b for _, b in own))
            free = room[n.first:n.first + n.shards]
            wanted = total[n.first] * sum(free[:n.shards // 2]) / (sum(free) or 1)
            for at, weight in own:
                if before[n.first] + weight >= wanted or at == own[-1][0]:
                    # At the last bit, the group at the median goes where it fits better.
                    after = bits == 0 and before[n.first] + weight / 2 <= wanted
                    low[n.first] += (at << bits) + after
                    break
                before[n.first] += weight
    for n in nodes:
        n.cut = low[n.first]


def build_tree(groups: DataFrame, room: list[float]) -> Node:
    """Split ``groups`` (bytes and a column for each dimension) until each leaf is one shard with its ``room``."""
    root = Node(0, len(room))
    while open_ := [n for n in root.leaves() if n.shards > 1]:
        place = root.place()
        weight = F.col("bytes").cast("double")
        spread = [(F.sum(weight * F.pow(v, 2)) / F.sum(weight) - F.pow(F.sum(weight * v) / F.sum(weight), 2)).alias(d)
                  for d in DIMENSIONS for v in [F.col(d) / float(1 << (VALUE_BITS + TIE_BITS))]]
        found = {r["node"]: r for r in groups.groupBy(place.alias("node")).agg(*spread).collect()}
        for n in open_:
            row = found.get(n.first)
            n.dimension = max(DIMENSIONS, key=lambda d: row[d]) if row else DIMENSIONS[0]
        medians(groups, open_, place, room)
        for n in open_:
            half = n.shards // 2
            n.below, n.above = Node(n.first, half), Node(n.first + half, n.shards - half)
    return root


def shard_by_bytes(docs: DataFrame, shards: int = 16, column: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of each document.

    Shards from 0 on get nearly the same sum of ``size``, the text's UTF-8
    bytes plus one (null counts as empty).  Equal texts share a shard, unless
    no shard has room for all of them; then they are dealt out in parts.
    ``slot`` numbers a shard's rows from 0 without gaps, by bucket and id.  An
    empty table gives no rows; with few documents some shards may be empty.
    """
    text = F.coalesce(column, F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        F.col("lang").alias("language"), F.col("source").alias("origin")))
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    same = rows.groupBy("text_hash").agg(
        F.sum("size").alias("bytes"), F.min("language").alias("language"), F.min("origin").alias("origin"),
        F.max("size").alias("size"), F.count("*").alias("copies"))
    # Copies of over an eighth of a shard are placed first; those that fit nowhere become parts of an eighth.
    eighths = F.ceil(F.col("bytes") * shards * 8 / F.lit(max(total, 1)))
    room = [total / shards] * shards
    heavy = same.where(eighths > 1).select("text_hash", "bytes").orderBy(F.desc("bytes"), "text_hash").collect()
    whole = docs.sparkSession.createDataFrame(place_heavy(heavy, room), "text_hash long, shard int")
    parts = same.join(F.broadcast(whole), "text_hash", "left_anti").withColumn("pieces", F.least(eighths, "copies").cast("int"))
    groups = stored(parts.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).withColumn(
        "part", F.when(F.col("pieces") > 1, F.xxhash64("text_hash", "piece")).otherwise(F.col("text_hash"))).select(
        "text_hash", "piece", "pieces", (F.col("bytes") / F.col("pieces")).cast("long").alias("bytes"),
        coordinate(named_place("language")).alias("language"), coordinate(named_place("origin")).alias("origin"),
        coordinate(F.log(F.col("size").cast("double")) / 20).alias("length")))
    tree = build_tree(groups, room)
    placed = groups.select("text_hash", "piece", "pieces", tree.place().alias("shard"))
    few = placed.where("pieces = 1").select("text_hash", "shard")
    many = placed.where("pieces > 1").groupBy("text_hash").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("piece", "shard"))), lambda p: p["shard"]).alias("shards")).union(
        whole.select("text_hash", F.array("shard")))
    found = rows.join(few, "text_hash", "left").join(F.broadcast(many), "text_hash", "left").withColumn(
        "shard", F.coalesce("shard", F.get("shards", F.pmod(F.xxhash64("doc_id"), F.size("shards")).cast("int"))))
    buckets = 1 + count // (shards * ROWS_A_BUCKET) * 2
    return with_slots(found.select("doc_id", "size", "text_crc32", "shard"), max(buckets, 4))


def with_slots(rows: DataFrame, buckets: int) -> DataFrame:
    """Add ``slot``, the number of each row in its ``shard`` from 0 on."""
    dealt = stored(rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets))))
    sizes = dealt.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("n")
    number = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32"))
    return (dealt.withColumn("number", number).join(sizes.select("shard", "bucket", before.alias("before")), ["shard", "bucket"])
            .select(*rows.columns, (F.col("before") + F.col("number") - 1).cast("long").alias("slot")))
