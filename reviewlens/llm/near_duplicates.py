"""Groups of near-duplicate documents by SimHash fingerprints.

Equal fingerprints are linked by grouping.  Different ones meet only if they
agree in enough blocks of bits; a table of Hamming distances to fixed reference
fingerprints (pivots) then discards most of those pairs, as two fingerprints at
most ``distance`` bits apart have distances to any pivot at most ``distance``
apart, and the survivors are compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.batches import add_columns, without
from reviewlens.llm.components import connected_components, stored
from reviewlens.llm.grouped import join_groups

PIVOTS = [(0x9E3779B97F4A7C15 * k ^ 0x5555555555555555 * (k % 2)) % (1 << 64) for k in range(1, 9)]
"""Reference fingerprints.  Eight distances of up to 64 fill one long value."""

CROWD = 1000
"""Fingerprints that may be compared in pairs because of one shared key."""


#: The five odd constants of XXH64.
PRIMES = np.array([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                   0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64)


def turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64_short(data: np.ndarray, starts: np.ndarray, length: int, seed: int) -> np.ndarray:
    """XXH64 of the ``length`` (under 32) bytes at each start; eight bytes follow ``data``'s last word."""
    p1, p2, p3, p4, p5 = PRIMES
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    h = np.full(len(starts), np.uint64(seed) + p5 + np.uint64(length))
    at = 0
    for at in range(8, length + 1, 8):
        h = turn(h ^ (turn(eights[starts + (at - 8)] * p2, 31) * p1), 27) * p1 + p4
    if length - at >= 4:
        h = turn(h ^ ((eights[starts + at] & np.uint64(0xFFFFFFFF)) * p1), 23) * p2 + p3
        at += 4
    for at in range(at, length):
        h = turn(h ^ (data[starts + at] * p5), 11) * p1
    h = (h ^ (h >> np.uint64(33))) * p2
    h = (h ^ (h >> np.uint64(29))) * p3
    return h ^ (h >> np.uint64(32))


def shingle_hashes(texts: list[bytes | None], size: int, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every run of ``size`` words of each text, repeats included, one
    text after another, and how many there are of each text.

    Words are in lower case for A-Z and joined by one space.  Fewer words make
    one run; a text without words has none.
    """
    words = [(t or b"").lower().split() for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(texts))
    flat = [w for row in words for w in row]
    data = np.frombuffer(b" ".join(flat) + b" " * 9, np.uint8)
    ends = np.cumsum(np.fromiter(map(len, flat), np.int64, len(flat)) + 1)
    shingles = np.maximum(counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(texts)), shingles)
    first = np.arange(len(text)) + np.repeat((np.cumsum(counts) - counts) - (np.cumsum(shingles) - shingles), shingles)
    starts = np.concatenate([[0], ends])[first]
    lengths = ends[first + np.minimum(counts, size)[text] - 1] - 1 - starts
    hashes = np.empty(len(starts), np.uint64)
    order = np.argsort(np.minimum(lengths, 32).astype(np.uint8), kind="stable")
    bounds = np.searchsorted(lengths[order], np.arange(33)) if len(order) else np.zeros(33, int)
    for length in range(1, 32):
        same = order[bounds[length]:bounds[length + 1]]
        if len(same):
            hashes[same] = xxh64_short(data, starts[same], length, seed)
    for i in order[bounds[32]:].tolist():
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i]:starts[i] + lengths[i]].tobytes(), seed)
    return hashes, shingles


def fingerprints(texts: list[bytes | None], size: int) -> np.ndarray:
    """The 64-bit SimHash of each text: a bit is 1 if over half the hashes have it."""
    hashes, counts = shingle_hashes(texts, size)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    result = np.zeros((len(texts), 64), bool)
    end = 0
    for i, n in enumerate(counts.tolist()):
        end += n
        result[i] = 2 * bits[end - n:end].sum(axis=0, dtype=np.int32) > n
    return np.packbits(result, axis=1, bitorder="little").view(np.uint64)[:, 0]


def add_fingerprints(docs: DataFrame, size: int = 3, column: str = "text") -> DataFrame:
    """Add the SimHash ``fingerprint`` (long) of the ``size``-word runs of each whole text.

    Null, empty and wordless texts have the fingerprint 0.
    """
    def start():
        return lambda rows: [pa.array(fingerprints(rows.column(column).cast(pa.large_binary()).to_pylist(), size)
                                      .view(np.int64))]

    return add_columns(docs, "fingerprint bigint", column, start)


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def pivot_distances(fingerprint) -> F.Column:
    """Hamming distances to all pivots, a byte each."""
    return sum((F.shiftleft(F.bit_count(fingerprint.bitwiseXOR(F.lit(signed(p)))).cast("long"), 8 * i)
                for i, p in enumerate(PIVOTS)), F.lit(0).cast("long"))


def link_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that join the distinct values of ``fingerprint`` with at most
    ``distance`` differing bits, so that the same values are connected as by all such pairs.

    The bits form ``distance + 2`` blocks; two fingerprints that close agree in
    at least two of them.  Only fingerprints that share two blocks meet; the
    pivot table and then the bits decide.  Where more than ``CROWD`` share two
    blocks, pairs would grow with the square of their number: these
    fingerprints are linked to all values half of ``distance`` away instead,
    through which any two close ones are connected (for a distance of 2; for 1,
    they are linked to the values one bit away that occur).
    """
    width = -(-64 // (distance + 2))
    blocks = [((1 << min(width, 64 - at)) - 1) << at for at in range(0, 64, width)]
    masks = [signed(x | y) for x, y in combinations(blocks, 2)]
    value = F.col("fingerprint")
    keyed = prints.select(value, F.posexplode(F.array(*[value.bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "key"))
    shared = keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(keyed.join(shared, ["mask", "key"]).withColumn("pivots", pivot_distances(value)))
    few = met.where(F.col("n") <= (CROWD if distance <= 2 else 1 << 62))
    a, b = few.alias("a"), few.alias("b")
    near = [F.abs(F.shiftright("a.pivots", 8 * i).bitwiseAND(F.lit(127))
                  - F.shiftright("b.pivots", 8 * i).bitwiseAND(F.lit(127))) <= distance for i in range(len(PIVOTS))]
    same = (F.col("a.mask") == F.col("b.mask")) & (F.col("a.key") == F.col("b.key"))
    for test in [F.col("a.fingerprint") < F.col("b.fingerprint"), *near,
                 F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= distance]:
        same &= test
    pairs = a.join(b, same).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
    crowded = met.where(F.col("n") > CROWD).select(value).distinct() if distance <= 2 else met.select(value).limit(0)
    nearby = crowded.select(value.alias("a"), F.explode(F.array(
        *[value.bitwiseXOR(F.lit(signed(1 << i))) for i in range(64)])).alias("b"))
    if distance < 2:
        nearby = nearby.join(prints.select(value.alias("b")), "b", "left_semi").select("a", "b")
    return pairs.union(nearby)


def near_duplicate_groups(docs: DataFrame, size: int = 3, distance: int = 2, column: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of each document.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked, equal texts and empty ones among them; ``component_id`` is the
    smallest ``doc_id`` that links reach.  Repeated rows stay repeated.
    """
    prints = stored(add_fingerprints(docs.select("doc_id", column), size, column).select("doc_id", "fingerprint"))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")))
    groups = connected_components(link_fingerprints(distinct, distance)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(groups, "fingerprint")
    first = grouped.groupBy("component").agg(F.min("first").alias("least"))
    moved = grouped.join(first, "component").where("least < first").select("fingerprint", "least")
    named = distinct.join(moved, "fingerprint", "left").select(
        "fingerprint", "n", F.coalesce("least", "first").alias("component_id"))
    return join_groups(prints, named, "fingerprint", "n", prints.count()).select("doc_id", "fingerprint", "component_id")


def keep_first_of_groups(docs: DataFrame, size: int = 3, distance: int = 2, column: str = "text") -> DataFrame:
    """``docs`` with only the document of the smallest id of each near-duplicate group.

    Repeated rows with that id are one document and stay repeated.
    """
    groups = near_duplicate_groups(docs, size, distance, column)
    dropped = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
