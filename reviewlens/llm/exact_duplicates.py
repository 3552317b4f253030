"""Groups of equal texts, found with counting quotient filters.

Each partition puts the fingerprints of its texts into filters, one for each
range of fingerprints.  A filter holds them in sorted order, so the filters of
a range merge into one without loss.  Only texts whose fingerprint was counted
more than once are compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.batches import add_columns, without
from reviewlens.llm.components import stored
from reviewlens.llm.grouped import join_groups
from reviewlens.llm.spans import gather
from reviewlens.session import ship_package

RANGE_ROWS = 1_000_000
"""Fingerprints that one merged filter is meant for."""

MOST_SENT = 2_000_000
"""Repeated fingerprints that are sent to all executors, at eight bytes each."""

FILTERS = "range bigint, bits int, slots binary, occupied binary, ends binary, counters binary"


@dataclass(frozen=True)
class QuotientFilter:
    """A counting quotient filter of 64-bit fingerprints.

    The first ``bits`` bits of a fingerprint, its quotient, say in which slot it
    belongs; the slot holds the remainder.  Fingerprints of one quotient form a
    run; runs that don't fit move on to the next free slot.  A fingerprint
    counted more than once takes a second slot for its count.
    """

    bits: int
    slots: np.ndarray     # remainders and counts
    occupied: np.ndarray  # whether each quotient has a run
    ends: np.ndarray      # whether a run ends in each slot
    counters: np.ndarray  # whether each slot holds a count

    @classmethod
    def of(cls, prints: np.ndarray, counts: np.ndarray) -> QuotientFilter:
        """The filter of distinct sorted fingerprints and how often each occurs."""
        width = 1 + (counts > 1)
        bits = max(int(width.sum()).bit_length(), 1)
        rest = np.uint64(64 - bits)
        quotient = (prints >> rest).astype(np.int64)
        before = np.cumsum(width) - width
        at = before + np.maximum.accumulate(quotient - before)
        size = max(1 << bits, int(at[-1] + width[-1]) if len(at) else 0)
        slots, ends, counters = np.zeros(size, np.uint64), np.zeros(size, bool), np.zeros(size, bool)
        slots[at] = prints & ((np.uint64(1) << rest) - np.uint64(1))
        many = at[counts > 1] + 1
        slots[many], counters[many] = counts[counts > 1], True
        last = np.append(quotient[1:] != quotient[:-1], True)[:len(at)]
        ends[(at + width - 1)[last]] = True
        occupied = np.zeros(1 << bits, bool)
        occupied[quotient] = True
        return cls(bits, slots, occupied, ends, counters)

    def content(self) -> tuple[np.ndarray, np.ndarray]:
        """The fingerprints in sorted order and their counts."""
        quotient, end = np.flatnonzero(self.occupied), np.flatnonzero(self.ends) + 1
        start = np.maximum(quotient, np.concatenate([[0], end[:-1]])[:len(end)])
        at = gather(np.arange(len(self.slots)), start, end - start)
        owner = np.repeat(quotient, end - start)[~self.counters[at]]
        at = at[~self.counters[at]]
        after = np.minimum(at + 1, len(self.slots) - 1)
        counts = np.where(self.counters[after], self.slots[after], np.uint64(1)).astype(np.int64)
        return (owner.astype(np.uint64) << np.uint64(64 - self.bits)) | self.slots[at], counts

    def to_row(self) -> tuple:
        return (self.bits, self.slots.tobytes(), *(np.packbits(x).tobytes() for x in (self.occupied, self.ends, self.counters)))

    @classmethod
    def from_row(cls, bits: int, slots: bytes, *marks: bytes) -> QuotientFilter:
        remainders = np.frombuffer(slots, np.uint64)
        sizes = (1 << bits, len(remainders), len(remainders))
        return cls(bits, remainders, *(np.unpackbits(np.frombuffer(m, np.uint8), count=n).astype(bool)
                                       for m, n in zip(marks, sizes)))


def merge(filters: list[QuotientFilter]) -> QuotientFilter:
    """One filter with the fingerprints of all and their counts added up."""
    content = [f.content() for f in filters]
    prints = np.concatenate([p for p, _ in content])
    order = np.argsort(prints, kind="stable")  # merges runs that are sorted already
    prints, counts = prints[order], np.concatenate([c for _, c in content])[order]
    first = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])[:len(prints)])
    return QuotientFilter.of(prints[first], np.add.reduceat(counts, first) if len(first) else counts)


def build_filters(prints: DataFrame, ranges: int = 1) -> DataFrame:
    """Filters of the column ``fingerprint``, one for each range, as rows that :func:`merge_filters` takes."""
    ship_package(prints.sparkSession)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [b.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for b in batches]
        distinct, counts = np.unique(np.concatenate(seen or [np.empty(0, np.uint64)]), return_counts=True)
        part = distinct % np.uint64(ranges)
        for r in np.unique(part).tolist():
            row = (r, *QuotientFilter.of(distinct[part == r], counts[part == r]).to_row())
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], names=FILTER_NAMES).cast(FILTER_SCHEMA)

    return merge_filters(prints.select("fingerprint").where("fingerprint is not null").mapInArrow(build, FILTERS))


FILTER_SCHEMA = pa.schema([("range", pa.int64()), ("bits", pa.int32()),
                           *((n, pa.binary()) for n in ("slots", "occupied", "ends", "counters"))])
FILTER_NAMES = FILTER_SCHEMA.names


def merge_filters(filters: DataFrame) -> DataFrame:
    """One filter for each range from any number of them, such as those of several days."""
    def join(table: pa.Table) -> pa.Table:
        rows = [tuple(r.values()) for r in table.to_pylist()]
        merged = merge([QuotientFilter.from_row(*row[1:]) for row in rows])
        return pa.Table.from_arrays([pa.array([v]) for v in (rows[0][0], *merged.to_row())], names=FILTER_NAMES).cast(FILTER_SCHEMA)

    return filters.groupBy("range").applyInArrow(join, FILTERS)


def repeated_fingerprints(filters: DataFrame) -> DataFrame:
    """Every ``fingerprint`` that ``filters`` counted more than once, with its ``count``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                prints, counts = QuotientFilter.from_row(*list(row.values())[1:]).content()
                many = counts > 1
                yield pa.RecordBatch.from_arrays([pa.array(prints[many].view(np.int64)), pa.array(counts[many])],
                                                 names=["fingerprint", "count"])

    return filters.mapInArrow(read, "fingerprint bigint, count bigint")


def find_copies(docs: DataFrame, column: str = "text", keep: str = "largest",
                normalise: Callable[[pa.Array], pa.Array] = pc.ascii_lower,
                fingerprint: Callable[[bytes], int] = xxhash.xxh64_intdigest) -> DataFrame:
    """Which rows of ``docs`` hold equal texts and which row of each group stays.

    Texts are equal if they are the same bytes after ``normalise``, by default
    A-Z in lower case; null counts as empty.  The row with the ``largest`` or
    ``smallest`` ``doc_id`` stays; repeated rows of that id all do.  Null ids
    stay only in a group without any other id.  The text is replaced by

    * ``keep_id``: the ``doc_id`` that stays, and ``kept``: whether it is the row's own
    * ``group_size``: rows with the text
    * ``text_sha256``: digest of the normalised text

    Filters and counts travel, and texts only if their fingerprint repeats:
    once from each partition, however many copies it holds.  Different texts may
    share a ``fingerprint``.
    """
    def folded(rows: pa.RecordBatch) -> tuple[pa.Array, list[bytes], pa.Array]:
        texts = normalise(pc.fill_null(rows.column(column), ""))
        values = texts.cast(pa.large_binary()).to_pylist()
        return texts, values, pa.array(np.fromiter(map(fingerprint, values), np.uint64, len(values)).view(np.int64))

    def describe(rows: pa.RecordBatch) -> list:
        _, values, prints = folded(rows)
        return [prints, [hashlib.sha256(v).hexdigest() for v in values]]

    def expose(rows: pa.RecordBatch) -> list:
        texts, _, prints = folded(rows)
        return [prints, texts]

    light = stored(without(add_columns(docs, "fingerprint bigint, text_sha256 string", column, lambda: describe), column))
    total = light.count()
    repeated = stored(repeated_fingerprints(build_filters(light, 1 + total // RANGE_ROWS)))
    texts = add_columns(docs.select("doc_id", column), "fingerprint bigint, folded string", column, lambda: expose)
    best = (F.max if keep == "largest" else F.min)("doc_id")
    if repeated.count() <= MOST_SENT:  # texts stay where they are
        candidates = texts.join(F.broadcast(repeated), "fingerprint", "left_semi")
    else:
        candidates = join_groups(texts, repeated, "fingerprint", "count", total).where("count is not null")
    groups = (candidates.groupBy("fingerprint", "folded")
              .agg(best.alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
              .select(F.sha2("folded", 256).alias("text_sha256"), "keep_id", "group_size"))
    marked = join_groups(without(light, "fingerprint", "keep_id", "group_size", "kept"), groups, "text_sha256", "group_size", total)
    alone = F.col("group_size").isNull()
    return marked.withColumns({
        "keep_id": F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")),
        "group_size": F.coalesce("group_size", F.lit(1).cast("long"))}).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_copies(docs: DataFrame, column: str = "text", keep: str = "largest") -> DataFrame:
    """``docs`` without the rows that :func:`find_copies` doesn't keep."""
    dropped = find_copies(docs.select("doc_id", column), column, keep).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
