"""Adding columns to rows in bounded Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reviewlens.session import ship_package

SLICE_BYTES = 2 << 20
"""Text bytes that a worker handles at once; a longer text comes alone."""

SLICE_ROWS = 2_000
"""Rows that a worker handles at once, however short their texts are."""


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, in slices of about ``limit`` text bytes and at most ``SLICE_ROWS`` rows."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = held = 0
    for row, size in enumerate(sizes):
        if held and held + size > limit or row - start == SLICE_ROWS:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def release_memory() -> None:
    """Return freed memory to the system: an idle worker stays beside the next stage's."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns named (in any case), so that they can be added anew."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def add_columns(df: DataFrame, added: str, column: str,
                start: Callable[[], Callable[[pa.RecordBatch], list]]) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``, computed by Python workers.

    ``start`` runs once a task and returns the function that turns a slice of
    rows into one array or list for each new column.
    """
    ship_package(df.sparkSession)
    new = StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    kept = [i for i, f in enumerate(df.schema) if f.name.lower() not in taken]
    schema = StructType([df.schema[i] for i in kept] + list(new))
    types = [to_arrow_type(f.dataType) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in text_slices(batch, column):
                values = [v if isinstance(v, pa.Array) else pa.array(v, t)
                          for v, t in zip(compute(part), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(i) for i in kept] + values, names=schema.names)
        del compute
        release_memory()

    return df.mapInArrow(run, schema)
