"""Word-to-value lookups for token arrays (lemmas, vocabulary ids).

A table of bounded size is sent to the workers, which look up all tokens of a
batch at once with Arrow; rows are read once and never shuffled.  A larger
table takes a shuffle join on the word, where adaptive execution splits hot
words such as 'the', and the values are gathered back per row.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reviewlens.session import ship_package

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


class WordIndex:
    """Finds the places of words in a fixed list of distinct words.

    The hash table is built at the first look-up and stays with the object, so
    a broadcast index is built once in each worker, not for each batch.
    """

    def __init__(self, words: pa.Array):
        self.words = words
        self.table: pd.Index | None = None

    def __getstate__(self) -> dict:
        return {"words": self.words, "table": None}

    def find(self, tokens: pa.Array) -> pa.Array:
        """The place of each token, null for unknown ones; equal tokens are looked up once."""
        if self.table is None:
            self.table = pd.Index(self.words.to_numpy(zero_copy_only=False), dtype=object)
        coded = tokens.dictionary_encode()
        places = self.table.get_indexer(coded.dictionary.to_numpy(zero_copy_only=False))
        return pa.array(places, mask=places < 0).take(coded.indices)


def lookup_words(df: DataFrame, tokens: str, table: DataFrame, key: str, value: str,
                 out: str, keep_unknown: bool, row_key: str,
                 max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                 table_rows: int | None = None) -> DataFrame:
    """Map every token of the array column ``tokens`` through ``table``.

    ``keep_unknown=True`` keeps tokens missing from the table as they are;
    otherwise they are dropped.  ``table`` must be unique on ``key`` and
    ``row_key`` unique in ``df``.  ``table_rows`` may give a known upper
    bound on the table size (such as a vocabulary limit) to skip the count.
    """
    lookup = table.select(F.col(key).alias("_tok"), F.col(value).alias("_val"))
    value_type = df.schema[tokens].dataType.elementType if keep_unknown else table.schema[value].dataType
    if (table_rows if table_rows is not None else table.count()) <= max_broadcast_rows:
        return _look_up_in_batches(df, tokens, lookup, out, keep_unknown, ArrayType(value_type))
    exploded = df.select(row_key, F.posexplode(tokens).alias("_pos", "_tok"))
    joined = exploded.join(lookup, "_tok", "left")
    val = F.coalesce(F.col("_val").cast("string"), F.col("_tok")) if keep_unknown else F.col("_val")
    gathered = (joined.filter(val.isNotNull())
                      .groupBy(row_key)
                      .agg(F.array_sort(F.collect_list(F.struct(F.col("_pos"), val.alias("v")))).alias("_s"))
                      .select(row_key, F.transform("_s", lambda s: s["v"]).alias("_looked")))
    empty = F.array().cast(ArrayType(value_type))
    looked = F.when(F.col(tokens).isNull() | F.col(row_key).isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("_looked"), empty))
    return df.join(gathered, row_key, "left").withColumn(out, looked).drop("_looked")


def _look_up_in_batches(df: DataFrame, tokens: str, lookup: DataFrame, out: str, keep_unknown: bool,
                        returned: ArrayType) -> DataFrame:
    ship_package(df.sparkSession)
    known = lookup.toArrow()
    sent = df.sparkSession.sparkContext.broadcast(
        (WordIndex(known.column("_tok").combine_chunks()), known.column("_val").combine_chunks()))

    @F.arrow_udf(returned)
    def look_up(rows: pa.Array) -> pa.Array:
        words, values = sent.value
        flat = rows.flatten()
        found = values.take(words.find(flat))
        if keep_unknown:
            found = pc.coalesce(found.cast(flat.type), flat)
        kept = pc.is_valid(found)
        ends = pc.cumulative_sum(kept.cast(pa.int32()))
        before = pa.concat_arrays([pa.array([0], pa.int32()), ends if isinstance(ends, pa.Array) else ends.combine_chunks()])
        sizes = pc.fill_null(pc.list_value_length(rows), 0).cast(pa.int32())
        bounds = pa.concat_arrays([pa.array([0], pa.int32()), pc.cumulative_sum(sizes)])
        return pa.ListArray.from_arrays(before.take(bounds), found.filter(kept), mask=pc.is_null(rows))

    return df.withColumn(out, look_up(F.col(tokens)))
