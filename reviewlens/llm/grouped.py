"""Joins of rows to the groups they belong to, however unequal the groups are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import stored

MOST_LARGE = 10_000
"""Groups that can count as large, as each holds at least this part of all rows."""


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """``rows`` with the columns of ``groups``, null where ``key`` has no group.

    ``groups`` has one row for each key, with its number of rows in ``size``.
    At most ``MOST_LARGE`` groups hold that share of the ``total`` rows; they go
    to all executors, so that no task gets a large group.  The rest is joined by
    key; rows whose group is found already are dealt out evenly there.
    """
    groups = stored(groups)
    names = [c for c in groups.columns if c != key]
    is_large = F.col(size) * MOST_LARGE > total
    large = groups.where(is_large).select(F.col(key).alias("_large"), F.struct(*names).alias("_of_large"))
    small = groups.where(~is_large).select(F.col(key).alias("_small"), F.struct(*names).alias("_of_small"))
    found = rows.join(F.broadcast(large), F.col(key) == F.col("_large"), "left")
    spread = F.when(F.col("_large").isNull(), F.xxhash64(key)).otherwise(F.xxhash64(*rows.columns))
    same = (F.col("_dealt") == F.col("_hash")) & (F.col(key) == F.col("_small"))
    joined = found.withColumn("_dealt", spread).join(small.withColumn("_hash", F.xxhash64("_small")), same, "left")
    return joined.select(*rows.columns, F.coalesce("_of_large", "_of_small").alias("_group")).select(*rows.columns, "_group.*")
