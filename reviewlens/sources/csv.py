"""Headed CSV storage of the review table.

CSV is written RFC-4180 style (quotes doubled, white space kept) and read
back with an explicit schema and ``multiLine`` so embedded newlines survive.
A multi-line CSV file cannot be split across tasks, so the writer keeps many
part files and callers should convert to Parquet early for heavy work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def write_reviews_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a headed CSV folder: no index column, nulls as empty cells."""
    df.write.mode(mode).options(**_OPTIONS).csv(path)


def read_reviews_csv(spark: SparkSession, path: str, schema: StructType,
                     keep_empty: bool = False) -> DataFrame:
    """Read a headed CSV folder with an explicit schema.

    By default an empty cell is missing (null).  With ``keep_empty=True``
    every missing string cell reads as '' instead, the blank-text convention.
    """
    df = (spark.read.schema(schema).options(**_OPTIONS)
               .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
    if keep_empty:
        strings = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
        df = df.fillna("", subset=strings)
    return df
