"""The tagged review tree: ``<root>/<category>/<sentiment>.review`` files made
of concatenated ``<review>`` records that are not valid XML.

Records are read with the text source split on ``<review>`` (so files split
across tasks) or taken from a landing table of raw records.  Fields are
parsed with regular expressions into a map, all on the JVM: an XML reader
would reject bare ``&`` and ``<``, and an HTML parser would be per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import (
    clean_sentence,
    decode_entities,
    drop_inner_tags,
    record_body,
    strip_whitespace,
)
from reviewlens.functions.markup import CHILD_PATTERN

LABELED_FILE = r"/(positive|negative)\.review$"
UNLABELED_FILE = r"/unlabeled\.review$"
# Fields of the typed review table, in column order.
REVIEW_FIELDS = ("unique_id", "asin", "rating", "helpful", "date", "title", "review_text", "reviewer")


def read_review_files(spark: SparkSession, root: str, glob: str = "*.review") -> DataFrame:
    """Raw records of a review tree: ``file_path, record`` per ``<review>``.

    The text source splits files on ``<review>``, so a record cut off before
    its end neither swallows the next one nor gets an end tag.  What stands
    before the first record of a file has no closed element and is dropped.
    """
    raw = (spark.read.option("lineSep", "<review>")
                .option("recursiveFileLookup", "true")
                .option("pathGlobFilter", glob)
                .text(root)
                .select(F.col("_metadata.file_path").alias("file_path"), F.col("value")))
    record = F.regexp_replace("value", r"(?s)(</review>).*\z", "$1")
    return (raw.filter(F.col("value").rlike(r"</\w+>"))
               .select("file_path", F.concat(F.lit("<review>"), record).alias("record")))


def scan_reviews(records: DataFrame, files: str = LABELED_FILE) -> DataFrame:
    """Records of matching files only, with category and sentiment from the path.

    Keeps rows whose file is ``positive.review`` or ``negative.review``, or
    matches another pattern, and whose record holds ``<review>``.  ``category``
    is the directory just above the file; ``sentiment`` is the file name before
    its first dot.
    """
    path = F.col("file_path")
    return (records.filter(path.rlike(files) & F.col("record").contains("<review>"))
                   .withColumn("category", F.regexp_extract(path, r"([^/]*)/[^/]*$", 1))
                   .withColumn("sentiment", F.regexp_extract(path, r"([^/.]*)[^/]*$", 1)))


def _last_wins(entries: Column) -> Column:
    """Keep, for each key, only its last entry (a repeated tag keeps its last value).

    The outer ``transform`` names the entries, or Spark would parse the record again for each of them."""
    def keep(found: Column) -> Column:
        return F.filter(found, lambda e, i: ~F.exists(
            F.slice(found, i + 2, F.greatest(F.size(found) - i - 1, F.lit(1))),
            lambda later: later["k"] == e["k"]) | (i == F.size(found) - 1))

    return F.transform(F.array(entries), keep)[0]


def parse_fields(df: DataFrame, record: str = "record", mode: str = "strip", out: str = "fields") -> DataFrame:
    """Map each direct child tag of ``<review>`` (lower-cased) to its value.

    Modes: ``raw`` drops inner tags and decodes entities only; ``strip`` also
    removes surrounding white space; ``clean`` lower-cases and keeps letters,
    digits and sentence marks.  A repeated tag keeps its last value.
    """
    if mode not in ("raw", "strip", "clean"):
        raise ValueError(f"unknown mode {mode!r}")
    body = record_body(record)
    tags = F.regexp_extract_all(body, F.lit(CHILD_PATTERN), 1)
    values = F.regexp_extract_all(body, F.lit(CHILD_PATTERN), 2)

    def value(v: Column) -> Column:
        v = decode_entities(drop_inner_tags(v))
        if mode == "strip":
            v = strip_whitespace(v)
        elif mode == "clean":
            v = clean_sentence(v)
        return v

    entries = F.transform(F.arrays_zip(tags.alias("t"), values.alias("v")),
                          lambda e: F.struct(F.lower(e["t"]).alias("k"), value(e["v"]).alias("v")))
    return df.withColumn(out, F.map_from_entries(_last_wins(entries)))


def widen_fields(df: DataFrame, fields: str = "fields", keys: tuple[str, ...] = ("record_id",),
                 names: list[str] | None = None) -> DataFrame:
    """One string column per tag seen in any map, in sorted order.

    The tag names decide the output schema, so they are found first with a
    distinct over the map keys (a small result: it is the schema).
    """
    if names is None:
        names = sorted(r[0] for r in df.select(F.explode(F.map_keys(fields)).alias("k"))
                       .distinct().collect())
    return df.select(*keys, *[F.try_element_at(F.col(fields), F.lit(n)).alias(n) for n in names])


def ingest_review_tree(records: DataFrame, keys: tuple[str, ...] = ("record_id",),
                       files: str = LABELED_FILE) -> DataFrame:
    """The typed review table from raw records (``file_path``, ``record``).

    Category and sentiment come from the path and are never overridden by a
    child of the same name; ``rating`` is numeric (null if not); ``complete``
    is false for records cut off before ``</review>``.
    """
    parsed = parse_fields(scan_reviews(records, files), "record", "strip", "_f")
    cols = []
    for name in REVIEW_FIELDS:
        v = F.try_element_at(F.col("_f"), F.lit(name))
        if name == "rating":
            v = v.try_cast("double")
        cols.append(v.alias(name))
    return parsed.select(*keys, "category", "sentiment", *cols,
                         F.col("record").contains("</review>").alias("complete"))
