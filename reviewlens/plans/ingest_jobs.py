"""Ingest jobs: raw review records to the typed table, stored copies and CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.session import read_table, stable_key, storage_path, zoned_timestamps
from reviewlens.sources import archives, csv, review_tree, store


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "review_records")


def scan_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Records of labeled files with category and sentiment from the path."""
    return review_tree.scan_reviews(records(spark, root)) \
        .select("record_id", "category", "sentiment", "file_path", "record")


def _parsed(spark: SparkSession, root: str, mode: str) -> DataFrame:
    r = records(spark, root).filter(F.col("record").contains("<review>"))
    return review_tree.parse_fields(r, "record", mode).select("record_id", "fields")


def parse_fields_strip(spark: SparkSession, root: str) -> DataFrame:
    """Field maps with markup removed, entities decoded, white space stripped."""
    return _parsed(spark, root, "strip")


def parse_fields_raw(spark: SparkSession, root: str) -> DataFrame:
    """Field maps with values as written (inner tags dropped, entities decoded)."""
    return _parsed(spark, root, "raw")


def parse_fields_clean(spark: SparkSession, root: str) -> DataFrame:
    """Field maps with values cleaned to lower-case letters, digits and marks."""
    return _parsed(spark, root, "clean")


def widen_fields(spark: SparkSession, root: str) -> DataFrame:
    """One column per tag seen in any record."""
    return review_tree.widen_fields(parse_fields_strip(spark, root))


def ingest_review_tree(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """The typed review table from raw records of labeled files, written to ``location`` and read back."""
    location = location or storage_path(spark, "review_tree", unique=True)
    review_tree.ingest_review_tree(records(spark, root)).write.parquet(location)
    return spark.read.parquet(location)


def cached_review_table(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """The typed review table, built once and stored; later runs load it.

    The default location is named after the files of the records and their
    state, so changed data gets a new table.
    """
    location = location or storage_path(spark, "review_table", stable_key(store.source_state(spark, f"{root}/review_records.parquet")))
    return store.materialize(spark, location, lambda: review_tree.ingest_review_tree(records(spark, root)))


def review_csv_roundtrip(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """The review table written as headed CSV and read back (empty cells are
    missing)."""
    src = read_table(spark, root, "product_reviews")
    location = location or storage_path(spark, "review_csv", unique=True)
    csv.write_reviews_csv(src, location)
    return csv.read_reviews_csv(spark, location, src.schema)


def review_csv_blank_convention(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """The stored review CSV read back with missing text as ''."""
    src = read_table(spark, root, "product_reviews")
    location = location or storage_path(spark, "review_csv", unique=True)
    csv.write_reviews_csv(src, location)
    return zoned_timestamps(csv.read_reviews_csv(spark, location, src.schema, keep_empty=True))


def unpack_archives(spark: SparkSession, root: str) -> DataFrame:
    """The files in all stored archives, and an error for each broken one."""
    return archives.expand_archives(read_table(spark, root, "review_archives"))


def ingest_review_archives(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """From stored archives to the typed review table.

    The archives are unpacked once.  Under ``location`` the job stores the
    table (``reviews``), a headed CSV copy (``csv``) and the list of broken
    archives (``broken``); it returns the stored table.
    """
    location = location or storage_path(spark, "archive_ingest", unique=True)
    unpack_archives(spark, root).write.parquet(f"{location}/files")
    files = spark.read.parquet(f"{location}/files")
    files.where("error is not null").select("archive_id", "error").write.parquet(f"{location}/broken")
    found = archives.split_records(files.where("path is not null"))
    typed = review_tree.ingest_review_tree(found, keys=("archive_id", "file_path", "record_idx"))
    typed.select("archive_id", F.col("file_path").alias("path"), "record_idx", "category", "sentiment", "rating", "helpful",
                 "date", "title", "review_text", "complete").write.parquet(f"{location}/reviews")
    reviews = spark.read.parquet(f"{location}/reviews")
    csv.write_reviews_csv(reviews, f"{location}/csv")
    return reviews
