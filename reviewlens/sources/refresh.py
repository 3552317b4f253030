"""A typed review table that follows its folder of review files.

Every run that finds changes stores the records of new and changed files, then
a list of all files with the run that last read each.  The list is written
last and counts only once it is complete, so a run that was stopped leaves the
table as it was.  The table is what the latest list points to: rows of deleted
and replaced files stay on disk, but no list names them any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlens.sources import review_tree
from reviewlens.sources.store import complete_version, list_files, new_version

STATE = ["path", "length", "modified"]
SCHEMA = ("path string, record_idx int, category string, sentiment string, rating double, helpful string, date string, "
          "title string, review_text string, complete boolean")


def latest_list(spark: SparkSession, location: str) -> tuple[int, str | None]:
    """The number of the last complete run and its list of files; runs count from 1, so 0 means none."""
    run, found = 0, None
    while version := complete_version(spark, f"{location}/files/{run + 1}"):
        run, found = run + 1, version
    return run, found


def number_records(records: DataFrame) -> DataFrame:
    """Add ``record_idx``, the place of each record of ``path`` from 0 on, by ``block`` and ``line``.

    Blocks are the parts in which Spark reads a file, so a large file is
    numbered by many tasks and only the sizes of its blocks are added up.
    """
    own = F.row_number().over(Window.partitionBy("path", "block").orderBy("line")) - 1
    sizes = records.groupBy("path", "block").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("path").orderBy("block")) - F.col("_n")
    return (records.withColumn("_own", own).join(sizes.select("path", "block", before.alias("_before")), ["path", "block"])
            .withColumn("record_idx", (F.col("_own") + F.col("_before")).cast("int")).drop("_own", "_before"))


def read_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``path, record_idx, record`` of each ``<review>`` in the files."""
    lines = (spark.read.option("lineSep", "<review>").text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value",
        F.monotonically_increasing_id().alias("line")))
    first = (F.col("block") == 0) & (F.row_number().over(Window.partitionBy("path", "block").orderBy("line")) == 1)
    records = lines.withColumn("_head", first).where("not _head").drop("_head")  # what stands before the first record
    record = F.concat(F.lit("<review>"), F.regexp_replace("value", r"(?s)(</review>).*\z", "$1"))
    return number_records(records.withColumn("record", record).drop("value"))


def refresh_reviews(spark: SparkSession, folder: str, location: str, glob: str = "{positive,negative}.review") -> DataFrame:
    """Bring the table at ``location`` up to date with the review files under ``folder``.

    Only files that are new, or whose length or time of change differs, are
    read.  Returns one row for each record: its file's ``path``, ``record_idx``,
    the typed fields, and the ``run`` that last read the file.  Without changes
    nothing is read or written.  One refresh may run at a time.
    """
    run, version = latest_list(spark, location)
    found = list_files(spark, folder, glob)
    if run:
        known = spark.read.parquet(version).drop("file")
        changed = found.join(known, STATE, "left_anti")
        gone = known.join(found, "path", "left_anti")
    else:
        known, changed, gone = found.select(*STATE, F.lit(0).alias("run"), F.lit("").alias("rows")).limit(0), found, found.limit(0)
    paths = [r["file"] for r in changed.select("file").collect()]  # Spark lists the files it reads on the driver too
    if run == 0 or paths or not gone.isEmpty():
        rows = new_version(f"{location}/rows")
        if paths:
            records = read_records(spark, paths).withColumn("file_path", F.col("path"))
            typed = review_tree.ingest_review_tree(records, keys=("path", "record_idx"))
            typed.select(*StructType.fromDDL(SCHEMA).names).write.parquet(rows)
        unchanged = found.join(known, STATE).select(*STATE, "run", "rows")
        read = changed.select(*STATE, F.lit(run + 1).alias("run"), F.lit(rows.rsplit("/", 1)[1]).alias("rows"))
        unchanged.union(read).write.parquet(new_version(f"{location}/files/{run + 1}"))
    return read_refreshed(spark, location)


def read_refreshed(spark: SparkSession, location: str) -> DataFrame:
    """The table as the last complete refresh left it."""
    files = spark.read.parquet(latest_list(spark, location)[1]).select("path", "run", "rows")
    parts = [f"{location}/rows/{r['rows']}" for r in files.select("rows").distinct().collect()]
    if not parts:
        return spark.createDataFrame([], f"{SCHEMA}, run int")
    rows = spark.read.schema(SCHEMA).parquet(*parts).withColumn(
        "rows", F.regexp_extract("_metadata.file_path", r"/(v-\w+)/[^/]*$", 1))
    return rows.join(files, ["path", "rows"]).drop("rows")
