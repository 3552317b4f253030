"""Stored results: build-once tables and incremental scoring.

A stored table counts as complete only when the committer's ``_SUCCESS``
marker is present, so an interrupted write is rebuilt, never trusted.
Nothing here deletes or overwrites: each build writes a new version folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.session import path_exists

MARKER = "_SUCCESS"


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/{MARKER}")


def complete_version(spark: SparkSession, path: str) -> str | None:
    """The first complete version folder under ``path`` (name order), if any.

    Stored results live in write-once version folders, so an interrupted
    write is never read and never has to be removed.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    versions = sorted(str(st.getPath().toString()) for st in fs.listStatus(root) if st.isDirectory())
    for version in versions:
        if is_complete(spark, version):
            return version
    return None


def mark_complete(spark: SparkSession, path: str) -> None:
    """Create the completion marker of a folder written by several steps."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{MARKER}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()


def new_version(path: str) -> str:
    return f"{path.rstrip('/')}/v-{uuid.uuid4().hex}"


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """``path``, ``length`` and time of change (``modified``) of the files under
    ``folder``, and ``file``, the name to read each by.  None is opened, and empty
    ones are left out."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(folder)
    return found.select(F.col("_metadata.file_path").alias("path"), "length", F.col("modificationTime").alias("modified"),
                        F.col("path").alias("file"))


def source_state(spark: SparkSession, *folders: str) -> str:
    """A short text that changes when a file under ``folders`` is added, changed or removed.

    Stored results named after it are built anew from changed data.
    """
    files = reduce(DataFrame.union, [list_files(spark, f) for f in folders])
    count, state = files.agg(F.count("*"), F.expr("bit_xor(xxhash64(path, length, modified))")).first()
    return f"{count}-{state}"


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Load the complete table stored under ``path``; otherwise build it, store
    it in a new version folder and load that.

    The result is always read back from storage, so every run returns the
    same rows and later steps start from a short lineage.
    """
    version = complete_version(spark, path)
    if version is None:
        version = new_version(path)
        build().write.mode("errorifexists").parquet(version)
    return spark.read.parquet(version)


def append_results(df: DataFrame, path: str) -> None:
    """Append rows to a stored result table (one new set of part files)."""
    df.write.mode("append").parquet(path)


def stored_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The stored table at ``path``, or an empty one with ``schema``."""
    if path_exists(spark, path) and path_exists(spark, f"{path.rstrip('/')}/{MARKER}"):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
