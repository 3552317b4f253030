"""Session construction, table access and shared storage locations."""

from __future__ import annotations

import hashlib
import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampNTZType


def build_session(master: str | None = None, app_name: str = "reviewlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the review jobs rely on.

    Adaptive execution re-plans joins and coalesces partitions at run time,
    the session time zone is pinned to UTC so date parsing is reproducible,
    and the web UI stays off for batch use.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _storage_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        # Only a single-machine session may fall back to a local folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reviewlens-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder so that "
        "stored tables and models survive the loss of an executor")


def storage_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A folder under the cluster's shared checkpoint location.

    With ``unique=True`` a fresh sub-folder is returned, so that a run never
    writes over what another run stored.
    """
    path = "/".join([_storage_root(spark), "reviewlens", *parts])
    if unique:
        path = f"{path}/{uuid.uuid4().hex}"
    return path


def zoned_timestamps(df: DataFrame) -> DataFrame:
    """Zone-free timestamp columns as session-zone timestamps, wall clock kept
    (the session zone is UTC in ``build_session``)."""
    return df.select(*[df[f.name].cast("timestamp").alias(f.name) if isinstance(f.dataType, TimestampNTZType)
                       else df[f.name] for f in df.schema.fields])


def stable_key(*parts: str) -> str:
    """A short digest naming a cache entry after the inputs it was built from."""
    return hashlib.sha1("\x1f".join(parts).encode()).hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Where the package is installed on every executor this changes nothing;
    otherwise it is zipped and added with ``addPyFile``, as ``--py-files``
    would do.  The zip is written into the shared storage folder through
    Hadoop's file system API (HDFS, S3, a shared mount, ...), so every
    executor fetches it from there and nothing lives in a machine-local
    temporary folder.
    """
    sc = spark.sparkContext
    if getattr(sc, "_reviewlens_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in sorted(files):
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = storage_path(spark, "code", unique=True) + "/reviewlens.zip"
    jvm = sc._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(target)
    out = jpath.getFileSystem(sc._jsc.hadoopConfiguration()).create(jpath, False)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    sc._reviewlens_shipped = True
