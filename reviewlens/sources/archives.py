"""Compressed review archives (``.tar.gz``) expanded into rows.

Each archive is read by one task, as gzip streams cannot be split; parallelism
comes from having many archives.  Files are handed on while the archive is
still being decompressed, so a task holds one file at a time.
"""

from __future__ import annotations

import fnmatch
import gzip
import io
import tarfile
import zlib
from collections.abc import Callable, Iterator
from types import SimpleNamespace
from typing import BinaryIO

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from reviewlens.session import ship_package

COLUMNS = ["archive_id", "path", "content", "error"]
PIECE = 1 << 20
BREAKS = (tarfile.TarError, EOFError, OSError, zlib.error)


def walk_files(stream: BinaryIO, take: Callable[[int, str, BinaryIO], bytes | None]) -> Iterator[tuple[int, str, bytes | None]]:
    """Number and path of each file in an archive with what ``take`` makes of it, in stored order.

    Raises one of ``BREAKS`` where the archive can't be read on, its last byte included.
    """
    with gzip.GzipFile(fileobj=stream) as unpacked:
        pieces = SimpleNamespace(read=unpacked.read1)  # gives all bytes before a break; read() would lose the last ones
        with tarfile.open(fileobj=pieces, mode="r|") as archive:
            for number, member in enumerate(m for m in archive if m.isfile()):
                yield number, member.name, take(number, member.name, archive.extractfile(member))
        while unpacked.read(PIECE):
            pass


def read_through(number: int, path: str, file: BinaryIO) -> None:
    while file.read(PIECE):
        pass


def read_members(open_stream: Callable[[], BinaryIO], member_glob: str = "*") -> Iterator[tuple[str | None, str | None, bool, str | None]]:
    """``path, content, replaced, error`` of each whole file whose path matches
    ``member_glob``, and at the end a row without a path: with the ``error`` that
    broke off reading, or null if the archive is intact.

    ``replaced`` files are followed by a later version under the same path, as
    unpacking would overwrite them.  The archive is read twice, first to learn
    which versions are the last, so that only one file is held at a time.
    """
    last: dict[str, int] = {}
    error = None
    try:
        for number, path, _ in walk_files(open_stream(), read_through):
            last[path] = number
    except BREAKS as caught:
        error = f"{type(caught).__name__}: {caught}"
    whole = max(last.values(), default=-1)

    def text(number: int, path: str, file: BinaryIO) -> bytes | None:
        wanted = number <= whole and fnmatch.fnmatchcase(path, member_glob)
        return file.read() if wanted else None

    if last:
        for number, path, content in walk_files(open_stream(), text):
            if content is not None:
                yield path, content.decode("utf-8", errors="replace"), last[path] != number, None
            if number == whole:
                break
    yield None, None, False, error


def expand_archives(archives: DataFrame, member_glob: str = "*") -> DataFrame:
    """``archive_id, path, content`` of every matching file in ``archives`` (archive_id, content).

    Of a file that comes twice the last version counts.  A broken archive adds
    one row with an ``error`` and neither path nor content.
    """
    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive_id, blob in zip(batch["archive_id"], batch["content"]):
                for path, text, replaced, error in read_members(lambda: io.BytesIO(blob or b""), member_glob):
                    if error or path is not None and not replaced:
                        yield pd.DataFrame([(archive_id, path, text, error)], columns=COLUMNS)

    ship_package(archives.sparkSession)
    return archives.select("archive_id", "content").mapInPandas(
        expand, "archive_id bigint, path string, content string, error string")


class ArchivePart(InputPartition):
    """Archives that one task reads."""

    def __init__(self, paths: list[str]):
        self.paths = paths


class ArchiveReader(DataSourceReader):
    """Lists the archives of a folder once and reads each while it is decompressed."""

    def __init__(self, options: dict[str, str]):
        self.folder, self.pattern = options["path"], options.get("pattern", "*.tar.gz")
        self.member_glob = options.get("memberglob", "*")
        self.part_bytes = int(options.get("partbytes", 64 << 20))

    def partitions(self) -> list[ArchivePart]:
        files, root = pafs.FileSystem.from_uri(self.folder)
        found = [f for f in files.get_file_info(pafs.FileSelector(root, recursive=True))
                 if f.is_file and fnmatch.fnmatchcase(f.base_name, self.pattern)]
        parts: list[list[str]] = [[]]
        held = 0
        for file in sorted(found, key=lambda f: f.path):
            if held and held + file.size > self.part_bytes:
                parts.append([])
                held = 0
            parts[-1].append(file.path)
            held += file.size
        return [ArchivePart(p) for p in parts]

    def read(self, partition: ArchivePart) -> Iterator[tuple]:
        files, _ = pafs.FileSystem.from_uri(self.folder)
        for archive in partition.paths:
            for row in read_members(lambda: files.open_input_stream(archive, compression=None), self.member_glob):
                yield (archive, *row)


class ArchiveSource(DataSource):
    """``spark.read.format("review_archives").load(folder)``; options ``pattern`` and ``memberGlob``."""

    @classmethod
    def name(cls) -> str:
        return "review_archives"

    def schema(self) -> str:
        return "archive string, path string, content string, replaced boolean, error string"

    def reader(self, schema: StructType) -> DataSourceReader:
        return ArchiveReader({k.lower(): v for k, v in self.options.items()})


def read_archives(spark: SparkSession, folder: str, pattern: str = "*.tar.gz", member_glob: str = "*") -> DataFrame:
    """The files in all archives under ``folder`` whose names match ``pattern``.

    ``folder`` is a path or a URI of any file system that Arrow knows (``file``,
    ``hdfs``, ``s3``, ``gs``), seen by all executors.  Columns: ``archive`` and
    those of :func:`read_members`; each archive has one row without a ``path``.
    """
    ship_package(spark)
    spark.dataSource.register(ArchiveSource)
    return (spark.read.format("review_archives").option("pattern", pattern).option("memberGlob", member_glob).load(folder))


def inventory(files: DataFrame) -> DataFrame:
    """What each archive of :func:`read_archives` holds, without importing it.

    ``intact``: whether it can be read to its end; ``files``: distinct paths of
    files read whole; ``replaced``: earlier versions of these; ``records``:
    review records in the versions that count, ``incomplete`` ones without end tag.
    """
    pieces = F.filter(F.split("content", "(?=<review>)"), lambda p: p.startswith("<review>"))
    open_ended = F.filter(pieces, lambda p: ~p.contains("</review>"))
    counts = F.col("path").isNotNull() & ~F.col("replaced")
    light = files.select("archive", "path", "replaced", "error", counts.alias("counts"), F.size(pieces).alias("records"),
                         F.size(open_ended).alias("incomplete"))
    return light.groupBy("archive").agg(
        F.max(F.col("path").isNull() & F.col("error").isNull()).alias("intact"),
        F.count_if("counts").alias("files"), F.count_if("replaced").alias("replaced"),
        *[F.coalesce(F.sum(F.when(F.col("counts"), F.col(c))), F.lit(0)).alias(c) for c in ("records", "incomplete")])


def split_records(members: DataFrame) -> DataFrame:
    """The review records of each file, numbered by ``record_idx`` from 0.

    A record runs from its ``<review>`` to its end tag or, without one, to the
    next record or the end of the file.
    """
    pieces = F.filter(F.split("content", "(?=<review>)"), lambda p: p.startswith("<review>"))
    return (members.select("archive_id", F.col("path").alias("file_path"), F.posexplode(pieces).alias("record_idx", "record"))
                   .withColumn("record", F.regexp_replace("record", r"(?s)(</review>).*\z", "$1")))
