"""Distributed file listing and reading for any file system that PyArrow supports.

Spark's built-in readers skip empty files and paths with a segment that starts with ``_`` or
``.``. Producers may use any file name, so this module skips only known writer marker files.
"""

import errno
import math
import posixpath
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.binding import evaluate_once
from footfall.session import materialize
from footfall.storage import task_file_system

# Non-data files written by Hadoop and Spark: job markers, incomplete output and checksums.
MARKER_PATTERN = r"(?:\A|/)(?:_SUCCESS|_temporary|_spark_metadata|\.[^/]*\.crc|[^/]*\._COPYING_)(?:/|$)"

# Keys are untrusted input. To prevent path traversal, reject absolute paths, NUL bytes and
# empty, "." or ".." segments.
_UNSAFE_KEY_PATTERN = r"(?:\A|/)\.{0,2}(?:/|\z)|\x00"

# Depth listed by one task, down to the lake's day level. Deeper directories are listed in parallel.
_UPPER_LEVELS = 4

_ENTRY_SCHEMA = pa.schema(
    {"key": pa.string(), "size": pa.int64(), "modified": pa.timestamp("us", "UTC")}
)
_ENTRY_DDL = "key string, size bigint, modified timestamp"


def is_safe_key(key: Column) -> Column:
    """Return whether a key is a relative file path that cannot escape its root directory."""
    return ~key.rlike(_UNSAFE_KEY_PATTERN)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return a snapshot of the files under ``root``, with ``key``, ``size`` and ``modified``."""

    def walk(
        max_depth: float, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        file_system, base_path = task_file_system(root)

        def list_dir(directory: str, depth: float) -> Iterator[pa.RecordBatch]:
            selector = FileSelector(
                f"{base_path}/{directory}".rstrip("/"), allow_not_found=bool(directory)
            )
            infos = filter(_exists, file_system.get_file_info(selector))
            rows = [
                _to_entry(posixpath.join(directory, info.base_name), info)
                for info in infos
            ]
            yield from expand_dirs(
                pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA), depth - 1
            )

        def expand_dirs(
            batch: pa.RecordBatch, depth: float
        ) -> Iterator[pa.RecordBatch]:
            yield batch.filter(batch["size"].is_valid()) if depth else batch
            for directory in (
                batch["key"].filter(batch["size"].is_null()) if depth else ()
            ):
                yield from list_dir(directory.as_py(), depth)

        for batch in batches:
            yield from expand_dirs(batch.cast(_ENTRY_SCHEMA), max_depth)

    root_entry = spark.createDataFrame(
        pa.Table.from_pylist([{"key": ""}], _ENTRY_SCHEMA)
    )
    upper_entries = root_entry.mapInArrow(partial(walk, _UPPER_LEVELS), _ENTRY_DDL)
    entries = _repartition_entries(upper_entries).mapInArrow(
        partial(walk, math.inf), _ENTRY_DDL
    )
    return materialize(entries.filter(~F.col("key").rlike(MARKER_PATTERN)), "listing")


def find_files(keys_df: DataFrame, root: str) -> DataFrame:
    """Like :func:`list_files`, but look up each distinct ``key`` without listing directories."""

    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = task_file_system(root)
        for batch in batches:
            keys = batch["key"].to_pylist()
            infos = (
                (key, _get_file_info(file_system, posixpath.join(base_path, key)))
                for key in keys
            )
            rows = [_to_entry(key, info) for key, info in infos if info.is_file]
            yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)

    safe_keys = _repartition_entries(
        keys_df.select("key").filter(is_safe_key(F.col("key"))).distinct()
    )
    return materialize(safe_keys.mapInArrow(stat_files, _ENTRY_DDL), "listing")


def with_content(entries: DataFrame, root: str) -> DataFrame:
    """Add each file's bytes as ``content``. Filters on other columns are pushed below the read."""

    @F.arrow_udf("binary")
    def read_content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_system, base_path = task_file_system(root)
        for key in (key for keys in batches for key in keys.to_pylist()):
            with file_system.open_input_stream(
                posixpath.join(base_path, key), None
            ) as stream:
                yield pa.array([stream.read()], pa.binary())

    return _repartition_entries(entries).withColumn(
        "content", evaluate_once(read_content("key"))
    )


def _repartition_entries(entries: DataFrame) -> DataFrame:
    """Repartition with an explicit count, since rows are tiny relative to the I/O they trigger."""
    return entries.repartition(
        entries.sparkSession.sparkContext.defaultParallelism, "key"
    )


def _exists(info: FileInfo) -> bool:
    return info.type in (FileType.File, FileType.Directory)


def _to_entry(key: str, info: FileInfo) -> dict:
    """Build a listing entry. Directories have no size or modification time."""
    return (
        {"key": key, "size": info.size, "modified": info.mtime}
        if info.is_file
        else {"key": key}
    )


def _get_file_info(file_system: FileSystem, path: str) -> FileInfo:
    try:
        return file_system.get_file_info(path)
    except OSError as error:
        if error.errno != errno.ENAMETOOLONG:
            raise
        return FileInfo(path, FileType.NotFound)
