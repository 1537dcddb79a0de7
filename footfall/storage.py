"""File system operations that the DataFrame API lacks, for any Hadoop-compatible URI."""

import os
import random
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import quote, unquote

from pyarrow.fs import FileSystem, LocalFileSystem, S3FileSystem
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return ``path`` as Spark reports it: absolute, with a scheme and no trailing slash."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def task_file_system(path: str) -> tuple[FileSystem, str]:
    """Return a PyArrow file system and path for tasks, which cannot access the JVM file system.

    ``path`` uses Spark's format: the scheme is optional and there is no percent-encoding.
    A bare ``s3://`` is the root that contains all buckets.
    """
    if path.startswith("file:") or "://" not in path:
        return LocalFileSystem(), os.path.abspath(re.sub("^file:(//)?", "", path))
    uri = re.sub("^s3[an]:", "s3:", path)
    return (
        (S3FileSystem(), "")
        if uri == "s3://"
        else FileSystem.from_uri(quote(uri, safe=":/@"))
    )


def hides_non_ascii_names(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is local and the JVM locale prevents listing non-ASCII names."""
    encoding = spark._jvm.java.lang.System.getProperty("sun.jnu.encoding", "UTF-8")
    return encoding != "UTF-8" and qualified(spark, path).startswith("file:")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def estimate_size(
    spark: SparkSession, uris: Sequence[str], max_samples: int = 32
) -> int:
    """Estimate the total bytes of ``inputFiles`` URIs by sampling up to ``max_samples`` files."""
    sampled_uris = random.Random(0).sample(sorted(uris), min(max_samples, len(uris)))
    files = (_resolve_hadoop_path(spark, unquote(uri)) for uri in sampled_uris)
    sampled_bytes = sum(
        file_system.getFileStatus(path).getLen() for file_system, path in files
    )
    return sampled_bytes * len(uris) // max(len(sampled_uris), 1)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and directories that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def list_hidden_paths(spark: SparkSession, root: str) -> Iterator[str]:
    """Recursively yield paths, relative to ``root``, whose name starts with ``_`` or ``.``."""
    root = parent_glob = qualified(spark, root)
    while True:
        file_system, child_glob = _resolve_hadoop_path(spark, f"{parent_glob}/*")
        if not file_system.globStatus(child_glob):
            return
        yield from (
            path[len(root) :] for path in glob_paths(spark, f"{parent_glob}/[_.]*")
        )
        parent_glob += "/*"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within its file system, creating the target's parent directory if needed."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Cannot move {source} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named temporary directory under ``parent`` and delete it on exit."""
    temp_dir = f"{parent}/temporary-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        file_system.delete(hadoop_path, True)
