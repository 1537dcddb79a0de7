"""Export a table with one row per file, such as the quarantine table, as individual files."""

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.schema import QUARANTINE_PREFIX
from footfall.sources.files import find_files, is_safe_key, with_content
from footfall.storage import task_file_system

# Plain files cannot carry metadata, so it goes in a sidecar with the same key under this prefix.
REASONS_PREFIX = "quarantine-reasons/"
_REASON_COLUMNS = ("validation_error", "original_key")


def unpack_files(
    files: DataFrame, root: str, key_col: str = "object_key"
) -> dict[str, int]:
    """Write each row's ``content`` to ``<root>/<key>`` from the executors.

    ``root`` is any path or URI that PyArrow supports. Task retries are idempotent. Returns the
    number of files ``written`` and the number ``skipped`` because of an unsafe key.
    """

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = task_file_system(root)
        for batch in batches:
            for row in batch.filter(batch["is_safe"]).to_pylist():
                target_path = posixpath.join(base_path, row[key_col])
                file_system.create_dir(posixpath.dirname(target_path))
                with file_system.open_output_stream(
                    target_path, compression=None
                ) as stream:
                    stream.write(row["content"])
            yield batch.select(["is_safe"])

    flagged_df = files.select(
        key_col, "content", is_safe_key(F.col(key_col)).alias("is_safe")
    )
    counts_df = flagged_df.mapInArrow(write_files, "is_safe boolean").agg(
        F.count_if("is_safe").alias("written"),
        F.count_if(~F.col("is_safe")).alias("skipped"),
    )
    return counts_df.first().asDict()


def unpack_quarantine(quarantine: DataFrame, root: str) -> dict[str, int]:
    """Export a quarantine table as files, each with a JSON sidecar holding its validation error.

    If the table has a ``bucket`` column, each bucket gets its own directory under ``root``.
    Sidecars are written first so that a quarantined file never exists without one.
    """
    reason = F.to_json(F.struct(*_REASON_COLUMNS)).cast("binary").alias("content")
    unpack_files(
        quarantine.select(_output_key(quarantine, REASONS_PREFIX), reason), root, "key"
    )
    files = quarantine.select(_output_key(quarantine, QUARANTINE_PREFIX), "content")
    return unpack_files(files, root, "key")


def read_unpacked_quarantine(quarantine: DataFrame, root: str) -> DataFrame:
    """Read the sidecar and ``stored_bytes`` for each file in ``quarantine`` back from ``root``."""
    expected_df = quarantine.select(
        *_bucket_columns(quarantine),
        _output_key(quarantine, REASONS_PREFIX),
        _output_key(quarantine, QUARANTINE_PREFIX).alias("file"),
    )
    existing_df = find_files(
        expected_df.select(F.explode(F.array("key", "file")).alias("key")), root
    )
    sizes = existing_df.select(
        F.col("key").alias("file"), F.col("size").alias("stored_bytes")
    )
    reason = F.json_tuple(F.col("content").cast("string"), *_REASON_COLUMNS).alias(
        *_REASON_COLUMNS
    )
    sidecars = with_content(
        expected_df.join(sizes, "file").join(existing_df, "key", "left_semi"), root
    )
    return sidecars.select(*_bucket_columns(quarantine), reason, "stored_bytes")


def _bucket_columns(quarantine: DataFrame) -> list[str]:
    return ["bucket"] if "bucket" in quarantine.columns else []


def _output_key(quarantine: DataFrame, prefix: str) -> Column:
    key = F.concat(F.lit(prefix), "original_key")
    return F.concat_ws("/", *_bucket_columns(quarantine), key).alias("key")
