"""Read unvalidated landing files as one row per file, and parse them into lines and events."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import storage
from footfall.functions.binding import let, evaluate_once
from footfall.functions.strict_json import (
    JSON_OBJECT_TYPE,
    parse_string_map,
    parse_strict,
)
from footfall.functions.text import is_utf8, split_lines, strip_line
from footfall.functions.times import HOUR, to_micros, time_bucket
from footfall.schema import EVENT_FIELDS, LANDED_FILE_SCHEMA, QUARANTINE_PREFIX
from footfall.session import materialize
from footfall.sources.files import find_files, list_files, with_content

# Files above this size are split into chunks of LINES_PER_PART lines and parsed in parallel.
LARGE_FILE_BYTES = 8 * 1024 * 1024
LINES_PER_PART = 5_000

# Maximum arrival time ranges in a scan filter. Beyond this, the closest ranges are merged.
_ARRIVAL_SPANS = 16


@dataclass(frozen=True)
class LandingArea:
    """A landing location: a directory of plain files or, if ``packed``, a Parquet table.

    Both are read as ``object_key, bucket, size, arrived_at, content``. For a directory, the key
    is the file's relative path and the bucket is the directory name.
    """

    path: str
    packed: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all files."""
        if self.packed:
            return spark.read.schema(LANDED_FILE_SCHEMA).parquet(self.path)
        return self.open(list_files(spark, storage.qualified(spark, self.path)))

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Read each file that matches ``keys_df`` on ``bucket`` and ``object_key`` once."""
        spark = keys_df.sparkSession
        if self.packed:
            return _filter_by_key_bitmap(
                self.read(spark), keys_df.select("bucket", "object_key").distinct()
            )
        root = storage.qualified(spark, self.path)
        bucket_keys = keys_df.filter(F.col("bucket") == root.rpartition("/")[2])
        return self.open(
            find_files(bucket_keys.select(F.col("object_key").alias("key")), root)
        )

    def open(self, entries: DataFrame) -> DataFrame:
        """Read the files for the given directory listing entries."""
        root = storage.qualified(entries.sparkSession, self.path)
        return with_content(entries, root).select(
            F.col("key").alias("object_key"),
            F.lit(root.rpartition("/")[2]).alias("bucket"),
            "size",
            F.col("modified").alias("arrived_at"),
            "content",
        )


def _filter_by_key_bitmap(files: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join on keys without reading content, then filter by a bitmap of matching rows.

    The bitmaps can still be broadcast when the key set is large enough to force a shuffle.
    """
    row_number = F.col("_metadata.row_index") + 1
    bitmap_keys = ["part", "run"]
    indexed = files.withColumns(
        {
            "part": F.col("_metadata.file_path"),
            "run": F.bitmap_bucket_number(row_number),
            "bit": F.bitmap_bit_position(row_number).cast("int"),
        }
    )
    matches = indexed.join(keys_df, keys_df.columns, "left_semi").groupBy(bitmap_keys)
    hours = F.collect_set(time_bucket("arrived_at", HOUR)).alias("hours")
    bitmaps = materialize(
        matches.agg(F.bitmap_construct_agg("bit").alias("bitmap"), hours), "chosen"
    )
    byte = F.conv(
        F.hex(F.substr("bitmap", F.shiftright("bit", 3) + 1, F.lit(1))), 16, 10
    )
    return (
        indexed.filter(_arrival_hours_predicate(bitmaps.select(F.explode("hours"))))
        .join(bitmaps.drop("hours"), bitmap_keys)
        .filter(F.bit_get(byte.cast("int"), F.col("bit") % 8) == 1)
        .select(files.columns)
    )


def _arrival_hours_predicate(hours_df: DataFrame) -> Column:
    """Build a pushdown predicate from hour buckets, which are few enough to collect."""
    hours = sorted(
        hour for (hour,) in hours_df.toDF("hour").dropna().distinct().collect()
    )
    gaps = [i for i in range(1, len(hours)) if hours[i] > hours[i - 1] + 1]
    widest_gaps = sorted(
        sorted(gaps, key=lambda i: hours[i - 1] - hours[i])[: _ARRIVAL_SPANS - 1]
    )
    spans = (
        hours[start:stop]
        for start, stop in zip([0, *widest_gaps], [*widest_gaps, None])
    )
    bounds = (
        (span[0] * to_micros(HOUR), (span[-1] + 1) * to_micros(HOUR) - 1)
        for span in spans
        if span
    )
    arrived_at = F.col("arrived_at")
    predicates = (
        arrived_at.between(*(F.timestamp_micros(F.lit(t)) for t in pair))
        for pair in bounds
    )
    return reduce(or_, predicates, arrived_at.isNull())


def is_quarantined() -> Column:
    """Return whether ``object_key`` starts with the quarantine prefix."""
    return F.col("object_key").startswith(QUARANTINE_PREFIX)


def is_large() -> Column:
    """Return whether a file is too large for one task or has an unknown size.

    This affects performance only. Using the listed size lets a scan skip other files without
    reading them.
    """
    return (F.col("size") > LARGE_FILE_BYTES) | F.col("size").isNull()


def skip_quarantined(files: DataFrame) -> DataFrame:
    """Drop the keys under ``quarantine/``, so that no file is quarantined twice."""
    return files.filter(~is_quarantined())


def prune_by_arrival_time(files: DataFrame) -> DataFrame:
    """Add a redundant arrival time filter so that the scan skips files from other times.

    Time ranges can be pushed down to a scan, unlike a join on keys. Computing the ranges reads
    only file metadata.
    """
    return files.filter(
        _arrival_hours_predicate(files.select(time_bucket("arrived_at", HOUR)))
    )


def split_large_files(files: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Split large UTF-8 files into chunks, each with its line offset in ``lines_before``."""

    def chunk_lines(lines: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(lines) - 1, F.lit(LINES_PER_PART)),
            lambda offset: F.array_join(
                F.slice(lines, offset + 1, LINES_PER_PART), "\n"
            ),
        )

    content = F.col("content")
    # JSON compresses so well that AQE would otherwise coalesce the chunks into a few partitions.
    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    return (
        files.filter(is_large() & is_utf8(content))
        .select(
            "object_key",
            *keep_cols,
            F.posexplode(let(split_lines(content), chunk_lines)),
        )
        .select(
            "object_key",
            *keep_cols,
            (F.col("pos") * LINES_PER_PART).alias("lines_before"),
            F.col("col").cast("binary").alias("content"),
        )
        .repartition(num_partitions, "object_key", "lines_before")
    )


def scan_file_lines(files: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per line with ``object_key, line_no``, ``keep_cols`` and the stripped ``line``.

    Blank lines are dropped but count toward line numbers. Non-UTF-8 files produce no rows.
    """
    content = F.col("content")
    small_files = files.filter(~is_large() & is_utf8(content))
    return (
        split_large_files(files, keep_cols)
        .union(small_files.select("object_key", *keep_cols, F.lit(0), content))
        .select("*", F.posexplode(split_lines(content)).alias("offset", "text"))
        .select(
            "object_key",
            (F.col("lines_before") + F.col("offset") + 1).alias("line_no"),
            *keep_cols,
            evaluate_once(strip_line("text")).alias("line"),
        )
        .filter(F.col("line") != "")
    )


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line``, which must be a valid JSON object, with the 21 event fields as strings."""
    return with_event_fields(lines, parse_string_map(F.col("line"))).drop("line")


def scan_jsonl(files: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Parse each line of ``files`` into the 21 event fields as strings.

    A line that is not a single strict JSON object is flagged ``corrupt`` and has null fields.
    """
    line = F.col("line")
    flagged = scan_file_lines(files, keep_cols).withColumn(
        "corrupt", evaluate_once(parse_strict(line, JSON_OBJECT_TYPE).isNull())
    )
    return with_event_fields(
        flagged, F.when(~F.col("corrupt"), parse_string_map(line))
    ).drop("line")


def with_event_fields(df: DataFrame, field_map: Column) -> DataFrame:
    """Extract the 21 event fields from ``field_map`` into columns."""
    field_exprs = [f"_members['{field}'] AS {field}" for field in EVENT_FIELDS]
    return (
        df.withColumn("_members", evaluate_once(field_map))
        .selectExpr("*", *field_exprs)
        .drop("_members")
    )
