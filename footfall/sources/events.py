"""Read directories of JSON events that are already validated or need no validation."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from footfall import storage
from footfall.functions.binding import evaluate_once
from footfall.schema import RAW_EVENT_SCHEMA, TABLE_SCHEMAS
from footfall.sources.files import MARKER_PATTERN, list_files, with_content

CORRUPT_LINE = "corrupt_line"


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read each non-blank ``line`` from all files under ``path``, including hidden files.

    Large files are split across tasks, except those that Spark's built-in reader skips by name.
    """
    roots = [path] if isinstance(path, str) else list(path)
    lines = spark.read.text(roots, recursiveFileLookup=True)
    for root in (storage.qualified(spark, root) for root in roots):
        is_hidden = F.col("key").rlike(r"(?:\A|/)(?:\.|_[^/=]*+(?:/|\z))")
        if storage.hides_non_ascii_names(spark, root):
            is_hidden |= F.col("key").rlike(r"\P{ASCII}")
        elif all(
            re.search(MARKER_PATTERN, name)
            for name in storage.list_hidden_paths(spark, root)
        ):
            continue
        hidden_files = with_content(list_files(spark, root).filter(is_hidden), root)
        text = F.col("content").cast("string")
        lines = lines.union(hidden_files.select(F.explode(F.split(text, "[\r\n]"))))
    return _drop_blank_lines(lines)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the 21 event fields as strings, and ``corrupt_line`` if a line is not a JSON object."""
    schema = f"{RAW_EVENT_SCHEMA}, {CORRUPT_LINE} string"
    event = F.from_json("line", schema, {"columnNameOfCorruptRecord": CORRUPT_LINE})
    return lines.withColumn("event", evaluate_once(event)).select(
        *lines.columns, "event.*"
    )


def read_jsonl_permissive(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read JSON Lines as one row per line, keeping malformed records in ``corrupt_line``."""
    return parse_lines(read_lines(spark, path)).drop("line")


def drop_corrupt_lines(parsed_df: DataFrame) -> DataFrame:
    """Drop corrupt records and the ``corrupt_line`` column."""
    return parsed_df.filter(F.col(CORRUPT_LINE).isNull()).drop(CORRUPT_LINE)


def corrupt_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the distinct corrupt records in a ``line`` column."""
    lines = parsed_df.select(F.col(CORRUPT_LINE).alias("line"))
    return lines.filter(F.col("line").isNotNull()).distinct()


def read_jsonl(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: str | None = RAW_EVENT_SCHEMA,
) -> DataFrame:
    """Read one event per line from all files under ``path``, dropping corrupt lines.

    With ``schema=None``, Spark infers the schema from all keys at the cost of an extra pass.
    """
    if schema == RAW_EVENT_SCHEMA:
        return drop_corrupt_lines(read_jsonl_permissive(spark, path))
    return spark.read.json(path, schema, mode="DROPMALFORMED", recursiveFileLookup=True)


def read_json_documents(
    spark: SparkSession, path: str, schema: str | None = RAW_EVENT_SCHEMA
) -> DataFrame:
    """Read files that each contain a single, possibly multiline, JSON object or array.

    Do not use this for JSON Lines: it would read only the first event of each file.
    """
    return spark.read.json(path, schema, multiLine=True, recursiveFileLookup=True)


def stream_events(
    spark: SparkSession,
    path: str,
    file_format: str = "json",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream the event files under ``path``. Files must be immutable once they land.

    Corrupt JSON lines are dropped and counted as ``corrupt_lines`` in the query progress.
    As usual for file streams, names starting with ``_`` or ``.`` are skipped as incomplete.
    """
    reader = file_stream_reader(spark, files_per_batch)
    if file_format != "json":
        return reader.load(path, file_format, RAW_EVENT_SCHEMA)
    parsed_df = parse_lines(_drop_blank_lines(reader.text(path))).drop("line")
    return drop_corrupt_lines(
        parsed_df.observe("input", F.count(CORRUPT_LINE).alias("corrupt_lines"))
    )


def stream_feed(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the collector's event feed from Parquet files, oldest file first."""
    reader = file_stream_reader(spark, files_per_batch)
    return reader.load(path, "parquet", TABLE_SCHEMAS["event_feed"])


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a recursive file stream reader limited to ``files_per_batch`` files per trigger."""
    # The default maxFileAge would silently skip files moved in with an mtime over a week old.
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )


def preview(events: DataFrame, num_rows: int = 5) -> None:
    """Print the schema and the first ``num_rows`` rows for quick inspection in a notebook."""
    events.printSchema()
    events.show(num_rows, truncate=False, vertical=True)


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.toDF("line").filter(F.col("line").rlike(r"[^ \t]"))
