"""File routing, the ingest manifest and metrics, derived from file validation results.

``judged`` always refers to the output of :func:`footfall.operators.validation.validate_files`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup_join
from footfall.operators.validation import validate_events
from footfall.schema import QUARANTINE_PREFIX
from footfall.sources.landing import is_quarantined, parse_valid_lines, scan_file_lines
from footfall.sources.notices import (
    get_file_notifications,
    is_malformed,
    explode_notice_records,
)

FILE_ID = ("bucket", "object_key")


def accepted_files(judged: DataFrame) -> DataFrame:
    """Return the valid files, unchanged."""
    return judged.filter("valid").drop("valid", "error")


def accepted_events(judged: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the events from valid files, with object key, line number and ``extra_columns``."""
    return parse_valid_lines(scan_file_lines(accepted_files(judged), extra_columns))


def drop_accepted_content(judged: DataFrame) -> DataFrame:
    """Set ``content`` to null for valid files, keeping all validation results."""
    return judged.withColumn("content", F.when(~F.col("valid"), F.col("content")))


def quarantine_files(judged: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each rejected file with its ``quarantine/<key>`` key, error and original content."""
    return judged.filter(~F.col("valid")).select(
        *extra_columns,
        F.concat(F.lit(QUARANTINE_PREFIX), "object_key").alias("quarantine_key"),
        F.col("object_key").alias("original_key"),
        F.col("error").alias("validation_error"),
        "content",
    )


def ingest_metrics(validation_results: DataFrame) -> DataFrame:
    """Return the three monitoring counters. Only valid files count as processed."""
    counters = (
        ("InvalidFiles", F.count_if(~F.col("valid")), "Count"),
        ("FilesProcessed", F.count_if("valid"), "Count"),
        (
            "BytesProcessed",
            F.zeroifnull(F.sum(F.when(F.col("valid"), F.col("size")))),
            "Bytes",
        ),
    )
    rows = [
        F.struct(
            F.lit(metric).alias("metric"),
            value.alias("value"),
            F.lit(unit).alias("unit"),
        )
        for metric, value, unit in counters
    ]
    return validation_results.agg(F.array(*rows).alias("counters")).select(
        F.inline("counters")
    )


def ingest_tables(judged: DataFrame) -> dict[str, DataFrame]:
    """Build the four output DataFrames shared by batch and streaming ingestion."""
    return {
        "events": accepted_events(judged),
        "quarantine": quarantine_files(judged),
        "verdicts": judged.select("object_key", "size", "valid", "error"),
        "counters": ingest_metrics(judged),
    }


def ingest_manifest(
    notifications: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return the processed file notifications, each with its validation result in ``valid``.

    A valid file is processed on every notification. A rejected file is treated as moved to
    quarantine on its first notification, so later ones are excluded.
    """
    arrival_order = F.struct("received_at", "delivery_id", "record_no")
    first_arrivals = notifications.groupBy(*FILE_ID).agg(
        F.min(arrival_order).alias("first_turn")
    )
    file_statuses = validation_results.select(*FILE_ID, "valid").join(
        first_arrivals, list(FILE_ID)
    )
    return (
        lookup_join(notifications, file_statuses, FILE_ID)
        .filter(F.col("valid") | (arrival_order == F.col("first_turn")))
        .drop("first_turn")
    )


def failed_records(notifications: DataFrame, files: DataFrame) -> DataFrame:
    """Return the records that cannot be processed; ``reason`` is malformed or missing_file."""
    malformed = explode_notice_records(notifications).filter(is_malformed())
    missing = lookup_join(
        get_file_notifications(notifications),
        files.select(*FILE_ID),
        FILE_ID,
        "left_anti",
    )
    return malformed.withColumn("reason", F.lit("malformed")).unionByName(
        missing.withColumn("reason", F.lit("missing_file"))
    )


def rejected_lines(judged: DataFrame) -> DataFrame:
    """Validate every line of newly rejected and previously quarantined files."""
    lines = scan_file_lines(judged.filter(is_quarantined() | ~F.col("valid")))
    original_key = F.regexp_replace("object_key", f"^{QUARANTINE_PREFIX}", "")
    return validate_events(
        lines.select(
            "object_key", "line_no", original_key.alias("original_key"), "line"
        )
    )
