"""Landing zone audits: schema drift, rule failures, misplaced events and missing notifications."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.binding import evaluate_once
from footfall.functions.strict_json import JSON_OBJECT_TYPE, json_type, parse_strict
from footfall.functions.text import is_utf8
from footfall.functions.times import DAY, add_duration, utc_date
from footfall.operators.cleaning import parse_timestamps
from footfall.operators.ingest import FILE_ID, accepted_events
from footfall.operators.validation import INVALID_UTF8, validate_events, validate_files
from footfall.schema import EVENT_FIELDS
from footfall.sources.lake import FOLDER_COLUMNS, lake_files
from footfall.sources.landing import scan_file_lines
from footfall.sources.notices import get_file_notifications


def infer_event_schema(files: DataFrame) -> DataFrame:
    """Report the observed fields and JSON types per event type, and when each was first seen."""
    parsed = scan_file_lines(files, ["arrived_at"]).select(
        "arrived_at",
        evaluate_once(parse_strict(F.col("line"), JSON_OBJECT_TYPE)).alias("members"),
    )
    tag = F.col("members")["event_type"]
    return (
        parsed.withColumn(
            "event_type", F.when(json_type(tag) == "string", tag.cast("string"))
        )
        .select(
            "arrived_at", "event_type", F.explode("members").alias("field", "value")
        )
        .groupBy("event_type", "field", json_type(F.col("value")).alias("json_type"))
        .agg(F.count("*").alias("line_count"), F.min("arrived_at").alias("first_seen"))
        .withColumn("declared", F.col("field").isin(*EVENT_FIELDS))
    )


def validation_error_summary(files: DataFrame) -> DataFrame:
    """Count invalid lines, affected files and rejected files per arrival date and rule."""
    files = files.withColumn("arrival_date", utc_date("arrived_at"))
    rule = F.substring_index("error", ":", 1)
    first_error_line = F.min("first_line").over(Window.partitionBy("object_key"))
    violations = (
        validate_events(scan_file_lines(files, ["arrival_date"]))
        .filter(~F.col("valid"))
        .groupBy("object_key", "arrival_date", rule.alias("rule"))
        .agg(F.count("*").alias("bad_lines"), F.min("line_no").alias("first_line"))
        .select(
            "arrival_date",
            "rule",
            "bad_lines",
            (F.col("first_line") == first_error_line).alias("rejects"),
        )
    )
    encoding_errors = files.filter(~is_utf8(F.col("content"))).select(
        "arrival_date", F.lit(INVALID_UTF8), F.lit(0), F.lit(True)
    )
    return (
        violations.union(encoding_errors)
        .groupBy("arrival_date", "rule")
        .agg(
            F.sum("bad_lines").alias("bad_lines"),
            F.count("*").alias("files"),
            F.count_if("rejects").alias("rejected_files"),
        )
    )


def lake_placement_audit(files: DataFrame, late_after: timedelta = DAY) -> DataFrame:
    """Count accepted events that are misplaced or late-arriving in each lake partition."""
    validated = validate_files(lake_files(files))
    events = parse_timestamps(accepted_events(validated, *FOLDER_COLUMNS, "arrived_at"))
    return events.groupBy(*FOLDER_COLUMNS).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("event_type") != F.col("folder_type")).alias("wrong_type"),
        F.count_if(F.col("timestamp").isNull()).alias("untimed"),
        F.count_if(utc_date("timestamp") != F.col("folder_date")).alias("wrong_date"),
        F.count_if(F.col("arrived_at") > add_duration("timestamp", late_after)).alias(
            "late"
        ),
    )


def arrival_reconciliation(notifications: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile notifications with stored files, flagging unmatched entries and size mismatches."""
    notified = (
        get_file_notifications(notifications)
        .groupBy(*FILE_ID)
        .agg(
            F.count("*").alias("notices"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
        )
    )
    size = F.col("size")
    status = (
        F.when(size.isNull(), "missing_file")
        .when(F.col("notices").isNull(), "unannounced")
        .when((F.col("smallest") != size) | (F.col("largest") != size), "size_mismatch")
        .otherwise("ok")
    )
    return notified.join(files.select(*FILE_ID, "size"), list(FILE_ID), "full").select(
        *FILE_ID,
        F.zeroifnull("notices").alias("notices"),
        size.alias("stored_size"),
        status.alias("status"),
    )
