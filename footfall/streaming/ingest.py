"""Streaming ingestion and validation of landing files."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall import storage
from footfall.analytics.engagement import ANOMALY_THRESHOLD, dwell_anomalies
from footfall.operators.cleaners import fill_events
from footfall.operators.cleaning import cast_events, fill_zero, filter_by_type
from footfall.operators.ingest import accepted_events, ingest_tables
from footfall.operators.scaling import guarded_moments
from footfall.operators.validation import validate_files
from footfall.schema import (
    DWELL,
    LANDED_FILE_SCHEMA,
    PAGE_VIEW,
    QUARANTINE_PREFIX,
    RAW_EVENT_SCHEMA,
)
from footfall.session import stored_temporarily
from footfall.sinks.batches import BatchStore
from footfall.sources.events import file_stream_reader
from footfall.sources.files import list_files
from footfall.sources.landing import LandingArea, skip_quarantined
from footfall.streaming.runner import StreamTarget, for_each_new_batch, run_on_trigger

INGEST_SCHEMAS = {
    "events": f"object_key string, line_no int, {RAW_EVENT_SCHEMA}",
    "quarantine": (
        "quarantine_key string, original_key string, validation_error string, content binary"
    ),
    "verdicts": "object_key string, size bigint, valid boolean, error string",
    "counters": "metric string, value bigint, unit string",
}
ALERT_SCHEMA = (
    "object_key string, line_no int, session_id string, timestamp timestamp, page_url string, "
    "dwell double, time_z double"
)


def start_ingest(
    spark: SparkSession,
    landing: LandingArea,
    target: StreamTarget,
    files_per_batch: int = 1000,
) -> StreamingQuery:
    """Accept or quarantine each new file, committing the four ingest tables per batch."""
    return _for_each_new_file(spark, landing, ingest_tables, target, files_per_batch)


def _for_each_new_file(
    spark: SparkSession,
    landing: LandingArea,
    build_tables: Callable[[DataFrame], dict[str, DataFrame]],
    target: StreamTarget,
    files_per_batch: int,
) -> StreamingQuery:
    """Validate each file once, pass the results to ``build_tables`` and commit its output.

    Spark's file source skips some file names, so a directory of plain files is listed on each
    trigger instead. Only keys that no earlier batch has committed are processed.
    """

    def commit_batch(store: BatchStore, batch_id: int, files: DataFrame) -> None:
        with stored_temporarily(validate_files(skip_quarantined(files))) as validated:
            store.commit(
                batch_id,
                build_tables(validated) | {"files": validated.select("object_key")},
            )

    def process_new_files(store: BatchStore) -> None:
        listing = list_files(store.spark, storage.qualified(store.spark, landing.path))
        processed = store.read("files", "object_key string").select(
            F.col("object_key").alias("key")
        )
        outside_quarantine = listing.filter(~F.col("key").startswith(QUARANTINE_PREFIX))
        with stored_temporarily(
            outside_quarantine.join(processed, "key", "left_anti")
        ) as new_files:
            num_batches = math.ceil(new_files.count() / files_per_batch)
            for i in range(num_batches):
                batch_files = new_files.filter(
                    F.pmod(F.xxhash64("key"), F.lit(num_batches)) == i
                )
                commit_batch(store, store.next_batch(), landing.open(batch_files))

    if landing.packed:
        reader = file_stream_reader(spark, files_per_batch).schema(LANDED_FILE_SCHEMA)
        return for_each_new_batch(reader.parquet(landing.path), commit_batch, target)
    return run_on_trigger(spark, process_new_files, target)


def read_ingested(store: BatchStore, table: str) -> DataFrame:
    """Read one of the tables in :data:`INGEST_SCHEMAS` across all committed batches."""
    return store.read(table, INGEST_SCHEMAS[table]).drop("batch")


def read_counter_totals(store: BatchStore) -> DataFrame:
    """Sum the monitoring counters across all committed batches."""
    counters = read_ingested(store, "counters")
    totals = counters.groupBy("metric", "unit").agg(F.sum("value").alias("value"))
    return totals.select(*counters.columns)


def read_file_outcomes(store: BatchStore) -> DataFrame:
    """Return each ingested file's validation result and accepted event count."""
    event_counts = read_ingested(store, "events").groupBy("object_key").count()
    return (
        read_ingested(store, "verdicts")
        .join(event_counts, "object_key", "left")
        .select(
            "object_key",
            "valid",
            "error",
            F.zeroifnull("count").alias("accepted_events"),
        )
    )


def start_dwell_alerts(
    history: DataFrame,
    landing: LandingArea,
    target: StreamTarget,
    files_per_batch: int = 1000,
    threshold: float = ANOMALY_THRESHOLD,
) -> StreamingQuery:
    """Append an alert for each accepted page view with an anomalous dwell time.

    The baseline is fitted to ``history`` on the first run and stored with the checkpoint, so
    scores stay consistent across restarts even if the history has grown.
    """
    baseline = _load_or_fit_baseline(history, f"{target.progress_path}/baseline")

    def build_alerts(validated: DataFrame) -> dict[str, DataFrame]:
        scored = _score_dwell(accepted_events(validated), baseline)
        return {"alerts": dwell_anomalies(scored, threshold)}

    return _for_each_new_file(
        history.sparkSession, landing, build_alerts, target, files_per_batch
    )


def read_dwell_alerts(store: BatchStore) -> DataFrame:
    """Return the alerts raised so far."""
    return store.read("alerts", ALERT_SCHEMA).drop("batch")


def _load_or_fit_baseline(history: DataFrame, path: str) -> Row:
    store = BatchStore(history.sparkSession, path)
    if not store.has(0):
        stats = fill_events(filter_by_type(history, PAGE_VIEW)).agg(
            guarded_moments(DWELL).alias("fit")
        )
        store.commit(0, {"dwell": stats.select("fit.*")})
    return store.read("dwell", "centre double, scale double").first()


def _score_dwell(events: DataFrame, baseline: Row) -> DataFrame:
    return fill_zero(cast_events(filter_by_type(events, PAGE_VIEW))).select(
        "object_key",
        "line_no",
        "session_id",
        "timestamp",
        "page_url",
        F.col(DWELL).alias("dwell"),
        ((F.col(DWELL) - baseline.centre) / baseline.scale).alias("time_z"),
    )
