"""Jobs that clean events and publish metric tables. Rerunning a job overwrites its output.

Lines that are not JSON objects are excluded from metrics and written to ``events/corrupt_lines``.
"""

import logging
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics.audience import event_type_counts
from footfall.functions.binding import evaluate_once
from footfall.functions.parsing import parsed
from footfall.functions.times import utc_date
from footfall.jobs.ingest import run_ingest
from footfall.operators.cleaners import TYPED_CLEANERS, fill_events
from footfall.operators.cleaning import add_event_date, filter_by_type
from footfall.operators.joins import lookup_join
from footfall.plans.metric_sets import daily_metrics, typed_metrics, wide_metrics
from footfall.schema import EVENT_FIELDS, EVENT_TYPES, PAGE_VIEW
from footfall.session import concurrent_writer_session, stored_temporarily
from footfall.sinks.metrics import (
    collect_event_dates,
    event_date_in,
    replace_dates,
    sink_metrics,
    sink_metrics_keep_date,
)
from footfall.sinks.tables import (
    WrittenTable,
    read_written_tables,
    write_table,
    write_tables,
)
from footfall.sources.events import (
    CORRUPT_LINE,
    corrupt_lines,
    read_jsonl_permissive,
    drop_corrupt_lines,
)
from footfall.sources.landing import LandingArea

log = logging.getLogger(__name__)


def run_wide_metrics(
    spark: SparkSession, input_path: str, output_path: str, run_date: date | None = None
) -> dict[str, WrittenTable]:
    """Clean JSON-lines events as one wide table and publish its seven metric tables."""
    records = read_jsonl_permissive(spark, input_path)
    with stored_temporarily(fill_events(records, together="session_id")) as filled:
        events = _quarantine_corrupt_lines(filled, output_path)
        return sink_metrics(wide_metrics(events), output_path, run_date)


def _quarantine_corrupt_lines(records: DataFrame, output_path: str) -> DataFrame:
    written = write_table(corrupt_lines(records), f"{output_path}/events/corrupt_lines")
    if written.rows:
        log.warning(
            "%d different lines are corrupt; see %s", written.rows, written.path
        )
    return drop_corrupt_lines(records)


def publish_wide_metrics(
    raw: DataFrame, output_path: str, run_date: date | None = None
) -> dict[str, WrittenTable]:
    """Publish the seven wide metrics, reading and cleaning ``raw`` only once."""
    with stored_temporarily(fill_events(raw, together="session_id")) as events:
        return sink_metrics(wide_metrics(events), output_path, run_date)


def run_typed_metrics(
    spark: SparkSession, input_path: str, output_path: str, run_date: date | None = None
) -> dict[str, WrittenTable]:
    """Clean JSON-lines events per event type and publish the six metric tables.

    The five cleaned tables and the raw ``event_type_counts`` are written under ``events`` for
    further analysis.
    """
    known_type = F.when(F.col("event_type").isin(*EVENT_TYPES), F.col("event_type"))
    records = read_jsonl_permissive(spark, input_path).withColumn(
        "known_type", known_type
    )
    writer = concurrent_writer_session(spark, len(EVENT_TYPES) + 1)
    with stored_temporarily(records, "known_type", writer=writer) as by_type:
        raw = _quarantine_corrupt_lines(by_type, output_path)
        plans = {
            event_type: clean(
                raw.filter(F.col("known_type") == event_type).drop("known_type")
            )
            for event_type, clean in TYPED_CLEANERS.items()
        }
        plans["event_type_counts"] = event_type_counts(raw)
        tables = read_written_tables(
            spark, write_tables(plans, f"{output_path}/events")
        )

    known_counts = tables["event_type_counts"].filter(
        F.col("event_type").isin(*EVENT_TYPES)
    )
    log.info("Raw events by known type: %s", dict(known_counts.collect()))
    return sink_metrics_keep_date(typed_metrics(tables), output_path, run_date)


def run_daily_metrics(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    dates: Collection[date] | None = None,
) -> dict[str, WrittenTable]:
    """Publish the six aggregate metrics for ``dates``, or for every date in the input.

    Other dates are left unchanged. The input should include events before and after ``dates``,
    so that sessions spanning midnight are complete.
    """
    records = read_jsonl_permissive(spark, input_path)
    filtered = records if dates is None else filter_rows_for_dates(records, dates)
    with stored_temporarily(fill_events(filtered, together="session_id")) as filled:
        events = _quarantine_corrupt_lines(filled, output_path)
        dates = collect_event_dates(add_event_date(events)) if dates is None else dates
        log.info("Publishing %d dates", len(dates))
        return write_tables(
            daily_metrics(events), output_path, partial(replace_dates, dates=dates)
        )


def filter_rows_for_dates(records: DataFrame, dates: Collection[date]) -> DataFrame:
    """Keep events on ``dates``, their sessions' page views on other dates, and corrupt lines."""
    dated = records.withColumn(
        "event_date", evaluate_once(utc_date(parsed("timestamp")))
    )
    views = filter_by_type(dated, PAGE_VIEW)
    sessions = views.filter(event_date_in(dates)).select("session_id").distinct()
    other_views = lookup_join(
        views.filter(~event_date_in(dates)), sessions, ["session_id"], "left_semi"
    )
    target_rows = dated.filter(event_date_in(dates) | F.col(CORRUPT_LINE).isNotNull())
    return target_rows.union(other_views).drop("event_date")


def run_landing_to_metrics(
    spark: SparkSession, landing: LandingArea, output_path: str
) -> dict[str, WrittenTable]:
    """Ingest a landing area, then publish the wide metrics of its accepted events to ``metrics``.

    Every stage overwrites its output, so the job is safe to rerun after a failure.
    """
    accepted = run_ingest(spark, landing, output_path)["events"].read(spark)
    return publish_wide_metrics(
        accepted.select(*EVENT_FIELDS), f"{output_path}/metrics"
    )
