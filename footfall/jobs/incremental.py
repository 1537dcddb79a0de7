"""Jobs that update stored tables incrementally.

Each job is idempotent: it can be rerun with the same input, including after a failure.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.analytics.audience import daily_traffic
from footfall.analytics.entities import users_table
from footfall.functions.binding import evaluate_once
from footfall.functions.parsing import parsed
from footfall.functions.times import utc_date
from footfall.operators.cleaning import dedup_events, parse_timestamps
from footfall.operators.copies import drop_existing_rows
from footfall.operators.ingest import accepted_events
from footfall.operators.validation import validate_files
from footfall.schema import EVENT_FIELDS, PAGE_VIEW, RAW_EVENT_SCHEMA
from footfall.session import persisted, stored_temporarily
from footfall.sinks.batches import BatchStore, KeyedTable
from footfall.sinks.tables import WrittenTable, write_table
from footfall.sources.landing import skip_quarantined, prune_by_arrival_time

log = logging.getLogger(__name__)

USERS = KeyedTable("users", "user_id string, country string", ("user_id",))
SESSIONS = KeyedTable(
    "sessions",
    "session_id string, start_time timestamp, end_time timestamp, events bigint, page_views bigint",
    ("session_id",),
)


def seed_users(store: BatchStore, initial_users: DataFrame) -> None:
    """Initialize the users table from ``initial_users``, unless it already exists."""
    if not store.batches():
        USERS.upsert(store, 0, initial_users.select("user_id", "country"))


def upsert_users(store: BatchStore, raw: DataFrame) -> int:
    """Upsert new users and changed countries from ``raw``; return the number of rows upserted.

    A null country never overwrites the stored value, and users are never deleted.
    """
    compared = compare_users(users_table(raw), USERS.read(store))
    is_new = F.col("outcome") == "inserted"
    country_changed = (F.col("outcome") == "updated") & F.col("country").isNotNull()
    with persisted(
        compared.filter(is_new | country_changed).drop("outcome")
    ) as changed:
        count = changed.count()
        if count:
            USERS.upsert(store, store.next_batch(), changed)
    log.info("Inserted or updated %d users in %s", count, store.path)
    return count


def compare_users(users: DataFrame, existing: DataFrame) -> DataFrame:
    """Add each user's ``outcome`` relative to ``existing``: inserted, updated or unchanged."""
    before = existing.select("user_id", F.struct("country").alias("before"))
    outcome = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("country").eqNullSafe(F.col("before.country")), "unchanged")
        .otherwise("updated")
    )
    return users.join(before, "user_id", "left").select(
        *users.columns, outcome.alias("outcome")
    )


def merge_sessions(store: BatchStore, files: DataFrame) -> int:
    """Merge events from new files into the sessions table; return the number of new files.

    Files can be resent under new object keys, so the store also keeps the distinct events counted
    so far for deduplication. Sessions, events and loaded keys are committed together.
    """
    loaded_files = store.read("files", "object_key string")
    new_files = skip_quarantined(files).join(loaded_files, "object_key", "left_anti")
    with stored_temporarily(
        validate_files(prune_by_arrival_time(new_files))
    ) as validated:
        count = validated.count()
        if count:
            _commit_sessions(store, validated)
    log.info("Loaded %d new files into %s", count, store.path)
    return count


def _commit_sessions(store: BatchStore, validated: DataFrame) -> None:
    with stored_temporarily(
        _dedup_with_event_date(accepted_events(validated))
    ) as events:
        with persisted(
            _filter_new_events(store, events, _collect_event_dates(events))
        ) as new_events:
            sessions = _merge_events_into_sessions(SESSIONS.read(store), new_events)
            files = validated.select("object_key", "valid")
            SESSIONS.upsert(
                store, store.next_batch(), sessions, events=new_events, files=files
            )


def _merge_events_into_sessions(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Return updated aggregates for the sessions that appear in ``events``."""
    increments = parse_timestamps(events.dropna(subset="session_id")).select(
        "session_id",
        F.col("timestamp").alias("start_time"),
        F.col("timestamp").alias("end_time"),
        F.lit(1).alias("events"),
        (F.col("event_type") == PAGE_VIEW).cast("int").alias("page_views"),
    )
    affected = sessions.join(
        increments.select("session_id").distinct(), "session_id", "left_semi"
    )
    return (
        affected.unionByName(increments)
        .groupBy("session_id")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("events").alias("events"),
            F.sum("page_views").alias("page_views"),
        )
    )


def refresh_daily_traffic(store: BatchStore, raw: DataFrame) -> WrittenTable:
    """Load a batch of events and overwrite the affected date partitions of ``traffic``.

    Distinct counts are not additive, so the store keeps the deduplicated events by date. Every
    date in the batch is recomputed, so a rerun also completes an interrupted load.
    """
    with stored_temporarily(_with_event_date(raw).dropna(subset="event_date")) as batch:
        dates = _collect_event_dates(batch)
        # A single shuffle both deduplicates the events and partitions them for the write.
        new_events = dedup_events(
            _filter_new_events(store, batch, dates), ranged_by="event_date"
        )
        store.commit(store.next_batch(), {"events": new_events}, rebalance=False)
    traffic = daily_traffic(_read_stored_events(store, dates))
    return write_table(
        traffic, f"{store.path}/traffic", ["event_date"], keep_other_partitions=True
    )


def _read_stored_events(store: BatchStore, dates: list[date | None]) -> DataFrame:
    return store.read_dates("events", f"{RAW_EVENT_SCHEMA}, event_date date", dates)


def _collect_event_dates(events: DataFrame) -> list[date | None]:
    return [row.event_date for row in events.select("event_date").distinct().collect()]


def _dedup_with_event_date(raw: DataFrame) -> DataFrame:
    return _with_event_date(dedup_events(raw.select(*EVENT_FIELDS)))


def _with_event_date(raw: DataFrame) -> DataFrame:
    """Add ``event_date``, leaving the 21 event fields as raw strings."""
    return raw.select(
        *EVENT_FIELDS, evaluate_once(utc_date(parsed("timestamp"))).alias("event_date")
    )


def _filter_new_events(
    store: BatchStore, events: DataFrame, dates: list[date | None]
) -> DataFrame:
    """Drop events that are already stored. Duplicates share a date, so only ``dates`` are read."""
    return drop_existing_rows(
        events, _read_stored_events(store, dates).select(*EVENT_FIELDS)
    )
