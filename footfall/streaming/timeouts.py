"""Streaming sessionization with an inactivity timeout, bounded state and no data loss.

Spark's built-in watermark drops late rows without exposing them. This job must output them, so
it tracks its own watermark in a table. Client clocks can be off by years, so stream time is not
the maximum event time. It is the latest receipt time if a collector has timestamped the events,
and otherwise the latest time that a quorum of sessions has reached. The watermark is stream time
minus the allowed lateness and does not depend on wall-clock time.

* An event goes to ``set_aside`` if it is behind the watermark, is far ahead of stream time, or
  has no session ID or valid timestamp.
* Any other event extends or opens a session.
* A session moves from ``open`` to ``closed`` once no event ahead of the watermark could extend it.

Every event is therefore counted in exactly one of the three tables, and closed sessions are final.
Only open sessions carry over between batches.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.binding import evaluate_once
from footfall.functions.parsing import parsed
from footfall.functions.times import DAY, HOUR, to_micros, add_duration, time_bucket
from footfall.operators.cleaning import parse_timestamps
from footfall.operators.visits import VISIT_TIMEOUT, activity_spans, merge_spans
from footfall.schema import RAW_EVENT_SCHEMA
from footfall.session import persisted
from footfall.sinks.batches import BatchStore
from footfall.streaming.runner import StreamTarget, for_each_new_batch

ALLOWED_LATENESS = 2 * HOUR
ALLOWED_LEAD = DAY
ALLOWED_LEAD_ON_RECEIPT = 2 * HOUR

# Minimum count and fraction of active sessions that must reach a time to advance stream time.
QUORUM = 3
QUORUM_SHARE = 0.05

_MINUTE = timedelta(minutes=1)
_SESSION_SCHEMA = (
    "session_id string, start_time timestamp, end_time timestamp, events bigint"
)


def start_session_timeouts(
    raw: DataFrame,
    target: StreamTarget,
    lateness: timedelta = ALLOWED_LATENESS,
    timeout: timedelta = VISIT_TIMEOUT,
) -> StreamingQuery:
    """Close sessions after ``timeout`` of inactivity, allowing ``lateness`` for late events."""

    def commit_batch(store: BatchStore, batch_id: int, batch_df: DataFrame) -> None:
        events = _with_event_time(batch_df)
        stream_time, max_time = _quorum_event_time(events, read_open_sessions(store))
        _commit_session_batch(
            store,
            batch_id,
            events,
            (_timestamp_from_micros(None), max_time),
            add_duration(stream_time, -lateness),
            timeout,
        )

    return for_each_new_batch(raw, commit_batch, target)


def start_feed_sessions(
    feed: DataFrame,
    target: StreamTarget,
    lateness: timedelta = ALLOWED_LATENESS,
    timeout: timedelta = VISIT_TIMEOUT,
    max_lead: timedelta = ALLOWED_LEAD_ON_RECEIPT,
) -> StreamingQuery:
    """Like :func:`start_session_timeouts`, for events with a ``received_at`` timestamp.

    An event is accepted if its time is between ``lateness`` before receipt and ``max_lead`` after.
    Client clock skew therefore cannot close a session, and results are independent of batching
    as long as files land in receipt order. Redelivered events are not deduplicated. Events with
    a null ``received_at`` are rejected as ``no_time``.
    """
    time_bounds = add_duration("received_at", -lateness), add_duration(
        "received_at", max_lead
    )

    def commit_batch(store: BatchStore, batch_id: int, batch_df: DataFrame) -> None:
        stream_time = _timestamp_from_micros(
            batch_df.agg(F.unix_micros(F.max("received_at"))).first()[0]
        )
        event_time = F.when(F.col("received_at").isNotNull(), F.col("event_time"))
        events = _with_event_time(batch_df).withColumn("event_time", event_time)
        _commit_session_batch(
            store,
            batch_id,
            events,
            time_bounds,
            add_duration(stream_time, -lateness),
            timeout,
        )

    return for_each_new_batch(feed, commit_batch, target)


def read_closed_sessions(store: BatchStore) -> DataFrame:
    """Return closed sessions. A session ID that resumes after a timeout can have multiple rows."""
    return store.read("closed", _SESSION_SCHEMA).drop("batch")


def read_open_sessions(store: BatchStore) -> DataFrame:
    """Return the sessions still open as of the latest batch."""
    return store.read("open", _SESSION_SCHEMA, store.batches()[-1:]).drop("batch")


def read_rejected_events(
    store: BatchStore, schema: str = RAW_EVENT_SCHEMA
) -> DataFrame:
    """Return rejected events with their ``reason``: late, future, no_time or no_session.

    Events are stored unchanged, with the ``schema`` of the input stream.
    """
    return store.read("set_aside", f"{schema}, reason string").drop("batch")


def reconcile_session_events(store: BatchStore) -> DataFrame:
    """Count all events by session and ``status``: closed, open or the rejection reason."""
    rejected = (
        parse_timestamps(read_rejected_events(store))
        .groupBy("session_id", F.col("reason").alias("status"))
        .agg(
            F.min("timestamp").alias("start_time"),
            F.max("timestamp").alias("end_time"),
            F.count("*").alias("events"),
        )
    )
    return (
        read_closed_sessions(store)
        .withColumn("status", F.lit("closed"))
        .unionByName(read_open_sessions(store).withColumn("status", F.lit("open")))
        .unionByName(rejected)
    )


def _with_event_time(events: DataFrame) -> DataFrame:
    return events.withColumn("event_time", evaluate_once(parsed("timestamp")))


def _commit_session_batch(
    store: BatchStore,
    batch_id: int,
    events: DataFrame,
    time_bounds: tuple[Column, Column],
    watermark: Column,
    timeout: timedelta,
) -> None:
    """Sessionize events within ``time_bounds``, advance the watermark and close expired sessions."""
    prev_watermark = store.read(
        "clock", "watermark timestamp", store.batches()[-1:]
    ).drop("batch")
    min_time, max_time = time_bounds
    reason = _rejection_reason(F.greatest(prev_watermark.scalar(), min_time), max_time)
    classified = events.withColumn("reason", reason)
    accepted = classified.filter(F.col("reason").isNull()).select(
        "session_id", F.col("event_time").alias("timestamp")
    )
    new_watermark = prev_watermark.agg(F.greatest(F.max("watermark"), watermark))
    is_expired = (
        add_duration("end_time", timeout) < new_watermark.scalar()
    ).eqNullSafe(True)
    with persisted(
        _extend_sessions(read_open_sessions(store), accepted, timeout)
    ) as sessions:
        tables = {
            "clock": new_watermark.toDF("watermark"),
            "closed": sessions.filter(is_expired),
            "open": sessions.filter(~is_expired),
            "set_aside": classified.dropna(subset="reason").drop("event_time"),
        }
        store.commit(batch_id, tables)


def _timestamp_from_micros(unix_micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(unix_micros).cast("long"))


def _quorum_event_time(
    events: DataFrame, open_sessions: DataFrame
) -> tuple[Column, Column]:
    """Return the latest minute reached by a session quorum and the maximum accepted event time.

    Both are null without a quorum. Each session counts once, regardless of its event volume. A
    catch-up batch spans a wide time range, so the upper bound is extended by that spread.
    """
    times = events.select("session_id", "event_time").union(
        open_sessions.select("session_id", "end_time")
    )
    latest_minute = time_bucket(F.max("event_time"), _MINUTE).alias("minute")
    session_counts = (
        times.dropna()
        .groupBy("session_id")
        .agg(latest_minute)
        .groupBy("minute")
        .count()
    )
    cumulative_counts = session_counts.select(
        (F.col("minute") * to_micros(_MINUTE)).alias("time"),
        F.sum("count").over(Window.orderBy(F.desc("minute"))).alias("reached"),
        F.sum("count").over(Window.partitionBy()).alias("sessions"),
    )

    def get_quorum_time(fraction: float) -> Column:
        min_sessions = F.greatest(F.lit(QUORUM), fraction * F.col("sessions"))
        return F.max(F.when(F.col("reached") >= min_sessions, F.col("time")))

    stream_time = get_quorum_time(QUORUM_SHARE)
    median_time = get_quorum_time(0.5)
    row = cumulative_counts.agg(
        stream_time, stream_time + (stream_time - median_time) + to_micros(ALLOWED_LEAD)
    ).first()
    return tuple(map(_timestamp_from_micros, row))


def _rejection_reason(min_time: Column, max_time: Column) -> Column:
    event_time = F.col("event_time")
    return (
        F.when(F.col("session_id").isNull(), "no_session")
        .when(event_time.isNull(), "no_time")
        .when(event_time < min_time, "late")
        .when(event_time > max_time, "future")
    )


def _extend_sessions(
    sessions: DataFrame, events: DataFrame, timeout: timedelta
) -> DataFrame:
    spans = sessions.unionByName(activity_spans(events, ["session_id"], timeout))
    return merge_spans(spans, ["session_id"], timeout).drop("visit_no")
