"""Audience metrics: traffic, active users, retention, sessionization and burst detection."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import add_duration, time_bucket, utc_date, week_start
from footfall.operators.cleaning import dedup_events, timed
from footfall.operators.joins import lookup_join
from footfall.operators.ordered import with_running_aggregate, with_slice
from footfall.operators.visits import VISIT_TIMEOUT, activity_spans, merge_spans
from footfall.session import materialize


def event_type_counts(raw: DataFrame) -> DataFrame:
    """Count raw events by type, including duplicates and unknown types."""
    return raw.groupBy("event_type").count()


def daily_traffic(events: DataFrame) -> DataFrame:
    """Count events, users and sessions per ``event_date`` and event type."""
    return events.groupBy("event_date", "event_type").agg(
        F.count("*").alias("events"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("session_id").alias("sessions"),
    )


def active_users_rolling(
    raw: DataFrame, windows: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count new users and rolling active users per date, for each window length in days.

    A user contributes to a date only through their latest active day on or before it. Exact
    distinct counts therefore reduce to sums over a table with a few rows per date.
    """
    max_window = max(windows)
    active_days = timed(raw, "user_id").select(
        "user_id", utc_date("timestamp").alias("day")
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_to_next = F.datediff(F.lead("day").over(user_window), "day")
    intervals = (
        active_days.distinct()
        .select(
            "day",
            F.lag("day").over(user_window).isNull().alias("is_first"),
            F.least(days_to_next, F.lit(max_window)).alias("days_as_latest"),
        )
        .groupBy("day", "is_first", "days_as_latest")
        .count()
    )

    age, users = F.col("age"), F.col("count")
    return (
        intervals.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days_as_latest") - 1))
        )
        .groupBy(F.date_add("day", age).alias("event_date"))
        .agg(
            F.min(age).alias("age"),
            F.sum(F.when((age == 0) & F.col("is_first"), users).otherwise(0)).alias(
                "new_users"
            ),
            *(
                F.sum(F.when(age < days, users)).alias(f"users_{days}d")
                for days in windows
            ),
        )
        .filter(age == 0)
        .drop("age")
    )


def weekly_retention(raw: DataFrame) -> DataFrame:
    """Return the weekly retention rate of each cohort, grouping users by first active week."""
    week = week_start(utc_date("timestamp"))
    users = (
        timed(raw, "user_id").groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    )
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int")
    cohort_size = F.first("users").over(
        Window.partitionBy("cohort_week").orderBy("week_no")
    )
    return (
        users.select(
            F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
        )
        .groupBy("cohort_week", week_no.alias("week_no"))
        .agg(F.count("*").alias("users"))
        .withColumn("retention", F.col("users") / cohort_size)
    )


def inactivity_sessions(
    raw: DataFrame, timeout: timedelta = VISIT_TIMEOUT
) -> DataFrame:
    """Sessionize each user's events on inactivity gaps over ``timeout``, ignoring session ids."""
    events = timed(dedup_events(raw, together="user_id"), "user_id")
    return merge_spans(
        activity_spans(events, ["user_id"], timeout), ["user_id"], timeout
    )


def burst_users(
    raw: DataFrame, min_events: int = 20, span: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Return likely crawlers: users with at least ``min_events`` events within one ``span``.

    The sliding-window count is a running sum of +1 at each event's timestamp and -1 one ``span``
    later. Only events from users who could reach ``min_events`` are deduplicated and sorted.
    """
    candidates = materialize(_candidate_burst_users(raw, min_events, span), "suspects")
    start = F.struct("timestamp", F.lit(1).alias("change"))
    end = F.struct(
        add_duration("timestamp", span).alias("timestamp"), F.lit(-1).alias("change")
    )
    deltas = (
        timed(
            dedup_events(lookup_join(raw, candidates, ["user_id"], "left_semi")),
            "user_id",
        )
        .select("user_id", F.inline(F.array(start, end)))
        .groupBy("user_id", "timestamp")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("count"),
        )
    )
    rates = with_running_aggregate(
        with_slice(deltas, "slice", ["user_id"]),
        "rate",
        F.sum,
        F.col("change"),
        keys=["user_id"],
        slices=[F.col("slice")],
        order=["timestamp"],
    )
    return (
        rates.filter(F.col("count") > 0)
        .groupBy("user_id")
        .agg(
            F.max("rate").alias("peak_events"),
            F.min(F.struct(-F.col("rate"), "timestamp"))["timestamp"].alias("peak_at"),
            F.sum("count").alias("events"),
        )
        .filter(F.col("peak_events") >= min_events)
    )


def _candidate_burst_users(
    raw: DataFrame, min_events: int, span: timedelta
) -> DataFrame:
    """Return users with at least half of ``min_events`` in a single time bucket.

    There are no false negatives: a burst overlaps at most two buckets of length ``span``, so one
    of them contains at least half of its events.
    """
    bucket = time_bucket(
        "timestamp", timedelta(seconds=max(1, math.ceil(span.total_seconds())))
    )
    counts = timed(raw, "user_id").groupBy("user_id", bucket).count()
    return counts.filter(2 * F.col("count") >= min_events).select("user_id").distinct()
