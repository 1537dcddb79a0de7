"""Delay between event time and collector receive time, for tuning a stream's allowed lateness."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.binding import evaluate_once
from footfall.functions.parsing import parsed
from footfall.functions.times import to_micros, utc_date
from footfall.operators.cleaning import timed
from footfall.operators.medians import exact_medians
from footfall.session import materialize

CLOCK_TOLERANCE = timedelta(minutes=1)
LATENESS_THRESHOLDS_MINUTES = (1, 15, 60, 240, 1440)


def _delay_micros(event_time: Column | str) -> Column:
    return F.unix_micros("received_at") - F.unix_micros(event_time)


def lateness_profile(
    feed: DataFrame,
    thresholds: Sequence[int] = LATENESS_THRESHOLDS_MINUTES,
    tolerance: timedelta = CLOCK_TOLERANCE,
) -> DataFrame:
    """Count the events delayed beyond each threshold (in minutes), per UTC receive date.

    Every received event counts, including retries. An event is ``untimed`` if either timestamp is
    null or unparseable, and ``ahead`` if its event time is over ``tolerance`` after receive time.
    """
    delay = F.col("delay")
    late_conditions = {
        f"over_{minutes}m": delay > to_micros(timedelta(minutes=minutes))
        for minutes in thresholds
    }
    conditions = {
        "untimed": delay.isNull(),
        "ahead": delay < -to_micros(tolerance),
        **late_conditions,
    }
    return (
        feed.select(
            "received_at",
            evaluate_once(_delay_micros(parsed("timestamp"))).alias("delay"),
        )
        .groupBy(utc_date("received_at").alias("received_date"))
        .agg(
            F.count("*").alias("receipts"),
            *(F.count_if(conditions[name]).alias(name) for name in conditions),
        )
    )


def clock_skew_report(
    feed: DataFrame, tolerance: timedelta = CLOCK_TOLERANCE
) -> DataFrame:
    """List the sessions whose median delay exceeds ``tolerance`` in either direction.

    Delays are floored to seconds. The median is exact and robust to a few retries or incorrect
    timestamps. A ``clock`` that is ``ahead`` is definitely skewed. One that is ``behind`` may
    also indicate an offline session uploaded later, in which case the minimum and maximum delay
    differ by the session's duration. Events missing a session id or either timestamp are
    excluded.
    """
    delay = F.floor(_delay_micros("timestamp") / 1e6)
    median = F.col("median_delay_seconds")
    events = timed(feed, "session_id", "received_at")
    histogram = materialize(
        events.groupBy("session_id", delay.alias("delay")).count(), "delays"
    )
    session_stats = histogram.groupBy("session_id").agg(
        F.sum("count").alias("receipts"),
        F.min("delay").alias("min_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"),
    )
    medians = exact_medians(histogram, ["session_id"], "delay", "median_delay_seconds")
    skewed = session_stats.join(
        medians.filter(F.abs(median) > tolerance.total_seconds()), "session_id"
    )
    return skewed.withColumn("clock", F.when(median < 0, "ahead").otherwise("behind"))
