"""Tests for event lateness, clock skew and burst detection against hand-computed results."""

from datetime import date

from footfall.queries import audience, feed
from tests.builders import time_at, event, feed_event, write_tables
from tests.comparison import assert_same_rows


def test_event_is_late_only_when_delay_exceeds_threshold(spark, tmp_path):
    events = [
        feed_event("s", delay) for delay in (-60.5, -60, 0, 60, 60.5, 900, 3601, 86401)
    ]
    events += [
        feed_event(None, 0, timestamp="n/a"),
        feed_event("s", 1, received=86400),
    ] * 2
    assert_same_rows(
        feed.feed_lateness_profile(spark, write_tables(tmp_path, event_feed=events)),
        [
            (date(2024, 1, 5), 10, 2, 1, 4, 2, 2, 1, 1),
            (date(2024, 1, 6), 2, 0, 0, 0, 0, 0, 0, 0),
        ],
    )


def test_clock_skew_uses_median_delay(spark, tmp_path):
    delays_by_session = {
        "retried once": (2, 3, 14400),
        "misdated once": (2, 3, -9_000_000),
        "at the limit": (59, 61.9),
        "fast": (-3598.5, -3597, 5),
        "slow": (60, 61),
        None: (500, 500),
    }
    events = [
        feed_event(session_id, delay)
        for session_id, delays in delays_by_session.items()
        for delay in delays
    ]
    events.append(feed_event("slow", 0, timestamp=None))
    assert_same_rows(
        feed.clock_skew_report(spark, write_tables(tmp_path, event_feed=events)),
        [("fast", 3, -3599, 5, -3597.0, "ahead"), ("slow", 2, 60, 61, 60.5, "behind")],
    )


def test_burst_detection_spans_minute_boundaries_and_ignores_duplicates(
    spark, tmp_path
):
    events = [event("click", second, user_id="halves") for second in range(50, 70)]
    events += [event("click", second, user_id="resent") for second in range(19)] * 2
    actual_df = audience.burst_users(spark, write_tables(tmp_path, event_log=events))
    assert_same_rows(actual_df, [("halves", 20, time_at(69), 20)])
