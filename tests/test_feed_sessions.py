"""Tests for session timeouts driven by ingestion time, checked against hand-computed results."""

import pyarrow.parquet as pq
import pytest

from footfall.schema import TABLE_SCHEMAS
from footfall.sinks.batches import BatchStore
from footfall.sources.events import stream_feed
from footfall.streaming import timeouts
from footfall.streaming.runner import StreamTarget
from tests.builders import time_at, feed_event, table
from tests.comparison import assert_same_rows

HOUR = 3600


@pytest.fixture
def collect(spark, tmp_path):
    """Return a function that writes event batches to the feed, restarting the stream for each."""

    def run(*batches):
        target = StreamTarget(f"{tmp_path}/output", f"{tmp_path}/progress")
        for batch in batches:
            pq.write_to_dataset(table("event_feed", batch), tmp_path / "feed")
            feed_df = stream_feed(spark, f"{tmp_path}/feed")
            timeouts.start_feed_sessions(feed_df, target).awaitTermination()
        return BatchStore(spark, target.output_path)

    return run


@pytest.mark.parametrize("per_load", [5, 12])
def test_thresholds_are_inclusive_regardless_of_batch_size(collect, per_load):
    events = [
        feed_event("paused", 0, 0),
        feed_event("bridged", 0, 0),
        feed_event("paused", 0, 1800),
        feed_event("bridged", 0, HOUR),
        feed_event("paused", 0, HOUR + 1),
        feed_event("bridged", 2 * HOUR, 2.5 * HOUR),
        feed_event("bridged", 2 * HOUR + 1, 2.5 * HOUR),
        feed_event("fast", -2 * HOUR, 3 * HOUR),
        feed_event("fast", -2 * HOUR - 1, 3 * HOUR),
        *[feed_event("fast", 0, 3 * HOUR, timestamp="n/a")] * 2,
        feed_event(None, 0, 3.5 * HOUR),
    ]
    batches = (
        events[start : start + per_load] for start in range(0, len(events), per_load)
    )
    assert_same_rows(
        timeouts.reconcile_session_events(collect(*batches)),
        [
            ("paused", time_at(0), time_at(1800), 2, "closed"),
            ("paused", time_at(HOUR + 1), time_at(HOUR + 1), 1, "open"),
            ("bridged", time_at(0), time_at(HOUR), 3, "open"),
            ("bridged", time_at(1799), time_at(1799), 1, "late"),
            ("fast", time_at(5 * HOUR), time_at(5 * HOUR), 1, "open"),
            ("fast", time_at(5 * HOUR + 1), time_at(5 * HOUR + 1), 1, "future"),
            ("fast", None, None, 2, "no_time"),
            (None, time_at(3.5 * HOUR), time_at(3.5 * HOUR), 1, "no_session"),
        ],
    )


def test_clock_skew_in_most_events_does_not_close_sessions(collect):
    future_events = [feed_event(f"wrong {n}", -1000 * HOUR, 10) for n in range(20)]
    store = collect(
        [feed_event("right", 0, 0), *future_events], [feed_event("right", 0, 20)]
    )
    assert_same_rows(
        timeouts.read_open_sessions(store), [("right", time_at(0), time_at(20), 2)]
    )
    assert timeouts.read_closed_sessions(store).isEmpty()


def test_out_of_order_file_does_not_reopen_sessions(collect):
    late_events = [
        feed_event("s", 0, 60, receipt_id=1),
        feed_event("s", 0, receipt_id=2),
    ]
    late_events[1]["received_at"] = None
    store = collect(
        [feed_event("s", 0, 0), feed_event("other", 0, 9 * HOUR)], late_events
    )
    assert_same_rows(
        timeouts.read_closed_sessions(store), [("s", time_at(0), time_at(0), 1)]
    )
    rejected_df = timeouts.read_rejected_events(store, TABLE_SCHEMAS["event_feed"])
    assert_same_rows(
        rejected_df.select("receipt_id", "reason"), [(1, "late"), (2, "no_time")]
    )
