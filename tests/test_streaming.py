"""Tests for streaming jobs restarted between batches of out-of-order, late and duplicate events."""

import os
import random
from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial
from itertools import pairwise
from statistics import fmean
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from footfall import storage
from footfall.queries import cleaning, commerce
from footfall.queries.sql_parts import DISTINCT_VIEWS, EVENTS
from footfall.schema import EVENT_TYPES
from footfall.sinks.batches import BatchStore
from footfall.sources.events import stream_events
from footfall.sources.landing import LandingArea
from footfall.streaming import ingest, live_tables, timeouts
from footfall.streaming.runner import (
    ROCKSDB_STATE_CONF,
    StreamTarget,
    await_termination,
)
from tests import odd_tables
from tests.builders import time_at, event, jsonl, raw_events, write_files
from tests.comparison import assert_matches_sql, assert_same_rows, to_tuples, run_sql

HOUR = 3600


@pytest.fixture
def target(tmp_path):
    return StreamTarget(f"{tmp_path}/output", f"{tmp_path}/progress")


@pytest.fixture
def store(spark, target):
    return BatchStore(spark, target.output_path)


@pytest.fixture
def feed(spark, tmp_path, target):
    """Provide a function that writes event batches in order, restarting the job for each.

    The function returns the number of state rows after the last batch.
    """

    def run_batches(start_query, *batches):
        for batch in batches:
            file_name = f"{len(list(tmp_path.glob('inbox/*')))}.json"
            input_dir = write_files(tmp_path / "inbox", {file_name: jsonl(*batch)})
            query = start_query(stream_events(spark, input_dir), target)
            query.awaitTermination()
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    return run_batches


@pytest.fixture(scope="module")
def odd_loads():
    events = odd_tables.generate_tables()["event_log"]
    return events[::2], events[1::2]


def fail_after_batch_write():
    """Fail after a batch is written but before the stream checkpoints it, forcing a replay."""
    original_touch = storage.touch

    def touch_and_fail(spark, path):
        original_touch(spark, path)
        raise OSError("stopped")

    return patch("footfall.storage.touch", touch_and_fail)


def test_dedup(spark, feed, target, odd_loads, odd_dir):
    feed(live_tables.start_dedup, *odd_loads)
    assert_matches_sql(
        spark.read.parquet(target.output_path), cleaning.DEDUP_EVENTS_SQL, odd_dir
    )
    assert all(
        spark.conf.get(conf_key, None) is None for conf_key in ROCKSDB_STATE_CONF
    )


def test_reads_new_file_with_old_modification_time(spark, feed, tmp_path, target):
    feed(live_tables.start_dedup, [event("click")])
    write_files(tmp_path / "inbox", {"restored.json": jsonl(event("search"))})
    os.utime(tmp_path / "inbox/restored.json", (1e9, 1e9))
    feed(live_tables.start_dedup, [event("click")])
    assert spark.read.parquet(target.output_path).count() == 2


def test_product_gap_is_idempotent_on_batch_replay(feed, store, odd_loads, odd_dir):
    with fail_after_batch_write(), pytest.raises(StreamingQueryException):
        feed(live_tables.start_product_gap, odd_loads[0])
    feed(live_tables.start_product_gap, odd_loads[1])
    sql = (
        f"SELECT * FROM ({commerce.PRODUCT_GAP_BY_ID_SQL}) WHERE product_id IS NOT NULL"
    )
    assert_matches_sql(live_tables.PRODUCT_GAP.read(store), sql, odd_dir)


def test_hourly_traffic(feed, store, odd_loads, odd_dir):
    feed(live_tables.start_hourly_traffic, *odd_loads)
    sql = f"SELECT timestamp, event_type, time_on_page_seconds FROM {EVENTS}"
    hourly_dwell_times = defaultdict(list)
    for ts, event_type, dwell in to_tuples(run_sql(sql, odd_dir)):
        if ts:
            hourly_dwell_times[
                ts.replace(minute=0, second=0, microsecond=0), event_type
            ].append(dwell)
    expected = []
    for key, dwell_times in hourly_dwell_times.items():
        non_null_times = [dwell for dwell in dwell_times if dwell is not None]
        expected.append(
            (*key, len(dwell_times), fmean(non_null_times) if non_null_times else None)
        )
    assert_same_rows(live_tables.HOURLY_TRAFFIC.read(store), expected)


def test_session_state(feed, store, odd_loads, odd_dir):
    feed(live_tables.start_session_state, *odd_loads)
    views_by_session = defaultdict(list)
    sql = f"SELECT session_id, timestamp, page_url FROM {DISTINCT_VIEWS}"
    for row in to_tuples(run_sql(sql, odd_dir)):
        if None not in row:
            views_by_session[row[0]].append(row[1:])
    expected = []
    for session_id, views in views_by_session.items():
        (start, entry_url), (end, exit_url) = min(views), max(views)
        expected.append(
            (session_id, start, end, entry_url, exit_url, len(views), len(views) == 1)
        )
    assert_same_rows(live_tables.SESSION_STATE.read(store), expected)


def get_product_events(data_dir, condition):
    sql = f"""
        SELECT session_id, product_id, timestamp FROM {EVENTS}
        WHERE {condition} AND product_id IS NOT NULL AND timestamp IS NOT NULL"""
    return to_tuples(run_sql(sql, data_dir))


def test_view_to_cart(spark, feed, target, odd_loads, odd_dir):
    feed(live_tables.start_view_to_cart, *odd_loads)
    views = get_product_events(
        odd_dir, "event_type = 'product_view' AND session_id IS NOT NULL"
    )
    cart_adds = get_product_events(
        odd_dir, "event_type = 'cart_event' AND lower(trim(action)) = 'add'"
    )
    expected = {
        (*view, cart_add[2])
        for view in views
        for cart_add in cart_adds
        if cart_add[:2] == view[:2]
        and view[2] <= cart_add[2] <= view[2] + timedelta(minutes=30)
    }
    assert_same_rows(spark.read.parquet(target.output_path), expected)


def test_trending_products(feed, store, odd_loads, odd_dir):
    feed(live_tables.start_trending_products, *odd_loads)
    counts_by_window = defaultdict(Counter)
    for _, product_id, ts in get_product_events(odd_dir, "event_type = 'product_view'"):
        latest_window_start = ts.replace(
            hour=ts.hour // 6 * 6, minute=0, second=0, microsecond=0
        )
        for offset_hours in (0, 6, 12, 18):
            counts_by_window[latest_window_start - timedelta(hours=offset_hours)][
                product_id
            ] += 1
    expected = [
        (window_start, rank, *top_product)
        for window_start, counts in counts_by_window.items()
        for rank, top_product in enumerate(
            sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5], 1
        )
    ]
    assert_same_rows(live_tables.TRENDING_PRODUCTS.read(store), expected)


@pytest.mark.parametrize(
    "start",
    [
        live_tables.start_dedup,
        live_tables.start_hourly_traffic,
        live_tables.start_session_state,
        live_tables.start_product_gap,
        live_tables.start_view_to_cart,
        live_tables.start_trending_products,
    ],
)
def test_watermark_bounds_state_size(feed, start):
    def make_events(week):
        offsets = {f"week {week} visit {n}": week * 168 * HOUR + n for n in range(3)}
        return [
            event(event_type, offsets[s], session_id=s)
            for event_type in EVENT_TYPES
            for s in offsets
        ]

    start_watermarked = partial(start, lateness=timedelta(hours=1))
    assert (
        feed(start_watermarked, make_events(0))
        == feed(start_watermarked, make_events(1) + make_events(-1))
        > 0
    )


def test_late_rows_and_corrupt_lines_are_reported(spark, feed, tmp_path, target):
    start_watermarked = partial(live_tables.start_dedup, lateness=timedelta(hours=1))
    feed(start_watermarked, [event("click", 9 * HOUR)])
    content = jsonl(
        event("click", 0), event("click", 1), event("search", 9 * HOUR), "{made-up cut"
    )
    input_dir = write_files(tmp_path / "inbox", {"more.json": content})
    dropped_counts = await_termination(
        start_watermarked(stream_events(spark, input_dir), target)
    )
    assert dropped_counts == {"late_rows": 2, "corrupt_lines": 1}


def make_click(session_id, seconds, **fields):
    return event("click", seconds, session_id=session_id, **fields)


def test_clock_skew_does_not_mark_on_time_events_late(feed, store):
    def make_on_time_clicks(hour):
        return [make_click(f"{hour}-{n}", hour * HOUR + n) for n in range(100)]

    future_clicks = [make_click("months ahead", 12_000 * HOUR + n) for n in range(300)]
    mixed_batch = [
        *make_on_time_clicks(0),
        *future_clicks,
        make_click("hours ahead", 9 * HOUR),
    ]
    outlier_batch = [make_click("x", 900 * HOUR)]
    feed(
        timeouts.start_session_timeouts,
        mixed_batch,
        outlier_batch,
        make_on_time_clicks(1),
        make_on_time_clicks(500),
    )
    rejection_counts_df = (
        timeouts.read_rejected_events(store).groupBy("session_id", "reason").count()
    )
    assert_same_rows(
        rejection_counts_df, [("months ahead", "future", 300), ("x", "future", 1)]
    )
    assert timeouts.read_open_sessions(store).count() == 100


def test_watermark_closes_sessions_and_rejects_late_events(feed, store):
    quorum_ids = [f"new {n}" for n in range(timeouts.QUORUM)]
    first_batch = [
        make_click("early", 0),
        make_click("early", HOUR / 2),
        make_click("slow", 1.5 * HOUR),
    ]
    first_batch += [make_click(None, 0), make_click("ahead", 0, timestamp="2999-01-01")]
    feed(
        timeouts.start_session_timeouts,
        first_batch + [make_click(session_id, 4 * HOUR) for session_id in quorum_ids],
    )
    assert to_tuples(timeouts.read_closed_sessions(store)) == [
        ("early", time_at(0), time_at(HOUR / 2), 2)
    ]

    second_batch = [
        make_click("early", HOUR),
        make_click("slow", 2 * HOUR),
        make_click("new", 0, timestamp="n/a"),
    ]
    feed(
        timeouts.start_session_timeouts,
        second_batch + [make_click(session_id, 9 * HOUR) for session_id in quorum_ids],
    )
    assert_same_rows(
        timeouts.read_closed_sessions(store),
        [
            ("early", time_at(0), time_at(HOUR / 2), 2),
            ("slow", time_at(1.5 * HOUR), time_at(2 * HOUR), 2),
            *(
                (session_id, time_at(4 * HOUR), time_at(4 * HOUR), 1)
                for session_id in quorum_ids
            ),
        ],
    )
    expected_open = [
        (session_id, time_at(9 * HOUR), time_at(9 * HOUR), 1)
        for session_id in quorum_ids
    ]
    assert_same_rows(timeouts.read_open_sessions(store), expected_open)
    assert_same_rows(
        timeouts.read_rejected_events(store).select("session_id", "reason"),
        [
            ("early", "late"),
            (None, "no_session"),
            ("new", "no_time"),
            ("ahead", "future"),
        ],
    )


def test_timeouts_account_for_all_events_without_splitting_sessions(feed, store):
    rng = random.Random(3)
    events = [
        event(
            "click",
            120 * n - rng.choice([0, 0, HOUR, 3 * HOUR]),
            session_id=rng.randrange(12),
        )
        for n in range(600)
    ]
    with fail_after_batch_write(), pytest.raises(StreamingQueryException):
        feed(timeouts.start_session_timeouts, events[:200])
    feed(timeouts.start_session_timeouts, events[200:400], events[400:])

    reconciled_rows = to_tuples(timeouts.reconcile_session_events(store))
    assert sum(row[3] for row in reconciled_rows) == len(events)
    assert {row[4] for row in reconciled_rows} == {"open", "closed", "late"}
    for previous, current in pairwise(
        sorted(row for row in reconciled_rows if row[4] != "late")
    ):
        assert previous[0] != current[0] or current[1] - previous[2] > timedelta(
            minutes=30
        )


def test_ingest_is_exactly_once_across_restarts(spark, tmp_path, target, store):
    valid_content = jsonl(event("click"), event("click"))
    invalid_content = b"made-up garbage"

    def run_ingest(files):
        landing = LandingArea(write_files(tmp_path / "landing", files))
        ingest.start_ingest(spark, landing, target).awaitTermination()

    fail_before_commit = patch("footfall.storage.touch", side_effect=OSError)
    with fail_before_commit, pytest.raises(StreamingQueryException):
        run_ingest(
            {
                "raw/year=2024/a 50%+é.json": valid_content,
                "quarantine/old.json": invalid_content,
            }
        )
    with fail_after_batch_write(), pytest.raises(StreamingQueryException):
        run_ingest({"bad.json": invalid_content})
    run_ingest({"copy.json": valid_content, "blank.json": b"\n"})

    assert_same_rows(
        ingest.read_file_outcomes(store),
        [
            ("raw/year=2024/a 50%+é.json", True, None, 2),
            ("copy.json", True, None, 2),
            ("blank.json", True, None, 0),
            ("bad.json", False, "Line 1: Invalid JSON", 0),
        ],
    )
    expected_counters = {
        "InvalidFiles": 1,
        "FilesProcessed": 3,
        "BytesProcessed": 2 * len(valid_content) + 1,
    }
    assert (
        dict(to_tuples(ingest.read_counter_totals(store).drop("unit")))
        == expected_counters
    )
    quarantined_row = (
        "quarantine/bad.json",
        "bad.json",
        "Line 1: Invalid JSON",
        invalid_content,
    )
    assert to_tuples(ingest.read_ingested(store, "quarantine")) == [quarantined_row]


def test_dwell_alerts_keep_baseline_across_restarts(spark, tmp_path, target, store):
    def make_views(*dwell_times):
        return [
            event("page_view", n, time_on_page_seconds=dwell)
            for n, dwell in enumerate(dwell_times)
        ]

    def run_dwell_alerts(files, history):
        landing = LandingArea(write_files(tmp_path / "landing", files))
        ingest.start_dwell_alerts(
            raw_events(spark, history), landing, target
        ).awaitTermination()

    first_files = {
        "a.json": jsonl(*make_views(130, 131)),
        "rejected.json": jsonl(*make_views(999, -1)),
    }
    run_dwell_alerts(first_files, make_views(90, 100, 110))
    run_dwell_alerts({"b.json": jsonl(*make_views(100, True))}, make_views(0, 5000))
    alerts_df = ingest.read_dwell_alerts(store).drop(
        "session_id", "timestamp", "page_url"
    )
    assert_same_rows(alerts_df, [("a.json", 2, 131.0, 3.1), ("b.json", 2, 0.0, -10.0)])
