"""Tests for batch job outputs and idempotency."""

from collections import Counter
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from footfall.jobs import entity_model, incremental, ingest, metrics
from footfall.operators.validation import validate_files
from footfall.plans.scorecard import TYPED_LAYOUT, WIDE_LAYOUT, build_scorecard
from footfall.queries.publishing import WIDE_SCORECARD_SQL
from footfall.sinks.batches import BatchStore
from footfall.sinks.tables import read_written_tables
from footfall.sources.events import read_jsonl_permissive, drop_corrupt_lines
from footfall.sources.landing import LandingArea
from footfall.sources.tables import event_log, landing_area
from tests.builders import (
    time_at,
    event,
    jsonl,
    landed_files,
    notice,
    raw_events,
    record,
    table,
    session_page_views,
    write_files,
)
from tests.comparison import assert_matches_sql, assert_same_rows, to_tuples

DAY = 86400
FIFTH, SIXTH = date(2024, 1, 5), date(2024, 1, 6)

VALID_JSONL = jsonl(event("click"), event("search"))
# A synthetic file with one invalid line between two valid ones.
INVALID_JSONL = jsonl(
    event("click", 1), event("product_view", price=-1), event("click", 2)
)


def test_wide_metrics_overwrite_previous_run(spark, odd_dir, sample_dir, tmp_path):
    for name, data_dir in (("first", sample_dir), ("second", odd_dir)):
        event_log(spark, data_dir).repartition(3).write.json(f"{tmp_path}/{name}")
        written = metrics.run_wide_metrics(
            spark, f"{tmp_path}/{name}", f"{tmp_path}/out"
        )

    tables = read_written_tables(spark, written)
    assert_matches_sql(
        build_scorecard(tables, WIDE_LAYOUT), WIDE_SCORECARD_SQL, odd_dir
    )
    assert all(written[name].rows == df.count() > 0 for name, df in tables.items())
    assert all(
        "/anomalies/event_date=" in file for file in tables["anomalies"].inputFiles()
    )


def test_typed_metrics(spark, tmp_path):
    events = [
        *session_page_views("s1", ["home", "cart", "home"]),
        event("page_view", session_id="s2", page_url="home", time_on_page_seconds=40),
        event("page_view", user_id="incomplete", page_url=None),
        event("product_view", product_name="Tent"),
        event("cart_event", product_name="Tent", action="remove"),
        event("click"),
    ]
    input_path = write_files(
        tmp_path / "in", {"a.json": jsonl(*events), "b.json": jsonl(*events)}
    )
    written = metrics.run_typed_metrics(spark, input_path, f"{tmp_path}/out")

    assert_same_rows(
        build_scorecard(read_written_tables(spark, written), TYPED_LAYOUT),
        [
            ("top_pages", "home", None, 20.0),
            ("top_pages", "cart", None, 10.0),
            ("bounce_rate", "home", None, 0.5),
            ("bounce_rate", "cart", None, 1.0),
            ("funnel", "page_view", None, 1.0),
            ("funnel", "product_view", None, 1.0),
            ("funnel", "cart_event", None, 1.0),
            ("product_perf", "Tent", None, 1.0),
            ("top_paths", "home", None, 1.0),
            ("top_paths", "home > cart > home", None, 1.0),
            ("device_country", "mobile", "VELMARK", 17.5),
        ],
    )
    raw_counts = spark.read.parquet(f"{tmp_path}/out/events/event_type_counts")
    assert dict(to_tuples(raw_counts)) == Counter(
        row["event_type"] for row in events * 2
    )
    assert spark.read.parquet(f"{tmp_path}/out/events/click").count() == 1


def test_daily_metrics_overwrite_only_requested_date_partitions(spark, tmp_path):
    def publish(name, events, dates=None):
        input_path = write_files(tmp_path / name, {"events.json": jsonl(*events)})
        written = metrics.run_daily_metrics(spark, input_path, f"{tmp_path}/out", dates)
        return read_written_tables(spark, written)

    overnight_views = session_page_views("owl", ["home", "cart"], start=DAY - 1)
    tables = publish("first", [*overnight_views, event("product_view", DAY)])
    assert to_tuples(tables["top_paths"]) == [(FIFTH, 1, ("home", "cart"), 1)]
    assert to_tuples(tables["bounce_rate"]) == [(FIFTH, "home", 0.0)]
    assert_same_rows(
        tables["top_pages"], [(FIFTH, "home", 10.0), (SIXTH, "cart", 10.0)]
    )
    assert to_tuples(tables["product_perf"]) == [(SIXTH, "p1", 1, 0, 1)]

    tables = publish(
        "second", session_page_views("lark", ["ignored", "checkout"], step=DAY), [SIXTH]
    )
    assert_same_rows(
        tables["top_pages"], [(FIFTH, "home", 10.0), (SIXTH, "checkout", 10.0)]
    )
    assert tables["product_perf"].isEmpty()


def test_arrival_validation_routes_files_and_reports_counts_and_failures(
    spark, tmp_path
):
    files = {
        "a b.json": VALID_JSONL,
        "bad.json": INVALID_JSONL,
        "unannounced.json": VALID_JSONL,
    }
    landing = LandingArea(write_files(tmp_path / "landing", files))
    notices = [
        notice(1, record("a+b.json", 100), None, record("bad.json"), seconds=5),
        notice(2, record("bad.json"), record("a%20b.json"), record("gone.json")),
        notice(3, record("quarantine%2Fbad.json")),
    ]
    notices_df = spark.createDataFrame(table("arrival_notices", notices))
    tables = read_written_tables(
        spark, ingest.run_arrival_validation(notices_df, landing, f"{tmp_path}/out")
    )

    assert_same_rows(
        tables["manifest"],
        [(1, 1, "a b.json", True), (2, 1, "bad.json", False), (2, 2, "a b.json", True)],
    )
    assert_same_rows(
        tables["counters"].drop("unit"),
        [("InvalidFiles", 1), ("FilesProcessed", 2), ("BytesProcessed", 100)],
    )
    reason = "Line 2: Validation error - Negative price"
    assert to_tuples(tables["quarantine"]) == [
        ("quarantine/bad.json", "bad.json", reason, INVALID_JSONL)
    ]
    assert_same_rows(tables["events"].select("event_type"), [("click",), ("search",)])
    failed_df = tables["failed_records"].select("delivery_id", "record_no", "reason")
    assert_same_rows(failed_df, [(1, 2, "malformed"), (2, 3, "missing_file")])
    assert {
        file.name: file.read_bytes() for file in Path(landing.path).iterdir()
    } == files


def test_quarantine_sweep_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        written = ingest.run_quarantine_sweep(
            spark, landing_area(odd_dir), str(tmp_path)
        )
    tables = read_written_tables(spark, written)
    stored_df = tables["accepted"].select("object_key", "content")
    stored_df = stored_df.union(tables["quarantine"].select("original_key", "content"))
    landing_df = (
        landing_area(odd_dir).read(spark).filter("object_key NOT LIKE 'quarantine/%'")
    )
    assert_same_rows(stored_df, landing_df.select("object_key", "content"))


def test_compaction_writes_one_file_per_small_partition(spark, tmp_path):
    landing = LandingArea(
        write_files(tmp_path / "in", {f"{n}.json": VALID_JSONL for n in range(20)})
    )
    for _ in range(2):
        compacted_df = ingest.run_compaction(spark, landing, f"{tmp_path}/out").read(
            spark
        )
    assert compacted_df.count() == 40
    assert sorted(Path(file).parts[-3:-1] for file in compacted_df.inputFiles()) == [
        ("event_date=2024-01-05", "event_type=click"),
        ("event_date=2024-01-05", "event_type=search"),
    ]


def test_recovered_files_pass_validation(spark, tmp_path):
    files = {
        "good.json": VALID_JSONL,
        "bad.json": INVALID_JSONL,
        "quarantine/old.json": INVALID_JSONL,
    }
    landing = LandingArea(write_files(tmp_path / "in", files))
    written = ingest.run_quarantine_recovery(spark, landing, f"{tmp_path}/out")

    assert {name: output.rows for name, output in written.items()} == {
        "recovered": 4,
        "provenance": 4,
        "bad_lines": 2,
    }
    recovered_df = validate_files(LandingArea(written["recovered"].path).read(spark))
    assert set(to_tuples(recovered_df.select("valid"))) == {(True,)}
    assert set(to_tuples(written["bad_lines"].read(spark).select("error"))) == {
        ("Negative price",)
    }


def test_user_upsert_is_atomic_and_idempotent(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    initial_users = {"ada": "Velmark", "bo": "Drossia"}
    incremental.seed_users(
        store, spark.createDataFrame(initial_users.items(), ["user_id", "country"])
    )
    updates = {"ada": "Ostrenia", "bo": None, "cy": None}
    raw_df = raw_events(
        spark, [event("page_view", user_id=u, country=c) for u, c in updates.items()]
    )

    with patch("footfall.storage.touch", side_effect=OSError), pytest.raises(OSError):
        incremental.upsert_users(store, raw_df)
    assert dict(to_tuples(incremental.USERS.read(store))) == initial_users

    assert [incremental.upsert_users(store, raw_df) for _ in range(2)] == [2, 0]
    assert dict(to_tuples(incremental.USERS.read(store))) == updates | {"bo": "Drossia"}


def test_session_merge_does_not_double_count(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    early = jsonl(
        event("page_view", 60, session_id=7),
        event("click", session_id=7, timestamp="?"),
    )
    first_batch = {
        "early.json": early,
        "other.json": jsonl(event("search", session_id="other")),
    }
    late = jsonl(
        event("page_view", 0, session_id="7"), event("click", DAY, session_id="7")
    )
    second_batch = landed_files(
        spark,
        first_batch
        | {"resent.json": early, "late.json": late, "bad.json": INVALID_JSONL},
    )

    assert incremental.merge_sessions(store, landed_files(spark, first_batch)) == 2
    with patch("footfall.storage.touch", side_effect=OSError), pytest.raises(OSError):
        incremental.merge_sessions(store, second_batch)
    assert [incremental.merge_sessions(store, second_batch) for _ in range(2)] == [3, 0]
    expected = [
        ("7", time_at(0), time_at(DAY), 4, 2),
        ("other", time_at(0), time_at(0), 1, 0),
    ]
    assert_same_rows(incremental.SESSIONS.read(store), expected)


def test_traffic_refresh_rewrites_only_affected_partitions(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    first_batch = [
        event("click"),
        event("click", DAY),
        event("click", DAY, event_type=None),
    ]
    late_batch = [
        first_batch[1],
        first_batch[2],
        event("click", DAY, user_id="bo"),
        event("click", timestamp="n/a"),
    ]
    incremental.refresh_daily_traffic(store, raw_events(spark, first_batch))
    unaffected_files = set(tmp_path.glob("traffic/event_date=2024-01-05/*.parquet"))

    injected_failure = patch(
        "footfall.jobs.incremental.daily_traffic", side_effect=OSError
    )
    with injected_failure, pytest.raises(OSError):
        incremental.refresh_daily_traffic(store, raw_events(spark, late_batch))
    traffic = incremental.refresh_daily_traffic(
        store, raw_events(spark, late_batch)
    ).read(spark)

    expected = [
        (FIFTH, "click", 1, 1, 1),
        (SIXTH, "click", 2, 2, 1),
        (SIXTH, None, 1, 1, 1),
    ]
    assert_same_rows(traffic, expected)
    assert unaffected_files and all(file.exists() for file in unaffected_files)


def test_traffic_refresh_handles_extreme_dates(spark, tmp_path):
    dates = [date.min, date(1582, 10, 10), date.max]
    raw_df = raw_events(
        spark, [event("click", timestamp=day.isoformat()) for day in dates]
    )
    traffic = incremental.refresh_daily_traffic(
        BatchStore(spark, str(tmp_path)), raw_df
    )
    assert_same_rows(traffic.read(spark), [(day, "click", 1, 1, 1) for day in dates])


def test_date_filter_keeps_matching_rows_and_related_session_page_views(
    spark, tmp_path
):
    included = [
        *session_page_views("owl", ["home", "cart"], start=DAY - 1),
        event("click", DAY, session_id="x"),
    ]
    excluded = [
        *session_page_views("lark", ["home"]),
        event("click", session_id="owl"),
        *session_page_views("x", ["home"]),
    ]
    parsed_df = read_jsonl_permissive(
        spark, write_files(tmp_path, {"a.json": jsonl(*included, *excluded)})
    )
    filtered_df = drop_corrupt_lines(metrics.filter_rows_for_dates(parsed_df, [SIXTH]))
    assert_same_rows(filtered_df, raw_events(spark, included))


def test_read_dates_prunes_partitions_and_ignores_failed_commits(spark, tmp_path):
    def build_batch(*dates):
        return {
            "rows": spark.createDataFrame(
                list(enumerate(dates)), "n int, event_date date"
            )
        }

    store = BatchStore(spark, str(tmp_path))
    store.commit(0, build_batch(FIFTH, SIXTH, None))
    with patch("footfall.storage.touch", side_effect=OSError), pytest.raises(OSError):
        store.commit(1, build_batch(SIXTH))
    for is_overwritten in (False, True):
        if is_overwritten:
            store.commit(1, build_batch(FIFTH))
        result_df = store.read_dates("rows", "n int, event_date date", [SIXTH, None])
        assert_same_rows(result_df.drop("batch"), [(1, SIXTH), (2, None)])
        assert len(result_df.inputFiles()) == 2


def test_entity_model_rejects_duplicate_keys(spark, tmp_path):
    def create_table_df(name, *rows):
        return spark.createDataFrame(table(name, rows))

    duplicate_purchases = create_table_df("purchases", *[{"transaction_id": "t1"}] * 2)
    master_tables = (
        create_table_df("shoppers"),
        create_table_df("product_catalog"),
        duplicate_purchases,
    )
    raw_df = raw_events(spark, [event("click"), event("click", event_type="x" * 999)])
    with pytest.raises(ValueError, match="t1"):
        entity_model.run_entity_model(raw_df, *master_tables, str(tmp_path))
    assert (tmp_path / "events/year=2024/month=1/day=5/type=click").is_dir()
