"""Round-trip tests for sources and sinks."""

import json
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from footfall import storage
from footfall.operators.cleaning import parse_timestamps
from footfall.session import get_shared_dir, stored_temporarily
from footfall.sinks.batches import BatchStore, KeyedTable
from footfall.sinks.files import unpack_files
from footfall.sinks.lake import sink_raw_lake
from footfall.sinks.metrics import sink_metrics, sink_metrics_keep_date
from footfall.sources.events import preview, read_json_documents, read_jsonl
from footfall.sources.json_documents import scan_json_documents
from footfall.sources.lake import read_raw_lake
from footfall.sources.landing import LandingArea
from footfall.sources.tables import event_log
from tests.builders import event, jsonl, landed_files, raw_events, write_files
from tests.comparison import assert_same_rows, to_tuples


def list_subdirectories(path):
    return sorted(child.name for child in Path(path).iterdir() if child.is_dir())


def test_read_jsonl_reads_all_lines_from_all_files(spark, tmp_path, capsys):
    lines = jsonl(*(event("click", session_id=i) for i in range(3)))
    path = write_files(
        tmp_path, {"year=2024/January/05/click/a.json": lines, "b.json": lines}
    )
    assert_same_rows(
        read_jsonl(spark, path).select("session_id"), [("0",), ("1",), ("2",)] * 2
    )

    preview(read_jsonl(spark, path, schema=None))
    assert "x_position: long" in capsys.readouterr().out


def test_reads_json_documents_from_directories_and_landed_files(spark, tmp_path):
    files = {
        "one.json": json.dumps(event("search", query="a"), indent=2).encode(),
        "two.json": b'[\n{"query": "b", "price": 1.50},\n{"query": "c"}\n]',
    }
    expected = [("a", None), ("b", "1.50"), ("c", None)]
    directory_df = read_json_documents(spark, write_files(tmp_path, files))
    assert_same_rows(directory_df.select("query", "price"), expected)
    landing_df = scan_json_documents(landed_files(spark, files))
    assert_same_rows(landing_df.select("query", "price"), expected)


def test_raw_lake_round_trips_appended_rows(spark, odd_dir, tmp_path):
    raw_df = event_log(spark, odd_dir)
    is_hot = F.col("session_id").eqNullSafe("hot")
    for batch_df in (raw_df.filter(is_hot), raw_df.filter(~is_hot)):
        sink_raw_lake(batch_df, str(tmp_path))
    assert_same_rows(read_jsonl(spark, str(tmp_path)), raw_df)


def test_raw_lake_partitions_by_local_event_date_and_reads_both_layouts(
    spark, tmp_path
):
    timestamps = [
        "2023-12-30T12:00:00",
        "2023-12-31T23:00:00-05:00",
        "2024-01-02T01:00:00+05:30",
    ]
    events = [
        event(event_type, timestamp=ts)
        for ts in timestamps
        for event_type in ("click", "search")
    ]
    sink_raw_lake(raw_events(spark, events), str(tmp_path))
    sender_content = jsonl(event("click", timestamp="from a sender"))
    root = write_files(
        tmp_path / "raw",
        {"year=2024/month=January/day=01/type=click/a": sender_content},
    )

    assert list_subdirectories(f"{root}/year=2023/December") == ["30", "31"]
    filtered_df = read_raw_lake(
        spark, root, date(2023, 12, 31), date(2024, 1, 1), ["click"]
    )
    assert_same_rows(
        filtered_df.select("timestamp"), [(timestamps[1],), ("from a sender",)]
    )
    assert read_raw_lake(spark, root, date(2020, 1, 1), date(2020, 1, 2)).isEmpty()


def test_unpack_files_preserves_content_and_skips_unsafe_keys(spark, tmp_path):
    files = {"raw/year=2024/a b+c 50%é.json": b"\xff\x00", "x.gz": b"plain"}
    unsafe_files = dict.fromkeys(
        ["../escape", f"{tmp_path}/absolute", "a/../../b", "a//b", ""], b"no"
    )
    root = tmp_path / "landing"
    counts = unpack_files(landed_files(spark, files | unsafe_files), str(root))

    assert counts == {"written": 2, "skipped": 5}
    assert list(tmp_path.iterdir()) == [root]
    actual_df = LandingArea(str(root)).read(spark).drop("arrived_at")
    assert_same_rows(
        actual_df, [(key, "landing", len(body), body) for key, body in files.items()]
    )


def test_sink_metrics_derives_event_date_and_keep_date_variant_preserves_it(
    spark, tmp_path
):
    df = parse_timestamps(raw_events(spark, [event("click")]))
    tables = {
        "undated": df,
        "dated": df.withColumn("event_date", F.lit(date(2020, 1, 1))),
    }
    sink_metrics_keep_date(tables, str(tmp_path))
    assert list_subdirectories(tmp_path / "undated") == ["event_date=2024-01-05"]
    assert list_subdirectories(tmp_path / "dated") == ["event_date=2020-01-01"]
    sink_metrics(tables, str(tmp_path))
    assert list_subdirectories(tmp_path / "dated") == ["event_date=2024-01-05"]


def test_aggregates_accumulate_by_run_date(spark, tmp_path):
    for day, row_count in ((1, 1), (2, 5), (2, 2)):
        result = sink_metrics(
            {"ids": spark.range(row_count)}, str(tmp_path), date(2024, 1, day)
        )["ids"]
        assert result.rows == row_count
    expected = [(0, date(2024, 1, 1)), (0, date(2024, 1, 2)), (1, date(2024, 1, 2))]
    assert_same_rows(result.read(spark), expected)


def test_keyed_table_keeps_latest_row_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        "letters", "key string, value bigint", ("key",), snapshot_interval=2
    )
    store = BatchStore(spark, str(tmp_path))
    expected = {}
    for batch_id, keys in enumerate([["a", None], ["b", "a"], [None], ["c"]]):
        updates = dict.fromkeys(keys, batch_id)
        updates_df = spark.createDataFrame(updates.items(), table.schema)
        table.upsert(store, batch_id, updates_df)
        expected |= updates
        assert dict(to_tuples(table.read(store))) == expected
    batches_read = {Path(file).parent.name for file in table.read(store).inputFiles()}
    assert batches_read == {"batch=2", "batch=3"}


def test_batch_commit_is_atomic(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    failing_df = spark.range(1).select(
        F.raise_error("lost executor").cast("long").alias("id")
    )
    with pytest.raises(Exception, match="lost executor"):
        store.commit(0, {"good": spark.range(5), "bad": failing_df})
    assert store.read("good", "id bigint").isEmpty()

    store.commit(store.next_batch(), {"good": spark.range(1)})
    assert to_tuples(store.read("good", "id bigint")) == [(0, 0)]
    with pytest.raises(ValueError, match="committed already"):
        store.commit(0, {"good": spark.range(9)})


def test_batch_ids_are_contiguous(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    for batch_id in range(20):
        assert store.next_batch() == batch_id
        store.commit(batch_id, {})
    with pytest.raises(ValueError, match="lacks the batches before 21"):
        store.commit(21, {})


def test_temporary_table_is_removed_on_failure(spark):
    with pytest.raises(ZeroDivisionError), stored_temporarily(
        spark.range(3)
    ) as temp_df:
        files = temp_df.inputFiles()
        assert temp_df.count() == 3
        raise ZeroDivisionError
    assert files and not any(storage.exists(spark, file) for file in files)
    assert storage.exists(spark, get_shared_dir(spark))


def test_get_shared_dir_requires_checkpoint_dir_on_cluster(monkeypatch):
    monkeypatch.setattr("footfall.storage.qualified", lambda spark, path: path)
    mock_spark = Mock(conf={})
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)

    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:/shared"
    get_shared_dir(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:/shared")
