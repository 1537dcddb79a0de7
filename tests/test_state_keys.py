"""Tests for the state store keys used by streaming deduplication."""

from pyspark.sql import functions as F

from footfall.sources.events import stream_events
from footfall.streaming.live_tables import start_dedup
from footfall.streaming.runner import ROCKSDB_STATE_CONF, StreamTarget
from tests.builders import event, jsonl, raw_events, write_files
from tests.comparison import assert_same_rows


def test_state_keys_are_compact_and_unique_per_distinct_event(spark, tmp_path):
    # Synthetic field pairs that would collide under naive concatenation, plus two long ones.
    field_pairs = [
        ("a,", "b"),
        ("a", ",b"),
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
    ]
    field_pairs += [("x" * 5000, "a"), ("x" * 5000, "A")]
    events = [
        event("search", query=query, category=category)
        for query, category in field_pairs
    ]
    events += [event("search", timestamp=ts) for ts in (None, "", "n/a")]
    input_dir = write_files(
        tmp_path / "inbox", {"1.json": jsonl(*events), "2.json": jsonl(*events)}
    )
    target = StreamTarget(str(tmp_path / "output"), str(tmp_path / "progress"))
    start_dedup(
        stream_events(spark, input_dir, files_per_batch=1), target
    ).awaitTermination()
    assert_same_rows(spark.read.parquet(target.output_path), raw_events(spark, events))

    state_session = spark.newSession()
    for conf_key, value in ROCKSDB_STATE_CONF.items():
        state_session.conf.set(conf_key, value)
    keys_df = (
        state_session.read.format("statestore")
        .load(target.progress_path)
        .select("key.*")
    )
    key_sizes = keys_df.select(
        sum(F.zeroifnull(F.octet_length(c)) for c in keys_df.columns)
    ).collect()
    assert len(key_sizes) == len(events)
    assert max(size for (size,) in key_sizes) <= 48
