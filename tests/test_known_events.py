"""Tests for deduplicating a batch against stored events without fully shuffling either table."""

from unittest.mock import patch

import pytest

from footfall.jobs import incremental
from footfall.operators import copies
from footfall.sinks import batches
from tests.builders import event, raw_events
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("most_hashes", [0, 100])
def test_drop_existing_rows_handles_hash_collisions(spark, most_hashes):
    # Hashing skips nulls, so ("x", None) and (None, "x") have the same hash.
    old_rows = [("x", None), (None, None)]
    new_rows = [(None, "x"), ("x", ""), ("y", "z"), ("y", "z")]
    existing_df, incoming_df = (
        spark.createDataFrame(rows, "a string, b string")
        for rows in (old_rows, old_rows + new_rows)
    )
    with patch.object(copies, "MAX_BROADCAST_HASHES", most_hashes):
        assert_same_rows(copies.drop_existing_rows(incoming_df, existing_df), new_rows)


def test_traffic_batch_write_uses_single_shuffle(spark, tmp_path):
    store = batches.BatchStore(spark, str(tmp_path))
    incremental.refresh_daily_traffic(store, raw_events(spark, [event("click")]))
    batch_df = raw_events(spark, [event("click"), event("click", 1), event("click", 1)])
    with (
        patch.multiple(copies, TASK_ROWS=4, SAMPLE_SHARE=1.0),
        patch.object(batches, "write_table", wraps=batches.write_table) as write_spy,
    ):
        extra_df = raw_events(
            spark, [event("click", second) for second in range(2, 10)]
        )
        traffic = incremental.refresh_daily_traffic(store, batch_df.union(extra_df))

    assert traffic.read(spark).first().events == 10
    plan = write_spy.call_args.args[0]._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("- Exchange ")
        == plan.count("Exchange rangepartitioning(event_date")
        == 1
    )
    assert write_spy.call_args.kwargs == {"rebalance": False}
