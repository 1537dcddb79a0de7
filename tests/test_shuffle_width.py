"""Tests that a high shuffle partition count does not make map tasks buffer their whole split."""

from unittest.mock import patch

import pytest

from footfall.operators import cleaning, copies
from footfall.queries import catalog
from footfall.sources.tables import event_log
from tests.builders import write_tables

QUERIES = (
    "dedup_events",
    "dwell_anomalies",
    "sink_metrics",
    "inactivity_sessions",
    "dwell_outliers_by_page_type",
    "frequent_page_sequences",
    "session_paths",
    "device_country",
)

SESSION_SHUFFLE_PARTITIONS = 600
ROWS_PER_TASK = 4
VIEW_COUNT = SESSION_SHUFFLE_PARTITIONS * ROWS_PER_TASK


def write_views(data_dir):
    view = {
        "event_type": "page_view",
        "user_id": "u",
        "timestamp": "2024-01-05",
        "page_url": "/",
    }
    return write_tables(
        data_dir, event_log=[view | {"session_id": f"s{n}"} for n in range(VIEW_COUNT)]
    )


def create_session_with_partitions(spark, num_partitions=SESSION_SHUFFLE_PARTITIONS):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session


def patch_small_task_limits():
    return patch.multiple(
        copies, TASK_FILE_BYTES=1, TASK_ROWS=ROWS_PER_TASK, SAMPLE_SHARE=1.0
    )


def assert_shuffles_events_unbuffered(query, spark, data_dir):
    """Run ``query`` up to its full-row event shuffle and assert that the write can bypass sorting."""
    partition_counts = []

    def record_partitions_and_stop(*args):
        shuffle_plan = copies.gather_copies(*args)._jdf.queryExecution().analyzed()
        partition_counts.append(shuffle_plan.numPartitions())
        raise InterruptedError

    stop_at_shuffle = patch.object(
        cleaning, "gather_copies", record_partitions_and_stop
    )
    with patch_small_task_limits(), stop_at_shuffle, pytest.raises(InterruptedError):
        query(create_session_with_partitions(spark), write_views(data_dir))
    assert partition_counts == [
        int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    ]


@pytest.mark.parametrize("name", QUERIES)
def test_query_shuffles_events_unbuffered_with_high_partition_count(
    spark, tmp_path, name
):
    assert_shuffles_events_unbuffered(catalog()[name], spark, tmp_path)


def test_uses_session_partition_count_when_tasks_would_be_too_large(spark, tmp_path):
    events_df = event_log(
        create_session_with_partitions(spark, 5), write_views(tmp_path)
    )
    with patch_small_task_limits(), patch.object(copies, "UNBUFFERED_PARTITIONS", 2):
        deduped_df = cleaning.dedup_events(events_df)
    assert deduped_df.rdd.getNumPartitions() == 5
    assert deduped_df.count() == VIEW_COUNT
