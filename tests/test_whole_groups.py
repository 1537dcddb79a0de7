"""Tests that deduplication colocates a user's or session's events for downstream operations."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from footfall.operators import cleaning, copies
from footfall.queries import catalog
from footfall.sources.tables import event_log
from tests.builders import write_tables
from tests.comparison import assert_matches_sql

ROWS_PER_TASK = 100


def make_page_views(user_id, count):
    view = {"event_type": "page_view", "user_id": user_id, "session_id": user_id}
    return [
        view | {"timestamp": "2024-01-05", "page_url": f"/{n}"} for n in range(count)
    ]


UNSKEWED_VIEWS = [
    view
    for n in range(60)
    for view in make_page_views(f"v{n}", 6) + make_page_views(f"v{n}", 1)
]


@contextmanager
def shuffles_of_events():
    """Force the large-table code path and yield a list that captures each shuffled DataFrame."""
    shuffled_dfs = []

    def capture_shuffle(*args):
        shuffled_dfs.append(copies.gather_copies(*args))
        return shuffled_dfs[-1]

    with (
        patch.multiple(
            copies, TASK_FILE_BYTES=1, TASK_ROWS=ROWS_PER_TASK, SAMPLE_SHARE=1.0
        ),
        patch.object(cleaning, "gather_copies", capture_shuffle),
    ):
        yield shuffled_dfs


def assert_groups_colocated(df, group_col):
    assignments = df.select(group_col, F.spark_partition_id().alias("task")).collect()
    assert len({row.task for row in assignments}) > 1
    assert len(set(assignments)) == len({row[group_col] for row in assignments})


def test_dedup_spreads_skewed_keys_and_keeps_each_distinct_event_once(spark, tmp_path):
    skewed_views = (
        make_page_views("crawler", 500)
        + make_page_views(None, 500)
        + make_page_views("stuck", 1) * 300
    )
    duplicates = make_page_views("crawler", 20) + make_page_views(None, 20)
    data_dir = write_tables(
        tmp_path, event_log=UNSKEWED_VIEWS + skewed_views + duplicates + [{}, {}]
    )
    with shuffles_of_events() as shuffled_dfs:
        deduped_df = cleaning.dedup_events(
            event_log(spark, data_dir), together="user_id"
        )

    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.partition("Exchange hashpartitioning(user_id")[0]
    assert_matches_sql(deduped_df, "SELECT DISTINCT * FROM event_log", data_dir)
    partition_sizes = shuffled_dfs[0].groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 1.5 * ROWS_PER_TASK


@pytest.mark.parametrize("name", ["inactivity_sessions"])
def test_query_colocates_events_by_user(spark, tmp_path, name):
    with shuffles_of_events() as shuffled_dfs:
        catalog()[name](spark, write_tables(tmp_path, event_log=UNSKEWED_VIEWS))
    assert_groups_colocated(shuffled_dfs[0], "user_id")
