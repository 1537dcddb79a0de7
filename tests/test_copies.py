"""Tests for deduplicating tables that are too large for a plain ``distinct``."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from footfall import storage
from footfall.operators import cleaning, copies
from footfall.queries import catalog, get_reference_sql
from tests.comparison import assert_matches_sql, assert_same_rows

QUERIES = (
    "clean_page_views",
    "clean_events",
    "dedup_events",
    "dwell_anomalies",
    "sink_metrics",
    "inactivity_sessions",
    "dwell_outliers_by_page_type",
    "frequent_page_sequences",
    "session_paths",
    "device_country",
)


@contextmanager
def as_large_table():
    """Force the large-table code path, including skew handling, and assert that it is used."""
    with (
        patch.multiple(copies, TASK_FILE_BYTES=1, TASK_ROWS=4, SAMPLE_SHARE=0.9),
        patch.object(copies, "UNBUFFERED_PARTITIONS", 1),
        patch.object(
            cleaning, "gather_copies", wraps=copies.gather_copies
        ) as gather_spy,
    ):
        yield
    assert gather_spy.called


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_partition_size_is_bounded_with_low_shuffle_partitions(spark, tmp_path):
    session = spark.newSession()
    distinct_count = 3 * copies.TASK_ROWS
    session.conf.set("spark.sql.shuffle.partitions", 1)
    skewed_key = F.least(F.col("id"), F.lit(distinct_count - 1)).cast("string")
    source_df = session.range(distinct_count * 3 // 2).select(
        F.md5(skewed_key).alias("session_id")
    )
    source_df.write.parquet(str(tmp_path / "events"))
    events_df = session.read.parquet(str(tmp_path / "events"))

    deduplicated_df = cleaning.dedup_events(events_df)
    assert deduplicated_df.count() == distinct_count
    assert max_partition_rows(deduplicated_df) < 1.25 * copies.TASK_ROWS
    assert max_partition_rows(copies.gather_copies(events_df)) < 1.25 * copies.TASK_ROWS
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Aggregate" not in plan.partition("Exchange hashpartitioning")[2]


def test_estimate_size_handles_special_characters_in_paths(spark, tmp_path):
    table_dir = tmp_path / "a b%41+c"
    spark.range(3).withColumn("at", F.lit("12:30")).write.parquet(
        str(table_dir), partitionBy="at"
    )
    files = spark.read.parquet(str(table_dir)).inputFiles()
    expected = sum(file.stat().st_size for file in table_dir.rglob("*.parquet"))
    assert storage.estimate_size(spark, files) == expected
    assert storage.estimate_size(spark, []) == 0


@pytest.mark.parametrize("name", QUERIES)
def test_large_table_deduplication_preserves_query_results(spark, odd_dir, name):
    query = catalog()[name]
    with as_large_table():
        actual_df = query(spark, odd_dir)
    if sql := get_reference_sql(query):
        assert_matches_sql(actual_df, sql, odd_dir)
    else:
        # Segments are numbered arbitrarily.
        assert_same_rows(
            actual_df.drop("segment"), query(spark, odd_dir).drop("segment"), 1e-6
        )
