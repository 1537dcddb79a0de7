"""Tests for physical plan properties that affect query scalability."""

import re

import pytest
from pyspark.sql import functions as F

from footfall.operators.cleaners import clean_events
from footfall.operators.joins import lookup_join
from footfall.operators.validation import validate_files
from footfall.queries import catalog
from footfall.sources.landing import LARGE_FILE_BYTES, prune_by_arrival_time
from footfall.sources.tables import read_table

LAZY_QUERIES = (
    "clean_events",
    "clean_page_views",
    "top_paths",
    "page_sequence",
    "page_transitions",
    "ordered_funnel",
    "burst_users",
    "active_users_rolling",
    "enrich_events",
    "category_revenue",
    "cart_abandonment",
    "search_term_report",
    "ingest_metrics",
    "failed_search_corrections",
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_workers_and_no_cross_joins(spark, sample_dir, name):
    plan = get_executed_plan(catalog()[name](spark, sample_dir))
    assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plan)


def test_event_type_filter_is_pushed_down_through_deduplication(spark, sample_dir):
    plan = get_executed_plan(catalog()["product_gap_by_id"](spark, sample_dir))
    assert "PushedFilters: [In(event_type, [cart_event,product_view])]" in plan


def test_duplicate_insensitive_queries_prune_columns(spark, sample_dir):
    plan = get_executed_plan(catalog()["weekly_retention"](spark, sample_dir))
    assert "ReadSchema: struct<user_id:string,timestamp:string>" in plan


def test_small_file_validation_parses_once_without_shuffle(spark, sample_dir):
    validated_df = validate_files(read_table(spark, sample_dir, "landing_files"))
    plan = get_executed_plan(validated_df.where("NOT valid AND error LIKE 'Line%'"))
    small_file_plan = plan.partition("FileScan")[0]
    assert f"<= {LARGE_FILE_BYTES}" in small_file_plan
    assert "Exchange" not in small_file_plan
    assert small_file_plan.count("parseJson") == 1


def test_file_selection_by_key_or_prefix_pushes_down_filters(spark, sample_dir):
    files_df = read_table(spark, sample_dir, "landing_files")
    selected_df = files_df.join(
        files_df.where("size < 1000"), "object_key", "left_semi"
    )
    pruned_df = prune_by_arrival_time(selected_df)
    assert pruned_df.count() == selected_df.count() > 0
    assert "GreaterThanOrEqual(arrived_at," in get_executed_plan(pruned_df)
    lake_plan = get_executed_plan(catalog()["scan_raw_lake"](spark, sample_dir))
    assert "StringStartsWith(object_key,raw/year=2023/December/)" in lake_plan


def test_lookup_join_splits_skewed_partitions_between_aggregations_on_join_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    df = session.range(0, 100_000, numPartitions=8).withColumn("key", skewed_key)

    joined_df = lookup_join(
        df, df.groupBy("key").agg(F.min("id").alias("first")), ["key"]
    )
    spans_df = joined_df.groupBy("key").agg(F.max(F.col("id") - F.col("first")))
    assert max(span for _, span in spans_df.collect()) == 99_999
    assert "skew=true" in get_executed_plan(spans_df)


def test_only_large_json_documents_use_python_workers(spark, sample_dir):
    plan = get_executed_plan(catalog()["scan_json_documents"](spark, sample_dir))
    small_file_plan = plan.partition("FileScan")[0]
    assert f"<= {LARGE_FILE_BYTES}" in small_file_plan and not re.search(
        "Arrow|Exchange", small_file_plan
    )
    assert not re.search("Cartesian|NestedLoop", plan)


def test_wide_profile_scans_input_at_most_twice(spark, sample_dir):
    raw_df = read_table(spark, sample_dir, "event_log")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    clean_events(raw_df.mapInArrow(count_rows, raw_df.schema)).toArrow()
    assert 0 < rows_read.value <= 2 * raw_df.count()
