"""Tests for the error bounds of approximate aggregations and for session-level sampling."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from footfall.analytics.estimates import QUANTILES, estimate_users, sample_sessions
from footfall.jobs.summaries import run_user_sketches
from footfall.queries import estimates
from footfall.queries.sql_parts import EVENTS, KNOWN_TYPES, normalize_text_sql
from footfall.sources.tables import event_log
from tests.builders import event, raw_events
from tests.comparison import to_tuples, run_sql


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_user_estimates_are_within_five_percent(spark, data_dir):
    periods = {
        "day": "timestamp",
        "week": "date_trunc('week', timestamp)",
        "all": "NULL",
    }
    sql = " UNION ALL ".join(
        f"""SELECT '{grain}', {start}::DATE, event_type, count(DISTINCT user_id) FROM {EVENTS}
        WHERE event_type IN {KNOWN_TYPES} AND user_id IS NOT NULL AND timestamp IS NOT NULL
        GROUP BY ALL"""
        for grain, start in periods.items()
    )
    exact = {row[:3]: row[3] for row in to_tuples(run_sql(sql, data_dir))}
    estimated = {
        row[:3]: row[3]
        for row in to_tuples(estimates.approx_funnel_users(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.05)


def test_appended_sketches_count_each_user_once(spark, tmp_path):
    for users in (["ada", ""], ["ada", "bo"]):
        raw_df = raw_events(spark, [event("click", user_id=user) for user in users])
        sketches = run_user_sketches(raw_df, str(tmp_path))
    assert to_tuples(estimate_users(sketches.read(spark)).select("users")) == [(3,)] * 3


def test_dwell_quantiles_are_within_rank_error(spark, data_dir):
    sql = f"""
        SELECT coalesce({normalize_text_sql("page_type")}, 'unknown'),
            coalesce({normalize_text_sql("device_type")}, 'unknown'),
            list_sort(list(time_on_page_seconds))
        FROM {EVENTS} WHERE event_type = 'page_view' AND time_on_page_seconds IS NOT NULL
        GROUP BY ALL"""
    groups = {row[:2]: row[2] for row in to_tuples(run_sql(sql, data_dir))}
    result = to_tuples(estimates.approx_dwell_quantiles(spark, data_dir))
    assert {row[:3] for row in result} == {
        (*key, len(values)) for key, values in groups.items()
    }
    for page_type, device, views, *quantiles in result:
        values = groups[page_type, device]
        for probability, estimate in zip(QUANTILES.values(), quantiles):
            assert bisect_left(values, estimate) <= (probability + 0.002) * views + 1
            assert bisect_right(values, estimate) >= (probability - 0.002) * views - 1


def test_frequent_searches_match_exact_counts(spark, data_dir):
    sql = f"""
        SELECT {normalize_text_sql("query")} AS term, count(*) FROM event_log
        WHERE event_type = 'search' AND query IS NOT NULL
        GROUP BY term QUALIFY count(*) * 500 >= sum(count(*)) OVER ()"""
    actual_df = estimates.approx_frequent_searches(spark, data_dir)
    assert dict(to_tuples(actual_df)) == dict(to_tuples(run_sql(sql, data_dir)))


def test_samples_ten_percent_of_sessions_with_all_events(spark, data_dir):
    sql = "SELECT session_id, count(*) FROM event_log WHERE session_id IS NOT NULL GROUP BY ALL"
    sessions = set(to_tuples(run_sql(sql, data_dir)))
    sample = set(to_tuples(estimates.sample_sessions(spark, data_dir)))
    assert sample <= sessions
    assert abs(len(sample) - len(sessions) / 10) <= 1.5 * math.sqrt(len(sessions)) + 1


def test_sessions_are_sampled_independently(spark, sample_dir):
    def get_sampled_ids(events_df):
        return {
            session_id
            for (session_id,) in to_tuples(
                sample_sessions(events_df).select("session_id")
            )
        }

    raw_df = event_log(spark, sample_dir)
    subset_df = raw_df.filter(F.col("session_id").endswith("1")).repartition(5)
    assert get_sampled_ids(subset_df) == {
        session_id for session_id in get_sampled_ids(raw_df) if session_id.endswith("1")
    }
