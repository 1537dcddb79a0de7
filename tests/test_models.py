"""Tests for model performance on held-out data, data leakage and edge-case input."""

import math
from collections import Counter
from datetime import UTC
from heapq import nlargest

import numpy as np
import pytest

from footfall.models import cart_propensity, recommendations
from footfall.models.dwell_imputation import run_dwell_imputation
from footfall.models.forecast import run_traffic_forecast
from footfall.models.segments import run_user_segments
from footfall.queries.sql_parts import EVENTS
from tests.builders import time_at, event, raw_events
from tests.comparison import assert_same_rows, to_tuples, run_sql

HOUR, DAY = 3600, 86400
CUTOFF = time_at(0).replace(tzinfo=UTC)


def test_cart_scores_ignore_held_out_labels_and_match_saved_model(spark, tmp_path):
    history = [
        event("page_view", -DAY, session_id=n, referrer="ab"[n % 2]) for n in range(40)
    ]
    history += [event("cart_event", session_id=n) for n in range(0, 30, 2)]
    history += [
        event("page_view", session_id=r, referrer=r) for r in ("a", "b", "unseen")
    ]
    raw_df = raw_events(spark, history)
    relabelled_df = raw_events(spark, [*history, event("cart_event", session_id="b")])

    scored_df = cart_propensity.run_cart_propensity(raw_df, CUTOFF, str(tmp_path))
    scores = dict(to_tuples(scored_df.drop("added")))
    assert scores["a"] > scores["unseen"] > scores["b"]
    rescored_df = cart_propensity.run_cart_propensity(
        relabelled_df, CUTOFF, str(tmp_path)
    )
    assert_same_rows(
        rescored_df, [(key, key == "b", score) for key, score in scores.items()], 1e-6
    )

    entries_df = cart_propensity.session_entries(raw_df).filter("session_id = 'a'")
    saved_model_scores = cart_propensity.score(
        cart_propensity.load_model(str(tmp_path)), entries_df
    )
    assert saved_model_scores.first().score == pytest.approx(scores["a"])


def test_dwell_imputation_ignores_held_out_dwell_times(spark):
    typical_dwell = {"home": 10, "checkout": 100}
    events = [
        event(
            "page_view",
            second,
            page_url=page,
            page_type=page,
            time_on_page_seconds=dwell,
        )
        for page in typical_dwell
        for second, dwell in (
            (-2, typical_dwell[page]),
            (-1, typical_dwell[page]),
            (0, 9999),
        )
    ]
    predictions_df = run_dwell_imputation(raw_events(spark, events), CUTOFF)
    predicted_dwell = dict(to_tuples(predictions_df.select("page_url", "predicted")))
    assert predicted_dwell == pytest.approx(typical_dwell, rel=0.01)


def test_forecast_follows_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    def build_views(day, count):
        return [
            event("page_view", day * DAY + 9 * HOUR + second) for second in range(count)
        ]

    events = [view for day in range(-21, 0) for view in build_views(day, 1 + day % 7)]
    raw_df = raw_events(spark, [*events, *build_views(-3, 200), *build_views(0, 50)])
    expected = [
        (
            time_at(hour * HOUR),
            50 if hour == 9 else 0,
            1.0 + hour // 24 if hour % 24 == 9 else 0.0,
        )
        for hour in range(168)
    ]
    assert_same_rows(run_traffic_forecast(raw_df, CUTOFF), expected)


def get_viewed_products(data_dir, comparison_op):
    sql = f"""
        SELECT user_id, list(DISTINCT product_id) FROM {EVENTS}
        WHERE event_type = 'product_view' AND user_id IS NOT NULL AND product_id IS NOT NULL
            AND timestamp {comparison_op} '2024-01-22'
        GROUP BY ALL"""
    return {user: set(products) for user, products in to_tuples(run_sql(sql, data_dir))}


def test_recommendations_match_brute_force_scoring(spark):
    rng = np.random.default_rng(4)
    history = {f"u{n}": set(rng.zipf(1.3, 1 + n) % 30) for n in range(25)}
    history["has seen nearly all"] = set().union(*history.values()) - {1}
    events = [
        event(
            "product_view", -1, user_id=user, product_id=product, category=product % 4
        )
        for user, products in history.items()
        for product in products
    ]
    product_counts = Counter(
        product for products in history.values() for product in products
    )
    category_counts = Counter(product % 4 for product in product_counts.elements())

    def score(viewed, product):
        affinity = (
            sum(other % 4 == product % 4 for other in viewed)
            / category_counts[product % 4]
        )
        return float(
            product_counts[product]
            * (affinity + recommendations.POPULARITY_WEIGHT / product_counts.total())
        )

    expected = [
        (user, rank, top_score)
        for user, viewed in history.items()
        for rank, top_score in enumerate(
            nlargest(3, (score(viewed, p) for p in set(product_counts) - viewed)), 1
        )
    ]
    recommendations_df = recommendations.run_recommendations(
        raw_events(spark, events), CUTOFF, k=3
    )
    assert_same_rows(recommendations_df.drop("product_id"), expected)


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_assigns_one_segment_per_distinct_user_profile(spark, kinds):
    events = [
        event("click", n, user_id=user)
        for user in range(20)
        for n in range(1 + user % kinds)
    ]
    segments_df = run_user_segments(raw_events(spark, events)).select(
        "click_count", "segment"
    )
    assert sorted(segment for _, segment in set(to_tuples(segments_df))) == list(
        range(kinds)
    )


def test_frequent_value_predictions_are_accurate_with_high_cardinality_features(
    spark, tmp_path
):
    typical_dwell = {"long": 300, "short": 3}
    samples = [*typical_dwell.items()] * 5000 + [(f"rare {n}", 30) for n in range(5000)]
    events = [
        event(
            "page_view",
            -DAY,
            session_id=n,
            referrer=referrer,
            time_on_page_seconds=dwell,
        )
        for n, (referrer, dwell) in enumerate(samples)
    ]
    events += [event("cart_event", session_id=n) for n in range(0, 9000, 2)]
    events += [
        event("page_view", session_id=referrer, referrer=referrer)
        for referrer in typical_dwell
    ]
    raw_df = raw_events(spark, events)
    predictions_df = run_dwell_imputation(raw_df, CUTOFF).select(
        "session_id", "predicted"
    )
    assert dict(to_tuples(predictions_df)) == pytest.approx(typical_dwell, rel=0.03)
    scored_df = cart_propensity.run_cart_propensity(raw_df, CUTOFF, str(tmp_path)).drop(
        "added"
    )
    assert dict(to_tuples(scored_df)) == pytest.approx(
        {"long": 0.9, "short": 0}, abs=0.06
    )
