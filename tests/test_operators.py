"""Tests comparing skew-aware operators with their naive reference implementations."""

import random
import statistics
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from footfall.analytics.paths import session_paths, top_paths
from footfall.operators import ordered
from footfall.operators.baskets import find_cooccurring_pairs
from footfall.operators.cleaning import cast_events
from footfall.operators.joins import as_of_join, flag_followed_within
from footfall.operators.medians import exact_medians
from footfall.operators.ordered import (
    time_slice,
    top_k_per_group,
    with_next,
    with_previous,
    with_running_aggregate,
)
from footfall.operators.sequences import prune_sequence, frequent_sequences
from tests.builders import time_at, raw_events, session_page_views
from tests.comparison import assert_same_rows, to_tuples


def create_timestamped_df(spark, rows, key_col="key", value_col="value"):
    keys, timestamps, values = zip(*rows)
    timestamps = pa.array(timestamps, pa.timestamp("us", "UTC"))
    return spark.createDataFrame(
        pa.table({key_col: keys, "timestamp": timestamps, value_col: values})
    )


def generate_rows(seed, count, with_nulls=False):
    """Generate random rows on a 100-second grid to cover timestamp ties and slice boundaries."""
    rng = random.Random(seed)
    timestamps = [time_at(100 * step) for step in range(-40, 40)] + [None] * (
        5 if with_nulls else 0
    )
    keys = ["hot"] * 4 + ["a", "b", "c", "", None]
    return [
        (rng.choice(keys), rng.choice(timestamps), rng.randrange(3))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("operator", "neighbour"), [(with_previous, F.lag), (with_next, F.lead)]
)
def test_previous_and_next_match_window_lag_and_lead(spark, operator, neighbour):
    df = create_timestamped_df(spark, generate_rows(1, 300))
    window = Window.partitionBy("key").orderBy("timestamp", "value")
    expected = df.withColumn("other", neighbour("value").over(window))
    assert_same_rows(operator(df, "other", "value", ["key"], ties=["value"]), expected)


def test_running_total_matches_window_sum(spark):
    df = create_timestamped_df(spark, generate_rows(2, 300, with_nulls=True))
    order_cols = ["timestamp", "value"]
    window = (
        Window.partitionBy("key")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    slices = [time_slice("timestamp")]
    result_df = with_running_aggregate(
        df,
        "total",
        F.sum,
        F.col("value"),
        keys=["key"],
        slices=slices,
        order=order_cols,
    )
    assert_same_rows(result_df, df.withColumn("total", F.sum("value").over(window)))


def test_burst_is_split_into_bounded_slices_preserving_order(spark, monkeypatch):
    monkeypatch.setattr(ordered, "BURST_ROWS", 20)
    burst_rows = [
        (key, time_at(595 + n // 2 / 10), n % 3)
        for n in range(400)
        for key in ("hot", None)
    ]
    df = create_timestamped_df(
        spark, [*burst_rows, ("hot", time_at(-5000), 1), ("a", time_at(600), 2)]
    )
    slice_sizes = (
        ordered.with_slice(df, "slice", ["key"]).groupBy("key", "slice").count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] <= 20

    window = Window.partitionBy("key").orderBy("timestamp", "value")
    expected = df.withColumn("other", F.lag("value").over(window))
    assert_same_rows(
        with_previous(df, "other", "value", ["key"], ties=["value"]), expected
    )


def filter_matching_key(row, candidates):
    return [
        other
        for other in candidates
        if None not in (*row, *other) and other[0] == row[0]
    ]


def test_as_of_join_matches_latest_record(spark):
    rows = generate_rows(3, 200, with_nulls=True)
    history = list(
        {row[:2]: row for row in generate_rows(4, 40, with_nulls=True)}.values()
    )
    joined_df = as_of_join(
        create_timestamped_df(spark, rows),
        create_timestamped_df(spark, history),
        ["key"],
        "match",
    )

    def get_latest_match(row):
        return max(
            (e[1:] for e in filter_matching_key(row, history) if e[1] <= row[1]),
            default=(None, None),
        )

    result_df = joined_df.select("key", "timestamp", "value", "match.*")
    assert_same_rows(result_df, [(*row, *get_latest_match(row)) for row in rows])


def test_followed_within_bounds_are_inclusive(spark):
    left_rows = generate_rows(5, 200, with_nulls=True)
    right_rows = generate_rows(6, 60, with_nulls=True)
    max_gap = timedelta(seconds=300)
    dfs = create_timestamped_df(spark, left_rows), create_timestamped_df(
        spark, right_rows
    )
    flagged_df = flag_followed_within(*dfs, ["key"], max_gap, "followed")

    def is_followed(row):
        return any(
            row[1] <= time <= row[1] + max_gap
            for _, time, _ in filter_matching_key(row, right_rows)
        )

    assert_same_rows(flagged_df, [(*row, is_followed(row)) for row in left_rows])


def test_medians_are_exact(spark):
    rng = random.Random(7)
    values = [0.0, -1e-9, 1e-9, 30.0, 30.00001, 30.00002, -7.5, 1e300]
    groups = {key: rng.choices(values, k=key + 1) for key in range(40)}
    rows = [
        (key, value) for key, group_values in groups.items() for value in group_values
    ]
    histogram_df = (
        spark.createDataFrame(rows, ["key", "value"]).groupBy("key", "value").count()
    )
    medians = dict(to_tuples(exact_medians(histogram_df, ["key"], "value", "median")))
    assert medians == {
        key: statistics.median(group_values) for key, group_values in groups.items()
    }


def test_cooccurring_pairs_are_exact_when_baskets_are_split_into_blocks(spark):
    rng = random.Random(8)
    sizes = [60, 35, 35, 20] + [rng.randrange(1, 6) for _ in range(60)]
    baskets = [sorted(rng.sample(range(70), size)) for size in sizes]
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    support = Counter(item for _, item in basket_items)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = [
        (a, b, count, count * len(baskets) / (support[a] * support[b]))
        for (a, b), count in pair_counts.items()
        if count >= 2
    ]
    df = spark.createDataFrame(basket_items * 2, ["basket", "item"])
    assert_same_rows(find_cooccurring_pairs(df, block_size=4), expected)


def subsequences(items, max_length):
    result = {()}
    for item in items:
        result |= {(*prefix, item) for prefix in result if len(prefix) < max_length}
    return result - {()}


def test_prune_sequence_bounds_length_and_preserves_short_subsequences(spark):
    rng = random.Random(9)
    sequences = [
        rng.choices("abcd", [200, 50, 2, 1], k=length) for length in range(40, 2000, 70)
    ]
    df = spark.createDataFrame([(items,) for items in sequences], ["items"])
    for items, pruned in to_tuples(
        df.select("items", prune_sequence(F.col("items"), 3))
    ):
        assert subsequences(pruned, 3) == subsequences(items, 3)
        assert len(pruned) < 35


def test_frequent_sequences_are_exact_for_multi_day_sessions(spark):
    rng = random.Random(10)
    lengths = [900, 400] + [rng.randrange(1, 8) for _ in range(48)]
    sessions = [
        rng.choices("abcdez", [60, 40, 20, 9, 9, 1], k=length) for length in lengths
    ]
    steps = [
        (session_id, time_at(step * 5 + step // 150 * 50_000), item)
        for session_id, items in enumerate(sessions)
        for step, item in enumerate(items)
    ]
    counts = Counter(
        sequence for items in sessions for sequence in subsequences(items, 4)
    )
    df = create_timestamped_df(spark, steps, "session_id", "item")
    result_df = frequent_sequences(
        df, 0.06, min_sessions=2, max_length=4, long_session_steps=100
    )
    assert_same_rows(result_df, [item for item in counts.items() if item[1] >= 3])


@pytest.mark.parametrize(("k", "by"), [(2, []), (50, []), (3, ["event_date"])])
def test_top_paths_match_naive_ranking_with_long_sessions(spark, k, by):
    paths = ["abcde"] * 4 + ["edcba", "abcdefg"] + ["a", "b", "ab"] * 3 + ["c"]
    events = [
        view
        for index, path in enumerate(paths)
        for view in session_page_views(
            str(index) if index else None, path, start=index * 9000, step=20_000
        )
    ]
    views_df = cast_events(raw_events(spark, events))
    counts_df = session_paths(views_df, by).groupBy(*by, "path").count()
    ranked_df = top_k_per_group(counts_df, k, [F.desc("count"), "path"], by)
    expected = ranked_df.select(*by, "place", "path", "count")
    assert_same_rows(top_paths(views_df, k, by, long_session_pages=3), expected)
