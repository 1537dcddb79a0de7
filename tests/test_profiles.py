"""Tests for differences between the wide and typed profiles, with hand-computed expected values."""

from footfall.analytics import engagement, funnels, products
from footfall.operators import cleaners
from footfall.operators.cleaning import split_by_type
from footfall.schema import DWELL
from tests.builders import event, raw_events, session_page_views
from tests.comparison import assert_same_rows, to_tuples


def collect_column(df, column):
    return [value for (value,) in to_tuples(df.orderBy("timestamp").select(column))]


def test_missing_dwell_is_imputed_with_zero_or_mean(spark):
    raw_df = raw_events(
        spark,
        [
            event(event_type, second, time_on_page_seconds=dwell)
            for event_type in ("page_view", "product_view")
            for second, dwell in enumerate([-1, -2, None])
        ],
    )
    assert collect_column(cleaners.clean_events(raw_df), DWELL) == [
        -1,
        -1,
        -2,
        -2,
        0,
        0,
    ]
    assert collect_column(cleaners.clean_page_views(raw_df), DWELL) == [-1, -2, -1]
    assert collect_column(cleaners.clean_product_views(raw_df), DWELL) == [-1, -2, -1.5]


def test_wide_price_normalization_includes_zero_filled_prices(spark):
    views = [event("product_view", 0, price=10), event("product_view", 1, price=20)]
    raw_df = raw_events(spark, [*views, event("click", 2)])
    assert collect_column(cleaners.clean_events(raw_df), "price_norm") == [0.5, 1, 0]
    assert collect_column(cleaners.clean_product_views(raw_df), "price_norm") == [0, 1]


def test_constant_columns_scale_to_zero_or_null(spark):
    events = [
        event(event_type, second, time_on_page_seconds=0.1, price=0.1)
        for event_type in ("page_view", "product_view")
        for second in range(21)
    ]
    raw_df = raw_events(spark, events).repartition(7)
    scaled_df = cleaners.clean_events(raw_df).select("time_z", "price_norm")
    assert_same_rows(scaled_df, [(0.0, 0.0)] * 42)
    assert set(collect_column(cleaners.clean_page_views(raw_df), "time_zscore")) == {
        None
    }
    assert set(collect_column(cleaners.clean_product_views(raw_df), "price_norm")) == {
        None
    }


def test_typed_views_deduplicate_device_variants_but_not_country_variants(spark):
    variants = [{}, {"device_type": " MOBILE"}, {"country": "velmark"}]
    raw_df = raw_events(spark, [event("page_view", **variant) for variant in variants])
    assert cleaners.clean_events(raw_df).count() == 3
    assert collect_column(cleaners.clean_page_views(raw_df), "country") == [
        "VELMARK",
        "VELMARK",
    ]


def test_bounce_rate_by_entry_differs_from_bounce_rate_by_page_type(spark):
    reversed_views = reversed(session_page_views("s", ["home", "category", "checkout"]))
    views_df = cleaners.fill_events(raw_events(spark, reversed_views))
    assert_same_rows(engagement.bounce_rate_by_entry(views_df), [("home", 0.0)])
    assert_same_rows(
        engagement.bounce_rate_by_page_type(views_df),
        [("home", 1.0), ("category", 1.0), ("checkout", 1.0)],
    )


def test_funnels_handle_null_users_and_empty_stages_differently(spark):
    raw_df = raw_events(spark, [event("page_view"), event("page_view", user_id=None)])
    stages = {
        stage: split_by_type(raw_df)[stage] for stage in ("page_view", "cart_event")
    }
    assert_same_rows(funnels.funnel_by_event_type(raw_df), [("page_view", 1)])
    assert_same_rows(
        funnels.count_users_by_stage(stages), [("page_view", 2), ("cart_event", 0)]
    )


def test_product_gaps_by_id_and_name_are_sorted_descending(spark):
    views = [("p1", "Tent"), ("p2", "Tent"), ("p2", "Tent"), (None, None)]
    cart_actions = [
        ("p1", "Tent", "remove"),
        ("p3", "Stove", "add"),
        (None, None, "add"),
    ]
    events = [
        event("product_view", second, product_id=product, product_name=name)
        for second, (product, name) in enumerate(views)
    ]
    events += [
        event("cart_event", product_id=p, product_name=n, action=a)
        for p, n, a in cart_actions
    ]
    raw_df = raw_events(spark, events)

    assert to_tuples(products.product_gap_by_id(raw_df)) == [
        ("p2", 2, 0, 2),
        (None, 1, 0, 1),
        ("p1", 1, 1, 0),
        (None, 0, 1, -1),
        ("p3", 0, 1, -1),
    ]
    cleaned_dfs = cleaners.clean_product_views(raw_df), cleaners.clean_cart_events(
        raw_df
    )
    assert to_tuples(products.product_gap_by_name(*cleaned_dfs)) == [("Tent", 3, 0, 3)]
