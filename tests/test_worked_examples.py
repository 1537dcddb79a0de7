"""Test queries on small inputs against hand-computed results: boundaries, ties and null keys."""

from datetime import date

import pytest

from footfall.queries import catalog
from tests.builders import (
    time_at,
    event,
    jsonl,
    landed,
    notice,
    record,
    session_page_views,
    write_tables,
)
from tests.comparison import assert_same_rows

MINUTE, HOUR, DAY = 60, 3600, 86400
JAN_5 = date(2024, 1, 5)
INVALID_TIMESTAMP_FIELDS = {"timestamp": "n/a"}


@pytest.fixture
def run(spark, tmp_path):
    """Run a named query on events and, if given, rows of the other tables."""

    def run_query(name, events=(), **tables):
        return catalog()[name](
            spark, write_tables(tmp_path, event_log=events, **tables)
        )

    return run_query


def view(seconds=0, **fields):
    return event("page_view", seconds, **fields)


def make_product_view(seconds, price, **fields):
    return event("product_view", seconds, price=price, **fields)


def make_purchase(id_suffix, seconds, user="ada", product="p1", status="completed"):
    ids = {"transaction_id": f"t{id_suffix}", "user_id": user, "product_id": product}
    return {
        **ids,
        "timestamp": None if seconds is None else time_at(seconds),
        "status": status,
    }


def make_product(product, category="Camping", price=5.0):
    return {
        "product_id": product,
        "product_name": "Tent",
        "category": category,
        "price": price,
    }


def test_scan_raw_lake(run):
    line = jsonl(event("search", query="misfiled"))
    partitions = {
        "year=2023/December/19/page_view": line,
        "year=2023/December/20/page_view": b"{made-up cut line\n" + line * 2,
        "year=2024/January/10/cart_event": line,
        "year=2024/January/10/click": line,
        "year=2024/January/11/cart_event": line,
        "year=2024/january/05/page_view": line,
        "year=2023/December/32/page_view": line,
        "year=2024/January/05/page_view/deeper": line,
    }
    files = [
        landed(f"raw/{partition}/a.json", content)
        for partition, content in partitions.items()
    ]
    first = (date(2023, 12, 20), "page_view")
    last = (date(2024, 1, 10), "cart_event")
    result_df = run("scan_raw_lake", landing_files=files)
    assert_same_rows(
        result_df.select("folder_date", "folder_type", "line_no", "query"),
        [(*first, 2, "misfiled"), (*first, 3, "misfiled"), (*last, 1, "misfiled")],
    )


def test_fill_categories(run):
    filled_df = run(
        "fill_categories", [event("click"), view(country="", referrer=" Ads ")]
    )
    assert_same_rows(
        filled_df.select("country", "device_type", "page_type", "referrer", "category"),
        [
            ("unknown", "unknown", "unknown", "direct", None),
            ("", "mobile", "home", " Ads ", None),
        ],
    )


def test_zscore(run):
    views = [view(time_on_page_seconds=dwell) for dwell in (10, 20, 30, "30s")]
    scored_df = run(
        "zscore", [*views, make_product_view(0, 1, time_on_page_seconds=900)]
    )
    assert_same_rows(
        scored_df.select("time_zscore"), [(-1.0,), (0.0,), (1.0,), (None,)]
    )


def test_clean_clicks(run):
    clicks = [
        event("click", x_position="-1.9", element_type=" BÉTON "),
        event(
            "click",
            x_position=-1,
            element_type="béton",
            timestamp="2024-01-04T23:00:00-01:00",
        ),
        event(
            "click", x_position="left", element_type=None, **INVALID_TIMESTAMP_FIELDS
        ),
        event(
            "click",
            1,
            x_position="0.99999999999999999",
            y_position="2147483647.99999999",
        ),
        event("click", y_position=None),
        event("click", element_id=None),
        event("click", event_type="Click"),
    ]
    assert_same_rows(
        run("clean_clicks", clicks).drop(
            "user_id", "session_id", "page_url", "element_id"
        ),
        [
            (time_at(0), JAN_5, "béton", -1, 7),
            (None, None, None, None, 7),
            (time_at(1), JAN_5, "button", 0, 2147483647),
        ],
    )


def test_clean_searches(run):
    terms = [
        (" Red  TENT ", "3.9"),
        ("red  tent", 3),
        ("\ttent", "many"),
        (" ", 0),
        (None, 1),
    ]
    searches = [
        event("search", query=query, results_count=count) for query, count in terms
    ]
    searches.append(event("search", query="red  tent", country="Velmark"))
    assert_same_rows(
        run("clean_searches", searches).select("query", "results_count"),
        [("red  tent", 3), ("red  tent", 3), ("\ttent", None), ("", 0)],
    )


def test_page_sequence(run):
    views = [
        view(HOUR, page_url="a"),
        view(page_url="b"),
        view(page_url="b"),
        view(page_url=None),
    ]
    views += [
        view(page_url="b", user_id="bo"),
        view(page_url="z", **INVALID_TIMESTAMP_FIELDS),
    ]
    assert_same_rows(
        run("page_sequence", [*views, *session_page_views(None, ["y", "x"])]).drop(
            "timestamp"
        ),
        [
            *(("s1", n, page) for n, page in enumerate(["z", None, "b", "b", "a"], 1)),
            (None, 1, "y"),
            (None, 2, "x"),
        ],
    )


def test_users_table(run):
    events = [view(0, country="Old"), view(5, country="B"), view(5, country="A")]
    events += [
        view(9, country=None),
        view(country="Z", **INVALID_TIMESTAMP_FIELDS),
        view(user_id=None),
    ]
    events += [view(0, user_id="bo"), view(1, user_id="bo", country="")]
    result_df = run("users_table", [*events, event("click", user_id="Bo")])
    assert_same_rows(result_df, [("ada", "B"), ("bo", ""), ("Bo", None)])


def test_products_table(run):
    events = [
        make_product_view(0, 9, product_name="Old", category="b"),
        make_product_view(5, -2, category="a"),
        make_product_view(5, -3, category="A"),
        event("cart_event", 7, product_name="New", price="12,99"),
        make_product_view(0, 99, product_name="Untimed", **INVALID_TIMESTAMP_FIELDS),
        event("click", 9, product_id="p1", product_name="Clicked"),
        event("cart_event", product_id="p2"),
        make_product_view(0, 1, product_id=None),
    ]
    expected = [("p1", "New", "a", -2.0), ("p2", None, None, None)]
    assert_same_rows(run("products_table", events), expected)


def test_sessions_table(run):
    events = [
        view(0, user_id=None),
        view(1, user_id="cy"),
        view(1, user_id="bo"),
        view(2 * DAY),
    ]
    events += [
        view(user_id="a", **INVALID_TIMESTAMP_FIELDS),
        view(session_id="s2", **INVALID_TIMESTAMP_FIELDS),
    ]
    result_df = run("sessions_table", [*events, view(session_id=None)])
    assert_same_rows(
        result_df,
        [("s1", "bo", time_at(0), time_at(2 * DAY)), ("s2", "ada", None, None)],
    )


def test_enrich_events(run):
    events = [view(), view(), view(user_id="Ada"), view(user_id=None, product_id="p1")]
    events += [
        event("cart_event"),
        make_product_view(0, 1, product_id="p9"),
        event("click", product_id="p1"),
    ]
    shoppers = [{"user_id": "ada", "country": "Drossia"}]
    enriched_df = run(
        "enrich_events", events, shoppers=shoppers, product_catalog=[make_product("p1")]
    )
    assert_same_rows(
        enriched_df.select(
            "event_type", "user_country", "catalog_name", "catalog_price"
        ),
        [("page_view", "Drossia", None, None), ("page_view", None, None, None)] * 2
        + [("cart_event", None, "Tent", 5.0)]
        + [(event_type, None, None, None) for event_type in ("product_view", "click")],
    )


def test_infer_event_schema(run):
    files = [
        landed(
            "new",
            jsonl({"event_type": "x", "price": 1}, {"event_type": "x", "price": "1"}),
            9,
        ),
        landed(
            "old",
            jsonl({"event_type": "x"}, {"event_type": 5, "tag": {"a": 1}}, "[1]"),
            3,
        ),
        landed("quarantine/oldest", jsonl({"event_type": "x"})),
    ]
    assert_same_rows(
        run("infer_event_schema", landing_files=files),
        [
            ("x", "event_type", "string", 3, time_at(3), True),
            ("x", "price", "number", 1, time_at(9), True),
            ("x", "price", "string", 1, time_at(9), True),
            (None, "event_type", "number", 1, time_at(3), True),
            (None, "tag", "object", 1, time_at(3), False),
        ],
    )


def test_validation_error_summary(run):
    buy, sell = (event("cart_event", action=action) for action in ("buy", "sell"))
    files = [
        landed("a", jsonl(view(), buy, make_product_view(0, -1), sell)),
        landed("b", jsonl(make_product_view(0, -1)), DAY - 1),
        landed("c", b"\xff", DAY),
    ]
    assert_same_rows(
        run("validation_error_summary", landing_files=files),
        [
            (JAN_5, "Invalid action", 2, 1, 1),
            (JAN_5, "Negative price", 2, 2, 1),
            (date(2024, 1, 6), "Invalid UTF-8", 0, 1, 1),
        ],
    )


def test_audit_partition_placement(run):
    lines = [
        view(HOUR),
        view(HOUR - 1),
        event("click", -1),
        view(**INVALID_TIMESTAMP_FIELDS),
    ]
    lines.append(view(timestamp="2024-01-05T23:00:00-02:00"))
    partition_path = "raw/year=2024/January/05/page_view"
    files = [
        landed(f"{partition_path}/a", jsonl(*lines), DAY + HOUR),
        landed(f"{partition_path}/rejected", jsonl(view(), make_product_view(0, -1))),
        landed("uploads/a", jsonl(view())),
    ]
    audit_df = run("lake_placement_audit", landing_files=files)
    assert_same_rows(audit_df, [(JAN_5, "page_view", 5, 1, 1, 2, 2)])


def test_reconcile_arrivals(run):
    files = [
        landed(key, b"12345") for key in ("a b", "resized", "silent", "quarantine/x")
    ]
    notifications = [
        notice(
            1,
            record("a+b", 5),
            record("a%20b"),
            record("resized", 5),
            record("resized", 0),
        ),
        notice(
            2, record("silent", 5, bucket="other"), record(None), record("quarantine/x")
        ),
    ]
    assert_same_rows(
        run(
            "arrival_reconciliation", landing_files=files, arrival_notices=notifications
        ),
        [
            ("landing", "a b", 2, 5, "ok"),
            ("landing", "resized", 2, 5, "size_mismatch"),
            ("landing", "silent", 0, 5, "unannounced"),
            ("other", "silent", 1, None, "missing_file"),
        ],
    )


def test_field_quality_profile(run):
    events = [
        make_product_view(0, price, category="é😀")
        for price in (None, "", "  ", "NaN", "1.50", "1.50")
    ]
    profile_df = run("field_quality_profile", [*events, view(event_type=None)])
    assert profile_df.count() == 40
    assert_same_rows(
        profile_df.filter("field IN ('price', 'category')"),
        [
            ("product_view", "price", 6, 1, 2, 3, 4, 4),
            ("product_view", "category", 6, 0, 0, 0, 1, 2),
            *((None, field, 1, 1, 0, 0, 0, None) for field in ("price", "category")),
        ],
    )


def test_foreign_key_audit(run):
    audit_df = run(
        "foreign_key_audit",
        [
            view(),
            view(user_id="Ada"),
            view(user_id="Ada"),
            view(user_id=None, product_id=""),
        ],
        shoppers=[{"user_id": "ada"}],
        product_catalog=[make_product("p1")],
        purchases=[make_purchase(1, 0), make_purchase(2, 0, None, "p1 ", "failed")],
    )
    assert_same_rows(
        audit_df,
        [
            ("event_log", "user_id", "Ada", 2),
            ("event_log", "product_id", "", 1),
            ("purchases", "product_id", "p1 ", 1),
        ],
    )


def test_dwell_outliers_by_page_type(run):
    # Absolute deviations from the median (13) are 33, 3, 1, 1, 3 and 87; their median (MAD) is 3.
    home_views = [
        view(page_type=" Home", time_on_page_seconds=n)
        for n in (-20, 10, 12, 14, 16, 100)
    ]
    zero_mad_views = [
        view(n, page_type="cart", time_on_page_seconds=5 if n else 900)
        for n in range(4)
    ]
    outliers_df = run(
        "dwell_outliers_by_page_type", [*home_views, home_views[-1], *zero_mad_views]
    )
    assert_same_rows(
        outliers_df.select("page_type", "dwell", "score"),
        [("home", -20.0, 0.6745 * -11), ("home", 100.0, 0.6745 * 29)],
    )


def test_engagement_cube(run):
    views = [
        view(),
        view(1, session_id=None),
        view(device_type="Tablet", time_on_page_seconds=40),
    ]
    measures_by_device = {
        "mobile": (2, 1, 10.0),
        "tablet": (1, 1, 40.0),
        None: (3, 1, 20.0),
    }
    expected = [
        (device, country, referrer, *measures)
        for device, measures in measures_by_device.items()
        for country in ("VELMARK", None)
        for referrer in ("direct", None)
    ]
    assert_same_rows(run("engagement_cube", views), expected)


def test_click_heatmap(run):
    coordinates = [
        (0, 0),
        (0, 0),
        (59.9, 59),
        (60, 0),
        (1920, 1080),
        (1921, 0),
        (0, -1),
        ("?", 0),
    ]
    clicks = [event("click", x_position=x, y_position=y) for x, y in coordinates]
    assert_same_rows(
        run("click_heatmap", [*clicks, event("click", page_url=None)]),
        [("/home", 0, 0, 2, 0.5), ("/home", 1, 0, 1, 0.25), ("/home", 32, 18, 1, 0.25)],
    )


def test_element_clicks_by_device(run):
    events = [
        view(10, device_type="tablet"),
        view(10, device_type="Desktop"),
        view(3 * DAY),
    ]
    events += [view(0, session_id=None), view(**INVALID_TIMESTAMP_FIELDS)]
    events += [event("click", seconds) for seconds in (9, 10, 3 * DAY)]
    events += [
        event("click", 2 * DAY, user_id="bo"),
        event("click", 5, session_id=None),
    ]
    assert_same_rows(
        run(
            "element_clicks_by_device",
            [*events, event("click", user_id=None, **INVALID_TIMESTAMP_FIELDS)],
        ),
        [("buy", "desktop", 2, 2), ("buy", "mobile", 1, 1), ("buy", "unknown", 3, 1)],
    )


def test_search_term_report(run):
    searches = [
        event("search", 699, results_count=0),
        event("search", 700, query=" TENT", results_count=-3, user_id="bo"),
        event("search", 1000, results_count=9),
        event("search", 1001, results_count=None, user_id=None),
        event("search", 1000, query="", results_count="?", session_id=None),
    ]
    views = [
        make_product_view(1000, 1),
        make_product_view(1000, 2),
        make_product_view(1000, 1, session_id=None),
    ]
    assert_same_rows(
        run("search_term_report", searches + views),
        [("tent", 4, 2, 1, 2.0, 2), ("", 1, 1, 0, None, 0)],
    )


JOURNEYS = [
    *session_page_views("tied", ["b", "a"], step=0),
    *session_page_views("slow", ["a", "a", "c"], step=DAY) * 2,
    *session_page_views("bounce", ["c"]),
    view(session_id="bounce", page_url="untimed", **INVALID_TIMESTAMP_FIELDS),
    view(session_id="bounce", page_url=None),
    event("click", 5, session_id="bounce"),
    *session_page_views(None, ["a", "x"]),
]


def test_page_transitions(run):
    assert_same_rows(
        run("page_transitions", JOURNEYS), [("a", url, 1, 1 / 3) for url in "abc"]
    )


def test_entry_exit_pages(run):
    expected = [("a", 3, 2, 0, 0, 0.0), ("b", 1, 0, 1, 0, 1.0), ("c", 2, 1, 2, 1, 1.0)]
    assert_same_rows(run("entry_exit_pages", JOURNEYS), expected)


def test_ordered_funnel(run):
    def make_session_events(
        session_id,
        page_view_time,
        product_view_time,
        cart_time,
        checkout_time,
        action=" ADD",
    ):
        return [
            view(page_view_time, session_id=session_id),
            make_product_view(product_view_time, 1, session_id=session_id),
            event("cart_event", cart_time, session_id=session_id, action=action),
            view(checkout_time, session_id=session_id, page_type="Checkout "),
        ]

    events = make_session_events("at once", 5, 5, 5, 5) + make_session_events(
        "paid too soon", 0, HOUR, DAY, 2 * HOUR
    )
    events += make_session_events(
        "removed", 0, 1, 2, 3, "remove"
    ) + make_session_events("product first", 1, 0, 2, 3)
    assert_same_rows(
        run("ordered_funnel", events + make_session_events(None, 0, 1, 2, 3)),
        [
            (1, "page_view", 4, None),
            (2, "product_view", 3, 3 / 4),
            (3, "cart_add", 2, 2 / 3),
            (4, "checkout", 1, 1 / 2),
        ],
    )


def test_inactivity_sessions(run):
    offsets = (-10, 30 * MINUTE - 10, 30 * MINUTE - 10, HOUR - 9.999999)
    events = [view(seconds, session_id=seconds) for seconds in offsets]
    assert_same_rows(
        run(
            "inactivity_sessions",
            [*events, view(user_id=None), view(**INVALID_TIMESTAMP_FIELDS)],
        ),
        [
            ("ada", 1, time_at(-10), time_at(offsets[1]), 2),
            ("ada", 2, time_at(offsets[3]), time_at(offsets[3]), 1),
        ],
    )


def test_active_users_rolling(run):
    days_by_user = {"ada": [0, 0], "bo": [6, 7], "cy": [27, 28], None: [40]}
    events = [
        view(day * DAY, user_id=user)
        for user in days_by_user
        for day in days_by_user[user]
    ]
    assert_same_rows(
        run("active_users_rolling", events),
        [
            (JAN_5, 1, 1, 1, 1),
            (date(2024, 1, 11), 1, 1, 2, 2),
            (date(2024, 1, 12), 0, 1, 1, 2),
            (date(2024, 2, 1), 1, 1, 1, 3),
            (date(2024, 2, 2), 0, 1, 1, 2),
        ],
    )


def test_weekly_retention(run):
    monday = 3 * DAY
    offsets_by_user = {
        "ada": [0, monday - 1, monday + 14 * DAY],
        "bo": [monday - 1, monday],
        "cy": [monday],
    }
    events = [
        view(seconds, user_id=user)
        for user in offsets_by_user
        for seconds in offsets_by_user[user]
    ]
    first_cohort = date(2024, 1, 1)
    second_cohort = date(2024, 1, 8)
    assert_same_rows(
        run("weekly_retention", [*events, view(user_id=None)]),
        [
            (first_cohort, 0, 2, 1.0),
            (first_cohort, 1, 1, 0.5),
            (first_cohort, 3, 1, 0.5),
            (second_cohort, 0, 1, 1.0),
        ],
    )


def test_detect_burst_users(run):
    def make_burst_events(user, view_time, click_time):
        clicks = [
            event("click", click_time, user_id=user, session_id=n) for n in range(19)
        ]
        return [view(view_time, user_id=user), *clicks]

    events = (
        make_burst_events("ada", 570, 629.999)
        + make_burst_events("ada", DAY, DAY + 1)
        + make_burst_events("bo", 570, 630) * 2
    )
    result_df = run("burst_users", events + make_burst_events(None, 0, 0))
    assert_same_rows(result_df, [("ada", 20, time_at(629.999), 40)])


def test_linked_user_groups(run):
    users_by_session = {
        "s1": ["d", "c"],
        "s2": ["c", "B", None],
        "s3": ["a"],
        None: ["a", "d", "e"],
    }
    events = [
        view(session_id=s, user_id=user, **INVALID_TIMESTAMP_FIELDS)
        for s in users_by_session
        for user in users_by_session[s]
    ]
    expected = [
        ("B", "B", 3),
        ("c", "B", 3),
        ("d", "B", 3),
        ("a", "a", 1),
        ("e", "e", 1),
    ]
    assert_same_rows(run("linked_user_groups", events), expected)


def test_product_price_history(run):
    prices = [(0, 5), (HOUR, "5.0"), (DAY, 4), (DAY, 7), (DAY + 1, -1), (DAY + 2, "?")]
    prices += [(2 * DAY, 5), (3 * DAY, 0)]
    events = [make_product_view(*price) for price in prices] + [
        event("cart_event", 5, price=9)
    ]
    assert_same_rows(
        run("product_price_history", events),
        [
            ("p1", time_at(0), time_at(DAY), 5.0),
            ("p1", time_at(DAY), time_at(2 * DAY), 7.0),
            ("p1", time_at(2 * DAY), time_at(3 * DAY), 5.0),
            ("p1", time_at(3 * DAY), None, 0.0),
        ],
    )


def test_cart_abandonment(run):
    purchase_offsets = {
        "at once": 0,
        "in a day": DAY,
        "too late": DAY + 1,
        "before": -1,
    }
    cart_events = [
        event("cart_event", product_id=product_id)
        for product_id in (*purchase_offsets, "failed", "tie")
    ]
    cart_events += [event("cart_event", product_id="tie", action="Remove")]
    cart_events += [event("cart_event", -5, product_id="before", action="remove")]
    cart_events += [event("cart_event", product_id="anonymous", user_id=None)]
    purchases = [
        make_purchase(p, seconds, product=p, status=" Completed")
        for p, seconds in purchase_offsets.items()
    ]
    purchases += [
        make_purchase(1, 0, "ada", "failed", "failed"),
        make_purchase(2, 0, None, "anonymous"),
    ]
    assert_same_rows(
        run("cart_abandonment", cart_events, purchases=purchases),
        [
            ("s1", product_id, "ada", time_at(0))
            for product_id in ("too late", "before", "failed")
        ]
        + [("s1", "anonymous", None, time_at(0))],
    )


def test_purchase_attribution(run):
    touchpoints = [view(0, referrer="mail"), view(0, referrer=" Ads")]
    touchpoints += [view(1, referrer=referrer) for referrer in ("Direct", " ", None)]
    offsets = [0, 168 * HOUR, 168 * HOUR + 1, -1, None]
    purchases = [make_purchase(n, seconds) for n, seconds in enumerate(offsets)]
    purchases += [make_purchase(5, 5, user=None), make_purchase(6, 5, status="pending")]
    touchpoints.append(view(0, user_id=None, referrer="ads"))
    assert_same_rows(
        run("purchase_attribution", touchpoints, purchases=purchases),
        [("t0", "ads", time_at(0)), ("t1", "ads", time_at(0))]
        + [(f"t{n}", "direct", None) for n in range(2, 6)],
    )


def test_category_revenue(run):
    purchases = [
        make_purchase(n, seconds)
        for n, seconds in enumerate([9, 10, 19, 20, DAY, None])
    ]
    purchases += [make_purchase(6, 0, product="p9"), make_purchase(7, 0, product=None)]
    purchases += [make_purchase(8, 0, status="refunded")]
    tables = {
        "purchases": purchases,
        "product_catalog": [make_product("p1", " Camping", 1.0)],
    }
    assert_same_rows(
        run(
            "category_revenue",
            [make_product_view(10, 10), make_product_view(20, 100)],
            **tables,
        ),
        [
            (JAN_5, "camping", 4, 0, 121.0),
            (JAN_5, "unknown", 2, 2, 0.0),
            (date(2024, 1, 6), "camping", 1, 0, 100.0),
        ],
    )


def test_suggest_search_corrections(run):
    long_term = "waterproof tent " * 200
    result_counts = {
        "tent": [0, 3],
        "dent": [1],
        "bag": [1],
        "Bat": [1],
        f"x{long_term}y": [1],
    }
    result_counts |= {
        "bent": [0, None],
        "baz": [0],
        "tnet": [0],
        "zebra": [0],
        f"{long_term}z": [0],
    }
    result_counts |= {"tant": [None, -1], "": [0]}
    searches = [
        event("search", seconds, query=term, results_count=count)
        for term in result_counts
        for seconds, count in enumerate(result_counts[term])
    ]
    assert_same_rows(
        run("failed_search_corrections", searches * 2),
        [
            ("bent", 2, "tent", 1, 2),
            ("baz", 1, "bag", 1, 1),
            ("tnet", 1, "tent", 2, 2),
            ("zebra", 1, None, None, None),
            (f"{long_term}z", 1, f"x{long_term}y", 2, 1),
        ],
    )


def test_entity_model_job(run):
    events = [view(), view(), make_product_view(1, 3, product_name="Renamed")]
    events += [
        make_product_view(2, 3, product_id="new", product_name="Stove", user_id="")
    ]
    events += [
        event(
            "click",
            event_type=None,
            product_id="clicked",
            session_id=None,
            **INVALID_TIMESTAMP_FIELDS,
        )
    ]
    result_df = run(
        "entity_model_job",
        events,
        shoppers=[
            {"user_id": "ada", "country": "Old"},
            {"user_id": "idle", "country": "Drossia"},
        ],
        product_catalog=[make_product("p1")],
        purchases=[
            make_purchase(1, 0),
            make_purchase(2, None, "buyer", "bought", None),
        ],
    )
    assert_same_rows(
        result_df,
        [
            ("users", "ada", "Velmark", 3, 1),
            ("users", "", None, 1, 0),
            ("users", "idle", "Drossia", 0, 0),
            ("users", "buyer", None, 0, 1),
            ("products", "p1", "Tent", 1, 1),
            ("products", "new", "Stove", 1, 0),
            ("products", "clicked", None, 1, 0),
            ("products", "bought", None, 0, 1),
            ("sessions", "s1", "ada", 3, 0),
            ("transactions", "t1", "completed", 0, 0),
            ("transactions", "t2", None, 0, 0),
        ],
    )
