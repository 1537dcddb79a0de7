"""Tables maintained incrementally from the raw event stream.

By default these jobs have no watermark, so their results match a full batch run regardless of
arrival order, at the cost of unbounded state. Setting ``lateness`` adds a watermark: events that
lag the newest event by more than that may be dropped, and their state is evicted.
:func:`footfall.streaming.runner.await_termination` reports how many were dropped.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.analytics.products import count_product_gap
from footfall.functions.text import lower_label
from footfall.functions.times import time_bucket
from footfall.operators.cleaning import (
    cast_numerics,
    drop_incomplete,
    filter_by_type,
    timed,
)
from footfall.operators.ordered import top_k_per_group
from footfall.schema import CART_EVENT, DWELL, PAGE_VIEW, PRODUCT_VIEW
from footfall.session import persisted
from footfall.sinks.batches import BatchStore, KeyedTable
from footfall.streaming.runner import (
    StreamTarget,
    append_rows,
    for_each_new_batch,
    upsert_rows,
)
from footfall.streaming.state import (
    dedup_event_stream,
    with_watermark,
    dedup_within_partitions,
)

HOURLY_TRAFFIC = KeyedTable(
    "hourly_traffic",
    "hour_start timestamp, event_type string, events bigint, avg_time double",
    ("hour_start", "event_type"),
)
SESSION_STATE = KeyedTable(
    "session_state",
    "session_id string, start_time timestamp, end_time timestamp, entry_url string, "
    "exit_url string, page_views bigint, bounced boolean",
    ("session_id",),
)
PRODUCT_GAP = KeyedTable(
    "product_gap",
    "product_id string, views bigint, carts bigint, gap bigint",
    ("product_id",),
)
TRENDING_PRODUCTS = KeyedTable(
    "trending_products",
    "window_start timestamp, place int, product_id string, views bigint",
    ("window_start", "place"),
)


def start_dedup(
    raw: DataFrame, target: StreamTarget, lateness: timedelta | None = None
) -> StreamingQuery:
    """Deduplicate the event stream and append it to the target."""
    return append_rows(dedup_event_stream(raw, lateness), target)


def start_hourly_traffic(
    raw: DataFrame, target: StreamTarget, lateness: timedelta | None = None
) -> StreamingQuery:
    """Maintain :data:`HOURLY_TRAFFIC`: event count and mean dwell time per UTC hour and type.

    Duplicate events are included.
    """
    traffic = (
        with_watermark(cast_numerics(timed(raw), [DWELL]), "timestamp", lateness)
        .groupBy(F.window("timestamp", "1 hour"), "event_type")
        .agg(F.count("*").alias("events"), F.avg(DWELL).alias("avg_time"))
        .select(
            F.col("window.start").alias("hour_start"),
            "event_type",
            "events",
            "avg_time",
        )
    )
    return upsert_rows(traffic, HOURLY_TRAFFIC, target)


def start_session_state(
    raw: DataFrame, target: StreamTarget, lateness: timedelta | None = None
) -> StreamingQuery:
    """Maintain :data:`SESSION_STATE`: time range, entry and exit page and bounce flag per session.

    New views are merged into the stored sessions, so streaming state is only used to deduplicate.
    """

    def commit_batch(store: BatchStore, batch_id: int, new_views: DataFrame) -> None:
        with persisted(new_views):
            SESSION_STATE.upsert(
                store,
                batch_id,
                _merge_session_views(SESSION_STATE.read(store), new_views),
            )

    views = drop_incomplete(filter_by_type(raw, PAGE_VIEW), ["session_id", "page_url"])
    view_struct = F.struct("timestamp", "page_url").alias("view")
    new_views = timed(dedup_event_stream(views, lateness)).select(
        "session_id", view_struct
    )
    return for_each_new_batch(new_views, commit_batch, target)


def _merge_session_views(sessions: DataFrame, views: DataFrame) -> DataFrame:
    """Merge ``views`` into ``sessions`` and return only the new or updated sessions."""
    affected = sessions.join(
        views.select("session_id").distinct(), "session_id", "left_semi"
    )
    boundary_views = (
        F.struct("start_time", "entry_url"),
        F.struct("end_time", "exit_url"),
    )
    view_type = views.schema["view"].dataType.simpleString()
    first_view = F.min("first")
    last_view = F.max("last")
    return (
        views.selectExpr("session_id", "view AS first", "view AS last", "1L AS views")
        .union(
            affected.select(
                "session_id",
                *(view.cast(view_type) for view in boundary_views),
                "page_views"
            )
        )
        .groupBy("session_id")
        .agg(
            first_view["timestamp"].alias("start_time"),
            last_view["timestamp"].alias("end_time"),
            first_view["page_url"].alias("entry_url"),
            last_view["page_url"].alias("exit_url"),
            F.sum("views").alias("page_views"),
            (F.sum("views") == 1).alias("bounced"),
        )
    )


def start_product_gap(
    raw: DataFrame, target: StreamTarget, lateness: timedelta | None = None
) -> StreamingQuery:
    """Maintain :data:`PRODUCT_GAP`: deduplicated views versus cart events per product."""
    product_events = drop_incomplete(
        filter_by_type(raw, PRODUCT_VIEW, CART_EVENT), ["product_id"]
    )
    gaps = count_product_gap(
        dedup_event_stream(product_events, lateness), ["product_id"]
    )
    return upsert_rows(gaps, PRODUCT_GAP, target)


def start_view_to_cart(
    raw: DataFrame,
    target: StreamTarget,
    lateness: timedelta | None = None,
    within: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Join views to cart adds up to ``within`` later, by session and product, and append the pairs.

    The join key includes a time bucket of width ``within``. Each add matches only its own bucket
    and the previous one, which avoids quadratic comparisons and skew in long sessions.
    """
    join_keys = ["session_id", "product_id"]

    def get_distinct_event_times(events: DataFrame, time_col: str) -> DataFrame:
        df = dedup_within_partitions(
            timed(events, *join_keys).select(
                *join_keys, F.col("timestamp").alias(time_col)
            )
        )
        return with_watermark(df, time_col, lateness).distinct()

    views = get_distinct_event_times(filter_by_type(raw, PRODUCT_VIEW), "viewed_at")
    cart_adds = get_distinct_event_times(
        filter_by_type(raw, CART_EVENT).filter(lower_label("action") == "add"),
        "added_at",
    )
    add_bucket = time_bucket("added_at", within)
    max_delay = F.make_interval(secs=F.lit(within.total_seconds()))
    matches = (
        cart_adds.withColumn("bucket", F.explode(F.array(add_bucket - 1, add_bucket)))
        .join(
            views.withColumn("bucket", time_bucket("viewed_at", within)),
            [*join_keys, "bucket"],
        )
        .filter(
            F.col("added_at").between(
                F.col("viewed_at"), F.col("viewed_at") + max_delay
            )
        )
    )
    return append_rows(matches.select(*join_keys, "viewed_at", "added_at"), target)


def start_trending_products(
    raw: DataFrame,
    target: StreamTarget,
    lateness: timedelta | None = None,
    k: int = 5,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Maintain :data:`TRENDING_PRODUCTS`: the ``k`` most viewed products per sliding window.

    Counts only increase, so a window's new top ``k`` must come from its previous top ``k`` or the
    products updated in the batch. No other counts need to be read.
    """
    view_counts = (
        with_watermark(
            timed(filter_by_type(raw, PRODUCT_VIEW), "product_id"),
            "timestamp",
            lateness,
        )
        .groupBy(F.window("timestamp", length, slide), "product_id")
        .agg(F.count("*").alias("views"))
        .select(F.col("window.start").alias("window_start"), "product_id", "views")
    )

    def commit_batch(store: BatchStore, batch_id: int, updates: DataFrame) -> None:
        with persisted(updates):
            top_products = _update_top_k(TRENDING_PRODUCTS.read(store), updates, k)
            TRENDING_PRODUCTS.upsert(store, batch_id, top_products)

    return for_each_new_batch(view_counts, commit_batch, target)


def _update_top_k(ranking: DataFrame, updates: DataFrame, k: int) -> DataFrame:
    affected = ranking.join(
        updates.select("window_start").distinct(), "window_start", "left_semi"
    )
    candidates = (
        updates.unionByName(affected.drop("place"))
        .groupBy("window_start", "product_id")
        .agg(F.max("views").alias("views"))
    )
    return top_k_per_group(
        candidates, k, [F.desc("views"), "product_id"], ["window_start"]
    )
