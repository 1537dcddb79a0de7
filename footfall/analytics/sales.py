"""Sales analytics: cart abandonment, purchase attribution and category revenue."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.analytics.products import observed_prices
from footfall.functions.text import lower_label
from footfall.functions.times import DAY, add_duration, utc_date
from footfall.operators.cleaning import normalize_text, filter_by_type, timed
from footfall.operators.joins import as_of_join, flag_followed_within, lookup_join
from footfall.schema import PAGE_VIEW

DIRECT = "direct"


def filter_completed_purchases(purchases: DataFrame) -> DataFrame:
    """Keep completed purchases, ignoring case and surrounding spaces in the status."""
    return purchases.filter(lower_label("status") == "completed")


def cart_abandonment(
    cart_events: DataFrame, purchases: DataFrame, grace_period: timedelta = DAY
) -> DataFrame:
    """List the products left in a session's cart and not purchased within ``grace_period``.

    A product is left in the cart if its latest action is an add. Removals win timestamp ties.
    """
    cart_changes = cart_events.dropna(subset=["session_id", "timestamp"]).filter(
        F.col("action").isin("add", "remove")
    )
    latest_first = F.struct(
        -F.unix_micros("timestamp"),
        (F.col("action") == "add").alias("is_add"),
        F.col("user_id").isNull(),
        "user_id",
        "timestamp",
    )
    left_in_cart = (
        cart_changes.groupBy("session_id", "product_id")
        .agg(F.min(latest_first).alias("last"))
        .filter(F.col("last.is_add"))
        .select("session_id", "product_id", "last.user_id", "last.timestamp")
    )
    join_keys = ["user_id", "product_id"]
    return (
        flag_followed_within(
            left_in_cart,
            filter_completed_purchases(purchases),
            join_keys,
            grace_period,
            "bought",
        )
        .filter(~F.col("bought"))
        .select(
            "session_id", "product_id", "user_id", F.col("timestamp").alias("added_at")
        )
    )


def purchase_attribution(
    purchases: DataFrame, raw_events: DataFrame, lookback: timedelta = 7 * DAY
) -> DataFrame:
    """Attribute each completed purchase to the user's last non-direct referrer in ``lookback``."""
    touchpoints = (
        normalize_text(
            timed(filter_by_type(raw_events, PAGE_VIEW), "user_id"), lower=["referrer"]
        )
        .filter(~F.col("referrer").isin("", DIRECT))
        .groupBy("user_id", "timestamp")
        .agg(F.min("referrer").alias("referrer"))
    )
    sales = filter_completed_purchases(purchases).select(
        "transaction_id", "user_id", "timestamp"
    )
    last_touch = F.when(
        add_duration("touch.timestamp", lookback) >= F.col("timestamp"), F.col("touch")
    )
    return as_of_join(sales, touchpoints, ["user_id"], "touch").select(
        "transaction_id",
        F.coalesce(last_touch["referrer"], F.lit(DIRECT)).alias("channel"),
        last_touch["timestamp"].alias("touched_at"),
    )


def category_revenue(
    purchases: DataFrame, raw_events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return daily revenue per category, using the latest observed price as of each purchase.

    Falls back to the catalog price. Units with neither price are counted as ``unpriced``.
    """
    timestamped_purchases = filter_completed_purchases(purchases).dropna(
        subset="timestamp"
    )
    sales = timestamped_purchases.groupBy("product_id", "timestamp").count()
    with_prices = as_of_join(
        sales, observed_prices(raw_events), ["product_id"], "shown"
    )
    enriched = lookup_join(
        with_prices, catalog.dropna(subset="product_id"), ["product_id"], "left"
    )
    price = F.coalesce("shown.price", "price")
    units = F.col("count")
    return enriched.groupBy(
        utc_date("timestamp").alias("purchase_date"),
        F.coalesce(lower_label("category"), F.lit("unknown")).alias("category"),
    ).agg(
        F.sum(units).alias("units"),
        F.sum(F.when(price.isNull(), units).otherwise(0)).alias("unpriced"),
        F.sum(F.zeroifnull(price) * units).alias("revenue"),
    )
