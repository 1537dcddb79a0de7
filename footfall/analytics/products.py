"""Product analytics: views versus cart activity, price history and co-viewed products."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.baskets import find_cooccurring_pairs
from footfall.operators.cleaning import cast_numerics, filter_by_type, timed
from footfall.operators.ordered import with_next, with_previous
from footfall.schema import CART_EVENT, PRODUCT_VIEW


def count_product_gap(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``views``, ``carts`` (any action) and their ``gap`` per key. Supports streaming."""
    event_type = F.col("event_type")
    return (
        filter_by_type(events, PRODUCT_VIEW, CART_EVENT)
        .groupBy(*keys)
        .agg(
            F.count_if(event_type == PRODUCT_VIEW).alias("views"),
            F.count_if(event_type == CART_EVENT).alias("carts"),
        )
        .withColumn("gap", F.col("views") - F.col("carts"))
    )


def product_gap_by_id(events: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compare views with cart activity for each product id, largest gap first.

    Views and cart events with a null id may refer to different products, so they are reported
    in two separate rows.
    """
    null_id_type = F.when(F.col("product_id").isNull(), F.col("event_type"))
    gaps = count_product_gap(
        events.withColumn("side", null_id_type), [*group_cols, "product_id", "side"]
    )
    return gaps.drop("side").orderBy(*group_cols, F.desc("gap"), "product_id")


def product_gap_by_name(product_views: DataFrame, cart_events: DataFrame) -> DataFrame:
    """Compare views with cart adds for each viewed product name, largest gap first.

    Products that share a name are aggregated together. Adds with a null name are excluded.
    """
    adds = cart_events.filter(
        (F.col("action") == "add") & F.col("product_name").isNotNull()
    )
    interactions = product_views.select(
        "product_name", F.lit(True).alias("is_view")
    ).union(adds.select("product_name", F.lit(False)))
    return (
        interactions.groupBy("product_name")
        .agg(
            F.count_if("is_view").alias("views"),
            F.count_if(~F.col("is_view")).alias("adds"),
        )
        .filter(F.col("views") > 0)
        .withColumn("gap", F.col("views") - F.col("adds"))
        .orderBy(F.desc("gap"), "product_name")
    )


def observed_prices(raw_events: DataFrame) -> DataFrame:
    """Return the maximum non-negative price in product views per product and timestamp."""
    views = cast_numerics(
        timed(filter_by_type(raw_events, PRODUCT_VIEW), "product_id"), ["price"]
    )
    return (
        views.filter(F.col("price") >= 0)
        .groupBy("product_id", "timestamp")
        .agg(F.max("price").alias("price"))
    )


def product_price_history(raw_events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history; ``valid_from`` is inclusive, ``valid_to`` exclusive."""
    prices = with_previous(
        observed_prices(raw_events), "old_price", "price", ["product_id"]
    )
    changes = prices.filter(~F.col("price").eqNullSafe(F.col("old_price"))).drop(
        "old_price"
    )
    return with_next(changes, "valid_to", "timestamp", ["product_id"]).select(
        "product_id", F.col("timestamp").alias("valid_from"), "valid_to", "price"
    )


def co_viewed_products(raw_events: DataFrame) -> DataFrame:
    """Return product pairs viewed together in at least two sessions, with their lift."""
    basket_items = filter_by_type(raw_events, PRODUCT_VIEW).select(
        F.col("session_id").alias("basket"), F.col("product_id").alias("item")
    )
    return find_cooccurring_pairs(basket_items.dropna()).toDF(
        "product_a", "product_b", "sessions", "lift"
    )
