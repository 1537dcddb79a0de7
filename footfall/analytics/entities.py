"""User, product and session dimension tables derived from raw events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.cleaning import (
    cast_numerics,
    drop_incomplete,
    filter_by_type,
    parse_timestamps,
)
from footfall.operators.components import connected_components
from footfall.operators.joins import lookup_join
from footfall.schema import CART_EVENT, PAGE_VIEW, PRODUCT_VIEW


def _latest_non_null(column: str) -> Column:
    """Return the latest non-null value. Null timestamps sort first; ties take the largest value."""
    timestamped_value = F.when(F.col(column).isNotNull(), F.struct("timestamp", column))
    return F.max(timestamped_value)[column].alias(column)


def users_table(raw: DataFrame) -> DataFrame:
    """Return each user with their latest non-null country."""
    events = parse_timestamps(drop_incomplete(raw, ["user_id"]))
    return events.groupBy("user_id").agg(_latest_non_null("country"))


def products_table(raw: DataFrame) -> DataFrame:
    """Return each product's latest non-null name, category and price, resolved per column."""
    product_events = drop_incomplete(
        filter_by_type(raw, PRODUCT_VIEW, CART_EVENT), ["product_id"]
    )
    events = cast_numerics(parse_timestamps(product_events), ["price"])
    return events.groupBy("product_id").agg(
        _latest_non_null("product_name"),
        _latest_non_null("category"),
        _latest_non_null("price"),
    )


def sessions_table(raw: DataFrame) -> DataFrame:
    """Return each session with its first non-null user and its first and last valid timestamps."""
    events = parse_timestamps(drop_incomplete(raw, ["session_id"]))
    nulls_last_key = F.struct(F.col("timestamp").isNull(), "timestamp", "user_id")
    return events.groupBy("session_id").agg(
        F.min(F.when(F.col("user_id").isNotNull(), nulls_last_key))["user_id"].alias(
            "user_id"
        ),
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
    )


def enrich_events(
    events: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the registered country to page views, and catalogue data to product and cart events.

    Page views and the other events are joined separately, so that no event is shuffled twice
    when neither table is small enough to broadcast.
    """
    countries = users.select(
        F.col("user_id").alias("_id"), F.col("country").alias("user_country")
    )
    catalog = products.select(
        F.col("product_id").alias("_id"),
        F.col("product_name").alias("catalog_name"),
        F.col("category").alias("catalog_category"),
        F.col("price").alias("catalog_price"),
    )

    def join_dimension(
        df: DataFrame, join_key: Column, dimension: DataFrame
    ) -> DataFrame:
        keyed = df.withColumn("_id", join_key)
        return lookup_join(keyed, dimension.dropna(subset="_id"), ["_id"], "left").drop(
            "_id"
        )

    is_page_view = F.col("event_type").eqNullSafe(PAGE_VIEW)
    product_key = F.when(
        F.col("event_type").isin(PRODUCT_VIEW, CART_EVENT), F.col("product_id")
    )
    page_views = join_dimension(
        events.filter(is_page_view), F.col("user_id"), countries
    )
    other_events = join_dimension(events.filter(~is_page_view), product_key, catalog)
    return page_views.unionByName(other_events, allowMissingColumns=True)


def linked_user_groups(raw: DataFrame) -> DataFrame:
    """Group user ids that are transitively linked by shared sessions, such as after a sign-in.

    The group id is its smallest user id. Each user in a session is linked only to that session's
    smallest user id, which yields the same connected components as linking every pair.
    """
    session_users = raw.select("session_id", "user_id").dropna().distinct()
    shared_sessions = (
        session_users.groupBy("session_id")
        .agg(F.min("user_id").alias("smallest_user"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = lookup_join(session_users, shared_sessions, ["session_id"]).select(
        F.col("user_id").alias("a"), F.col("smallest_user").alias("b")
    )
    components = connected_components(edges).toDF("user_id", "group_id")
    sizes = components.groupBy("group_id").agg(F.count("*").alias("others"))

    users = (
        raw.select("user_id").dropna().distinct().join(components, "user_id", "left")
    )
    grouped = users.withColumn("group_id", F.coalesce("group_id", "user_id"))
    return lookup_join(grouped, sizes, ["group_id"], "left").select(
        "user_id", "group_id", (F.zeroifnull("others") + 1).alias("group_size")
    )
