"""Click and search analytics. Inputs are tables from the typed cleaning profile."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.joins import as_of_join, flag_followed_within
from footfall.operators.spelling import fuzzy_join_terms
from footfall.session import materialize

SCREEN_WIDTH = 1920
SCREEN_HEIGHT = 1080


def click_heatmap(clicks: DataFrame, cell_pixels: int = 60) -> DataFrame:
    """Count on-screen clicks per page and grid cell, with each cell's share of the page total."""
    x, y = F.col("x_position"), F.col("y_position")
    # A screen has a few hundred cells at most, so this window stays small on the busiest page.
    page_clicks = F.sum("click_count").over(Window.partitionBy("page_url"))
    return (
        clicks.dropna(subset="page_url")
        .filter(x.between(0, SCREEN_WIDTH) & y.between(0, SCREEN_HEIGHT))
        .groupBy(
            "page_url",
            (x / cell_pixels).cast("int").alias("cell_x"),
            (y / cell_pixels).cast("int").alias("cell_y"),
        )
        .agg(F.count("*").alias("click_count"))
        .withColumn("share", F.col("click_count") / page_clicks)
    )


def element_clicks_by_device(clicks: DataFrame, page_views: DataFrame) -> DataFrame:
    """Count clicks and users per element and device.

    Clicks have no device type, so an as-of join takes it from the session's preceding page view.
    """
    devices = page_views.groupBy("session_id", "timestamp").agg(
        F.min("device_type").alias("device_type")
    )
    enriched_clicks = as_of_join(
        clicks.select("session_id", "timestamp", "element_id", "user_id"),
        devices,
        ["session_id"],
        "view",
    )
    device = F.coalesce("view.device_type", F.lit("unknown"))
    return enriched_clicks.groupBy("element_id", device.alias("device_type")).agg(
        F.count("*").alias("click_count"), F.countDistinct("user_id").alias("users")
    )


def search_term_report(
    searches: DataFrame,
    product_views: DataFrame,
    span: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Count searches, zero-result searches and searches ``followed`` by a product view per term."""
    flagged = flag_followed_within(
        searches, product_views, ["session_id"], span, "is_followed"
    )
    return flagged.groupBy("query").agg(
        F.count("*").alias("searches"),
        F.countDistinct("user_id").alias("users"),
        F.count_if(F.col("results_count") == 0).alias("zero_results"),
        F.avg("results_count").alias("avg_results"),
        F.count_if("is_followed").alias("followed"),
    )


def failed_search_corrections(searches: DataFrame, max_edits: int = 2) -> DataFrame:
    """For each term that never returns results, suggest the closest by edit distance that does.

    Ties are broken by highest search count, then by code point order. Searches with a null or
    negative result count are ignored when determining whether a term returns results.
    """
    terms = searches.filter(F.col("query") != "").groupBy("query")
    terms = terms.agg(
        F.count("*").alias("searches"), F.max("results_count").alias("most_results")
    )
    terms = materialize(terms, "search-terms")
    no_results = terms.filter("most_results = 0")
    with_results = terms.filter("most_results > 0")
    candidates = fuzzy_join_terms(
        no_results.select(F.col("query").alias("probe")),
        with_results.select(F.col("query").alias("target"), "searches"),
        max_edits,
    )
    sort_key = F.struct("distance", -F.col("searches"), "target", "searches")
    best = candidates.groupBy(F.col("probe").alias("query")).agg(
        F.min(sort_key).alias("best")
    )
    return no_results.join(best, "query", "left").select(
        "query",
        "searches",
        F.col("best.target").alias("suggestion"),
        "best.distance",
        F.col("best.searches").alias("suggestion_searches"),
    )
