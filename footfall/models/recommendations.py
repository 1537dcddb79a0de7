"""Suggesting products that a user has not viewed yet.

The model is the chance that a user's next new product is a given one: the user's taste for its
category, times the product's share of that category's viewers. Taste is the user's own mix of
categories, blended with the crowd's so that a short history leans on what is popular.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import lower_label
from footfall.operators.cleaning import of_type, timed
from footfall.operators.joins import lookup
from footfall.operators.ordered import top_rows, with_running
from footfall.schema import PRODUCT_VIEW
from footfall.session import checkpointed, stored

log = logging.getLogger(__name__)

# The crowd's taste weighs as much as this many products in a user's own history.
CROWD_WEIGHT = 4.0

_VIEWING = ["user_id", "product_id"]


def first_views(raw: DataFrame) -> DataFrame:
    """Return when each user first viewed each product, and the category it was shown in."""
    first = F.min(F.struct("timestamp", lower_label("category").alias("category")))
    views = timed(of_type(raw, PRODUCT_VIEW), *_VIEWING)
    return (
        views.groupBy(*_VIEWING).agg(first.alias("first")).select(*_VIEWING, "first.*")
    )


def rank_products(views: DataFrame) -> DataFrame:
    """Rank products by viewers on two shelves each: their category's, and the null shelf of all.

    ``shelf_share`` and ``overall_share`` are a product's share of the viewers there and overall.
    """
    products = views.groupBy("product_id").agg(
        F.count("*").alias("viewers"),
        F.coalesce(F.mode("category", deterministic=True), F.lit("unknown")).alias(
            "category"
        ),
    )
    shelved = checkpointed(
        products.withColumn("shelf", F.explode(F.array("category", F.lit(None)))).drop(
            "category"
        )
    )
    totals = shelved.groupBy("shelf").agg(F.sum("viewers").alias("total"))
    overall = totals.filter(F.col("shelf").isNull()).select("total").scalar()
    ranked = with_running(
        shelved,
        "rank",
        F.sum,
        F.lit(1),
        keys=["shelf"],
        slices=[-F.col("viewers")],
        order=["product_id"],
    )
    return lookup(ranked, totals, ["shelf"]).select(
        "shelf",
        "rank",
        "product_id",
        (F.col("viewers") / F.col("total")).alias("shelf_share"),
        (F.col("viewers") / overall).alias("overall_share"),
    )


def candidates(views: DataFrame, ranking: DataFrame, k: int) -> DataFrame:
    """Score the unseen products that can be among a user's best ``k``, without scoring all.

    On a shelf, every user's scores follow the ranking. Whoever has seen ``n`` of its products
    therefore finds their best ``k`` unseen ones within its first ``n + k``.
    """
    seen = lookup(views, ranking, ["product_id"]).groupBy("user_id", "shelf").count()
    reach = seen.withColumn("rank", F.explode(F.sequence(F.lit(1), F.col("count") + k)))
    own_taste = F.when(
        F.col("shelf").isNotNull(), F.col("count") * F.col("shelf_share")
    )
    return (
        lookup(reach, ranking, ["shelf", "rank"])
        .groupBy(*_VIEWING)
        .agg(
            F.max(
                F.zeroifnull(own_taste) + CROWD_WEIGHT * F.col("overall_share")
            ).alias("score"),
            F.max("overall_share").alias("popularity"),
        )
        .join(views, _VIEWING, "left_anti")
    )


def best(scored: DataFrame, k: int, measure: str = "score") -> DataFrame:
    """Return each user's ``k`` candidates with the highest ``measure``, numbered in ``place``."""
    places = top_rows(scored, k, [F.desc(measure), "product_id"], ["user_id"])
    return places.select("user_id", "place", "product_id", measure)


def hits(suggestions: DataFrame, later_views: DataFrame) -> int:
    """Count the users who went on to view a product that was suggested to them."""
    return (
        suggestions.join(later_views, _VIEWING, "left_semi")
        .select("user_id")
        .distinct()
        .count()
    )


def run_recommendations(raw: DataFrame, cutoff: datetime, k: int = 10) -> DataFrame:
    """Suggest ``k`` products per user from the views before ``cutoff``; check on the later ones."""
    views = checkpointed(first_views(raw))
    is_early = F.col("timestamp") < cutoff
    early = views.filter(is_early)
    later = views.filter(~is_early)
    scored = checkpointed(candidates(early, stored(rank_products(early), "ranking"), k))
    suggestions = checkpointed(best(scored, k))
    log.info(
        "Users with a hit: %d, against %d for the most viewed products",
        hits(suggestions, later),
        hits(best(scored, k, "popularity"), later),
    )
    return suggestions
