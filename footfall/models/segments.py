"""Cluster users by their browsing, click, search and cart activity."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.cleaning import dedup_events, drop_incomplete
from footfall.schema import CART_EVENT, CLICK, PAGE_VIEW, PRODUCT_VIEW, SEARCH
from footfall.session import checkpointed

log = logging.getLogger(__name__)

ATTEMPTS_PER_START = 10

ACTIVITY_COUNTS = {
    "page_views": PAGE_VIEW,
    "click_count": CLICK,
    "searches": SEARCH,
    "product_views": PRODUCT_VIEW,
    "cart_events": CART_EVENT,
}


def user_activity(raw: DataFrame) -> DataFrame:
    """Count each user's deduplicated events by type."""
    count_exprs = (
        F.count_if(F.col("event_type") == event_type).alias(column)
        for column, event_type in ACTIVITY_COUNTS.items()
    )
    events_df = dedup_events(drop_incomplete(raw, ["user_id"]), together="user_id")
    return events_df.groupBy("user_id").agg(*count_exprs)


def _with_log_features(activity_df: DataFrame) -> DataFrame:
    """Add log-scaled counts as ``features``, so the most active users do not dominate."""
    return activity_df.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, ACTIVITY_COUNTS)))
    )


def train(activity_df: DataFrame, segments: int, starts: int) -> KMeansModel | None:
    """Return the lowest-cost k-means model, or ``None`` if fewer than two clusters are possible.

    Users with identical counts are aggregated into one weighted point. A fit with an empty cluster
    is retried a limited number of times, and is used only if every attempt has an empty cluster.
    """
    points_df = checkpointed(
        _with_log_features(activity_df.groupBy(*ACTIVITY_COUNTS).count())
    )
    k = min(segments, points_df.count())
    if k < 2:
        return None
    estimator = KMeans(
        k=k, weightCol="count", predictionCol="segment", maxIter=100, tol=0.005
    )
    valid_models, fallback_models = [], []
    for seed in range(ATTEMPTS_PER_START * starts):
        model = estimator.setSeed(seed).fit(points_df)
        (valid_models if all(model.summary.clusterSizes) else fallback_models).append(
            model
        )
        if len(valid_models) == starts:
            break
    return min(
        valid_models or fallback_models, key=lambda model: model.summary.trainingCost
    )


def assign_segments(model: KMeansModel | None, activity_df: DataFrame) -> DataFrame:
    """Add each user's nearest cluster as ``segment``."""
    if model is None:
        return activity_df.withColumn("segment", F.lit(0))
    return model.transform(_with_log_features(activity_df)).drop("features")


def summarize_segments(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's number of ``users`` and its centroid in log space."""
    centroid_exprs = (
        F.avg(F.log1p(column)).alias(column) for column in ACTIVITY_COUNTS
    )
    return segmented_df.groupBy("segment").agg(
        F.count("*").alias("users"), *centroid_exprs
    )


def run_user_segments(raw: DataFrame, segments: int = 5, starts: int = 1) -> DataFrame:
    """Return each user's activity counts and segment."""
    activity_df = checkpointed(user_activity(raw))
    segmented_df = assign_segments(train(activity_df, segments, starts), activity_df)
    for segment in sorted(summarize_segments(segmented_df).collect()):
        log.info("User segment: %s", segment.asDict())
    return segmented_df
