"""Engagement metrics: dwell time and bounce rate.

``page_views`` are page views from either cleaning profile. ``by`` lists additional grouping
columns, such as ``event_date``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.cleaning import (
    cast_events,
    dedup_events,
    drop_incomplete,
    normalize_text,
    filter_by_type,
)
from footfall.operators.joins import lookup_join
from footfall.operators.medians import exact_medians
from footfall.operators.ordered import top_k_per_group
from footfall.schema import DWELL, PAGE_VIEW
from footfall.session import checkpointed, materialize

ANOMALY_THRESHOLD = 3.0

# Scale factor and standard threshold for the modified z-score (Iglewicz and Hoaglin, 1993).
ROBUST_SCORE_FACTOR = 0.6745
ROBUST_SCORE_THRESHOLD = 3.5


def top_pages(page_views: DataFrame, k: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` URLs by mean dwell time, breaking ties by ascending URL."""
    pages = drop_incomplete(page_views, ["page_url"]).transform(
        _mean_dwell, *by, "page_url"
    )
    return top_k_per_group(pages, k, [F.desc("avg_time"), "page_url"], by).drop("place")


def device_country(page_views: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the mean dwell time per device and country, in descending order."""
    keys = ("device_type", "country")
    return _mean_dwell(page_views, *by, *keys).orderBy(*by, F.desc("avg_time"), *keys)


def _mean_dwell(page_views: DataFrame, *keys: str) -> DataFrame:
    return page_views.groupBy(*keys).agg(F.avg(DWELL).alias("avg_time"))


def bounce_rate_by_entry(page_views: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the share of sessions with a single page view, by entry page type.

    A session is never split across groups: its ``by`` values come from its first view.
    """
    first_view = F.min(F.struct("timestamp", "page_url", "page_type", *by))
    sessions = page_views.groupBy("session_id").agg(
        first_view.alias("entry"), F.count("*").alias("count")
    )
    return _bounce_rate(sessions.select("entry.*", "count"), *by, "page_type")


def bounce_rate_by_page_type(page_views: DataFrame) -> DataFrame:
    """Among the sessions that viewed a page type, return the share that viewed it only once."""
    return _bounce_rate(
        page_views.groupBy("session_id", "page_type").count(), "page_type"
    )


def _bounce_rate(sessions: DataFrame, *keys: str) -> DataFrame:
    is_bounce = (F.col("count") == 1).cast("double")
    return sessions.groupBy(*keys).agg(F.avg(is_bounce).alias("bounce_rate"))


def dwell_anomalies(
    page_views: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return views whose absolute z-score (``time_z``) exceeds ``threshold``."""
    return page_views.filter(F.abs("time_z") > threshold)


def engagement_cube(page_views: DataFrame) -> DataFrame:
    """Return a cube of views, sessions and mean dwell time by device, country and referrer.

    A null in a dimension column marks a subtotal over that dimension.
    """
    dimensions = ("device_type", "country", "referrer")
    # Pre-aggregate per session, because the cube expands each input row eight times.
    sessions = page_views.groupBy(*dimensions, "session_id").agg(
        F.count("*").alias("views"),
        F.count(DWELL).alias("timed"),
        F.sum(DWELL).alias("seconds"),
    )
    return sessions.cube(*dimensions).agg(
        F.sum("views").alias("page_views"),
        F.countDistinct("session_id").alias("sessions"),
        F.try_divide(F.sum("seconds"), F.sum("timed")).alias("avg_time"),
    )


def dwell_outliers_by_page_type(
    raw: DataFrame, threshold: float = ROBUST_SCORE_THRESHOLD
) -> DataFrame:
    """Return views whose dwell time is an outlier for their page type, by modified z-score.

    The score uses the median absolute deviation (MAD) which, unlike the standard deviation, is
    robust to outliers. Page types with a MAD of zero produce no rows.
    """
    views = checkpointed(
        cast_events(dedup_events(filter_by_type(raw, PAGE_VIEW)))
        .transform(drop_incomplete, ["page_type", DWELL])
        .transform(normalize_text, lower=["page_type"])
        .select(
            "session_id",
            "timestamp",
            "page_url",
            "page_type",
            F.col(DWELL).alias("dwell"),
        )
    )
    keys = ["page_type"]
    residual = F.col("dwell") - F.col("median")

    histogram = checkpointed(views.groupBy(*keys, "dwell").count())
    medians = checkpointed(exact_medians(histogram, keys, "dwell", "median"))
    deviations = lookup_join(histogram, medians, keys).withColumn(
        "deviation", F.abs(residual)
    )
    mad_stats = exact_medians(deviations, [*keys, "median"], "deviation", "spread")

    score = F.try_divide(ROBUST_SCORE_FACTOR * residual, "spread")
    scored = lookup_join(views, materialize(mad_stats, "medians"), keys)
    return scored.select(*views.columns, score.alias("score")).filter(
        F.abs("score") > threshold
    )
