"""Session paths: the ordered sequence of pages viewed in each session.

``page_views`` are page views from either cleaning profile. Views are ordered by timestamp and then
by URL, nulls first. Views with a null ``session_id`` are treated as a single session.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup_join
from footfall.operators.ordered import (
    time_slice,
    top_k_per_group,
    with_running_aggregate,
    with_slice,
)
from footfall.operators.sequences import collect_sorted

# A session is long if it exceeds both this page count and one millionth of all page views. The
# second condition keeps the number of long sessions below one million, small enough to broadcast.
LONG_SESSION_PAGES = 10_000
MAX_LONG_SESSIONS = 1_000_000


def _slice_keys(slice_expr: Column, url_column: str) -> list[Column]:
    """Return keys that slice views by time, or by URL (the next sort key) for null timestamps."""
    fallback_url = F.when(F.col("timestamp").isNull(), F.col(url_column))
    return [slice_expr.alias("slice"), fallback_url.alias("untimed_url")]


def page_sequence(page_views: DataFrame) -> DataFrame:
    """Return each view's 1-based row number in its session as ``rn``, and its URL as ``page``."""
    views = page_views.select(
        "session_id", "timestamp", F.col("page_url").alias("page")
    )
    numbered = with_running_aggregate(
        with_slice(views, "slice", ["session_id"]),
        "rn",
        F.sum,
        F.lit(1),
        keys=["session_id"],
        slices=_slice_keys(F.col("slice"), "page"),
        order=["timestamp", "page"],
    )
    return numbered.select("session_id", F.col("rn").cast("int"), "timestamp", "page")


def session_paths(page_views: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each session's full ``path``, excluding null URLs, and its minimum ``by`` values.

    Slices are sorted in parallel, but each path must fit in a single row. For sessions too large
    for that, use :func:`page_sequence`, which gives the same order with one row per view.
    """
    slices = _slice_keys(time_slice("timestamp"), "page_url")
    partial_paths = page_views.groupBy("session_id", *slices).agg(
        _path_agg(), *_min_aggs(by)
    )
    full_path = F.flatten(collect_sorted("path", ["slice", "untimed_url"]))
    return partial_paths.groupBy("session_id").agg(
        full_path.alias("path"), *_min_aggs(by)
    )


def top_paths(
    page_views: DataFrame,
    k: int = 10,
    by: Sequence[str] = (),
    long_session_pages: int = LONG_SESSION_PAGES,
) -> DataFrame:
    """Return the ``k`` most frequent full paths, breaking ties by ascending path.

    Each session is grouped by its minimum ``by`` values. A long session's path is built only if
    enough other sessions have exactly the same length for it to reach the top ``k``.
    """
    views = page_views.select("session_id", "timestamp", "page_url", *by)
    order = [F.desc("count"), "path"]

    lengths = views.groupBy("session_id").agg(
        F.count("page_url").alias("pages"), *_min_aggs(by)
    )
    relative_threshold = lengths.agg(F.sum("pages") / MAX_LONG_SESSIONS).scalar()
    length_threshold = F.greatest(F.lit(long_session_pages), relative_threshold)
    long_sessions = lengths.filter(F.col("pages") > length_threshold)

    short_views = _flag_long_session_views(views, long_sessions).filter(
        F.col("marked").isNull()
    )
    short_paths = short_views.groupBy("session_id").agg(_path_agg(), *_min_aggs(by))
    top_short_paths = top_k_per_group(
        short_paths.groupBy(*by, "path").count(), k, order, by
    )

    long_views = _flag_long_session_views(
        views, _filter_candidate_sessions(long_sessions, top_short_paths, k, by)
    ).filter("marked")
    long_path_counts = session_paths(long_views, by).groupBy(*by, "path").count()
    candidate_paths = top_short_paths.drop("place").unionByName(long_path_counts)
    return top_k_per_group(candidate_paths, k, order, by).select(
        *by, "place", "path", "count"
    )


def _filter_candidate_sessions(
    long_sessions: DataFrame, top_short_paths: DataFrame, k: int, by: Sequence[str]
) -> DataFrame:
    """Keep long sessions whose length is at least as frequent as the ``k``-th ranked short path."""
    cutoffs = top_short_paths.filter(F.col("place") == k).select(
        *by, F.col("count").alias("needed")
    )
    lengths = long_sessions.groupBy(*by, "pages").count()
    if by:
        lengths = lookup_join(lengths, cutoffs, by, "left")
    else:
        lengths = lengths.withColumn("needed", cutoffs.scalar())
    frequent_lengths = lengths.filter(F.col("count") >= F.zeroifnull("needed"))
    return lookup_join(long_sessions, frequent_lengths, [*by, "pages"], "left_semi")


def _flag_long_session_views(views: DataFrame, long_sessions: DataFrame) -> DataFrame:
    """Flag views from the given long sessions, using a broadcast join to avoid a skewed shuffle."""
    flags = long_sessions.select("session_id", F.lit(True).alias("marked"))
    return lookup_join(views, F.broadcast(flags), ["session_id"], "left")


def _path_agg() -> Column:
    return F.array_compact(collect_sorted("page_url", ["timestamp"])).alias("path")


def _min_aggs(columns: Sequence[str]) -> list[Column]:
    return [F.min(column).alias(column) for column in columns]
