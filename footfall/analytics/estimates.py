"""Approximate aggregates from bounded-size sketches, and deterministic session sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import lower_label
from footfall.functions.times import week_start
from footfall.operators.cleaning import (
    add_event_date,
    cast_numerics,
    drop_incomplete,
    fill_categories,
    normalize_text,
    filter_by_type,
    timed,
)
from footfall.schema import DWELL, EVENT_TYPES, PAGE_VIEW, SEARCH

# 2**14 HyperLogLog registers: at most 16 kB per sketch, and a standard error below 1%.
SKETCH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_SAMPLE_RESOLUTION = 1_000_000_000


def daily_user_sketches(raw: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of users per date and known event type."""
    events = add_event_date(timed(filter_by_type(raw, *EVENT_TYPES), "user_id"))
    # Hash ids first, because sketches ignore the empty string, which is a valid id here.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_PRECISION)
    return events.groupBy("event_date", "event_type").agg(sketch.alias("sketch"))


def estimate_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per event type by day, by week and overall, from sketches alone."""
    starts = {
        "day": F.col("event_date"),
        "week": week_start("event_date"),
        "all": F.lit(None),
    }
    periods = F.map_from_arrays(F.lit(list(starts)), F.array(*starts.values()))
    return (
        sketches.select(
            F.explode(periods).alias("grain", "period_start"), "event_type", "sketch"
        )
        .groupBy("grain", "period_start", "event_type")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users"))
    )


def approx_dwell_quantiles(raw: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of valid dwell times per page type and device."""
    keys = ("page_type", "device_type")
    quantiles = F.percentile_approx(DWELL, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        cast_numerics(filter_by_type(raw, PAGE_VIEW), [DWELL])
        .transform(drop_incomplete, [DWELL])
        .transform(normalize_text, lower=keys)
        .transform(fill_categories, dict.fromkeys(keys, "unknown"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("views"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_frequent_searches(raw: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return the terms that make up at least ``min_support`` of all searches, with their counts.

    The first pass finds at most ``2 / min_support`` candidates, with no false negatives. That
    bound makes them safe to broadcast to the second pass, which counts only the candidates.
    """
    terms = (
        filter_by_type(raw, SEARCH).select(lower_label("query").alias("query")).dropna()
    )
    candidates = terms.freqItems(["query"], min_support / 2).select(
        F.explode("query_freqItems").alias("query")
    )
    return (
        terms.join(F.broadcast(candidates), "query", "left_semi")
        .groupBy("query")
        .agg(F.count("*").alias("searches"))
        .filter(F.col("searches") / terms.agg(F.count("*")).scalar() >= min_support)
    )


def sample_sessions(
    events: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample about ``fraction`` of sessions with all their events, preserving paths and bounces.

    Sampling depends only on a hash of the session id and the seed, so it is deterministic across
    runs and tables.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), "session_id"), F.lit(_SAMPLE_RESOLUTION))
    return drop_incomplete(events, ["session_id"]).filter(
        bucket < fraction * _SAMPLE_RESOLUTION
    )
