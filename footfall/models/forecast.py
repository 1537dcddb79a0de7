"""Forecast one week of hourly page views from the preceding weeks.

Each hourly forecast is the product of the weekday's median volume, the hour's mean share of daily
volume, and a trend factor comparing recent days with their weekday baselines. Volume and trend use
medians so that outliers, such as sales or crawler traffic, do not carry into the forecast.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import HOUR, to_micros
from footfall.operators.cleaning import dedup_events, filter_by_type, timed
from footfall.schema import PAGE_VIEW
from footfall.session import checkpointed

log = logging.getLogger(__name__)

HOURS_PER_WEEK = 7 * 24
RECENT_DAYS = 14


def hourly_views(raw: DataFrame, start: datetime, history_weeks: int) -> DataFrame:
    """Count deduplicated page views for every ``hour`` in the history and the forecast week.

    Hours are offsets from ``start``, so historical hours are negative.
    """
    first_hour = -history_weeks * HOURS_PER_WEEK
    hour = F.floor(
        (F.unix_micros("timestamp") - F.unix_micros(F.lit(start))) / to_micros(HOUR)
    )
    views_df = timed(dedup_events(filter_by_type(raw, PAGE_VIEW))).select(
        hour.alias("hour"), F.lit(1)
    )
    calendar_df = raw.sparkSession.range(first_hour, HOURS_PER_WEEK).select(
        "id", F.lit(0)
    )
    return (
        views_df.union(calendar_df)
        .toDF("hour", "views")
        .filter(F.col("hour").between(first_hour, HOURS_PER_WEEK - 1))
        .groupBy("hour")
        .agg(F.sum("views").alias("views"))
    )


def forecast_hourly_views(hourly_df: DataFrame) -> DataFrame:
    """Return a ``forecast`` for each hour from 0 onward, using only historical (negative) hours.

    Days with no views are treated as missing data rather than zero demand.
    """
    day = F.floor(F.col("hour") / 24)
    hourly_df = hourly_df.withColumns(
        {
            "day": day,
            "weekday": F.pmod(day, F.lit(7)),
            "clock": F.pmod("hour", F.lit(24)),
        }
    )
    historical_views = F.when(F.col("hour") < 0, F.col("views"))
    daily_volume = F.sum(historical_views).over(Window.partitionBy("day"))
    hourly_df = hourly_df.withColumn("volume", F.nullifzero(daily_volume))

    baseline_df = hourly_df.withColumns(
        {
            "usual_volume": F.median("volume").over(Window.partitionBy("weekday")),
            "usual_share": F.avg(historical_views / F.col("volume")).over(
                Window.partitionBy("clock")
            ),
        }
    )
    trend_ratio = F.when(
        F.col("day") >= -RECENT_DAYS, F.col("volume") / F.col("usual_volume")
    )
    global_medians = baseline_df.agg(
        F.struct(
            F.median(trend_ratio).alias("trend"), F.median("volume").alias("volume")
        )
    ).scalar()
    forecast = (
        F.coalesce("usual_volume", global_medians["volume"])
        * F.coalesce(global_medians["trend"], F.lit(1.0))
        * F.col("usual_share")
    )
    return baseline_df.filter(F.col("hour") >= 0).select(
        "hour", "views", F.zeroifnull(forecast).alias("forecast")
    )


def evaluate_forecast(forecast_df: DataFrame, hourly_df: DataFrame) -> dict[str, float]:
    """Return the mean absolute error of the forecast and of a previous-week mean baseline."""
    last_week_df = hourly_df.filter(F.col("hour").between(-HOURS_PER_WEEK, -1))
    errors_df = forecast_df.select(
        F.abs(F.col("views") - F.col("forecast")).alias("forecast_error"),
        F.abs(F.col("views") - last_week_df.agg(F.avg("views")).scalar()).alias(
            "flat_error"
        ),
    )
    return (
        errors_df.agg(*(F.avg(column).alias(column) for column in errors_df.columns))
        .first()
        .asDict()
    )


def run_traffic_forecast(
    raw: DataFrame, start: datetime, history_weeks: int = 8
) -> DataFrame:
    """Return hourly ``actual`` and ``forecast`` page views for the week beginning at ``start``."""
    hourly_df = checkpointed(hourly_views(raw, start, history_weeks))
    forecast_df = checkpointed(forecast_hourly_views(hourly_df))
    log.info("Traffic forecast: %s", evaluate_forecast(forecast_df, hourly_df))
    hour_start = F.timestamp_micros(
        F.unix_micros(F.lit(start)) + F.col("hour") * to_micros(HOUR)
    )
    return forecast_df.select(
        hour_start.alias("hour_start"), F.col("views").alias("actual"), "forecast"
    )
