"""Queries on the live collector feed, whose events include an ingestion timestamp."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import timeliness
from footfall.queries.sql_parts import timestamp_sql
from footfall.sources.tables import read_table

_DELAYS = f"""(
    SELECT session_id, make_timestamp(epoch_us(received_at))::DATE AS received_date,
        (epoch_us(received_at) - epoch_us({timestamp_sql("timestamp")})) / 1e6 AS delay
    FROM event_feed)"""


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late events per ingestion date at delay thresholds from one minute to one day."""
    return timeliness.lateness_profile(read_table(spark, data_dir, "event_feed"))


FEED_LATENESS_PROFILE_SQL = f"""
    SELECT received_date, count(*) AS receipts,
        count(*) FILTER (delay IS NULL) AS untimed, count(*) FILTER (delay < -60) AS ahead,
        count(*) FILTER (delay > 60) AS over_1m, count(*) FILTER (delay > 900) AS over_15m,
        count(*) FILTER (delay > 3600) AS over_60m, count(*) FILTER (delay > 14400) AS over_240m,
        count(*) FILTER (delay > 86400) AS over_1440m
    FROM {_DELAYS} GROUP BY ALL"""


def clock_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions whose median skew between event and ingestion time exceeds one minute."""
    return timeliness.clock_skew_report(read_table(spark, data_dir, "event_feed"))


CLOCK_SKEW_REPORT_SQL = f"""
    SELECT session_id, count(delay) AS receipts,
        floor(min(delay))::BIGINT AS min_delay_seconds,
        floor(max(delay))::BIGINT AS max_delay_seconds,
        median(floor(delay)) AS median_delay_seconds,
        if(median_delay_seconds < 0, 'ahead', 'behind') AS clock
    FROM {_DELAYS} WHERE session_id IS NOT NULL
    GROUP BY session_id HAVING abs(median_delay_seconds) > 60"""
