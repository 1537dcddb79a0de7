"""Queries for dwell time, bounce rate, click and search metrics."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import engagement, interactions
from footfall.operators.cleaners import (
    clean_clicks,
    clean_events,
    clean_page_views,
    clean_searches,
    fill_events,
)
from footfall.operators.cleaning import filter_by_type, timed
from footfall.queries.cleaning import (
    CLEAN_CLICKS_SQL,
    CLEAN_EVENTS_SQL,
    CLEAN_PAGE_VIEWS_SQL,
    CLEAN_SEARCHES_SQL,
    FILLED_EVENTS,
)
from footfall.queries.sql_parts import DISTINCT_VIEWS, EVENTS, normalize_text_sql
from footfall.schema import PAGE_VIEW, PRODUCT_VIEW
from footfall.sources.tables import event_log


def _page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_events(filter_by_type(event_log(spark, data_dir), PAGE_VIEW))


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 pages by mean dwell time."""
    return engagement.top_pages(_page_views(spark, data_dir))


TOP_PAGES_SQL = f"""
    SELECT page_url, avg(time_on_page_seconds) AS avg_time
    FROM {FILLED_EVENTS} WHERE event_type = 'page_view' AND page_url IS NOT NULL
    GROUP BY ALL ORDER BY avg_time DESC, page_url LIMIT 20"""


def device_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean dwell time by device type and country."""
    return engagement.device_country(_page_views(spark, data_dir))


DEVICE_COUNTRY_SQL = f"""
    SELECT device_type, country, avg(time_on_page_seconds) AS avg_time
    FROM {FILLED_EVENTS} WHERE event_type = 'page_view' GROUP BY ALL"""


def bounce_rate_by_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of single-page sessions by entry page type."""
    return engagement.bounce_rate_by_entry(_page_views(spark, data_dir))


BOUNCE_RATE_BY_ENTRY_SQL = f"""
    SELECT page_type, avg((views = 1)::INTEGER) AS bounce_rate
    FROM (
        SELECT count(*) AS views,
            first(page_type ORDER BY timestamp NULLS FIRST, page_url NULLS FIRST, page_type)
                AS page_type
        FROM {FILLED_EVENTS} WHERE event_type = 'page_view' GROUP BY session_id)
    GROUP BY ALL"""


def bounce_rate_by_page_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each page type, compute the fraction of its sessions that viewed it exactly once."""
    return engagement.bounce_rate_by_page_type(
        clean_page_views(event_log(spark, data_dir))
    )


BOUNCE_RATE_BY_PAGE_TYPE_SQL = f"""
    SELECT page_type, avg((views = 1)::INTEGER) AS bounce_rate
    FROM (
        SELECT session_id, page_type, count(*) AS views FROM ({CLEAN_PAGE_VIEWS_SQL}) GROUP BY ALL)
    GROUP BY ALL"""


def dwell_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page views whose dwell time is over three standard deviations from the mean."""
    return engagement.dwell_anomalies(
        filter_by_type(clean_events(event_log(spark, data_dir)), PAGE_VIEW)
    )


DWELL_ANOMALIES_SQL = f"""
    SELECT * FROM ({CLEAN_EVENTS_SQL}) WHERE event_type = 'page_view' AND abs(time_z) > 3"""


def dwell_outliers_by_page_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect dwell time outliers within each page type using the modified z-score."""
    return engagement.dwell_outliers_by_page_type(event_log(spark, data_dir))


DWELL_OUTLIERS_BY_PAGE_TYPE_SQL = f"""
    WITH views AS (
        SELECT session_id, timestamp, page_url, {normalize_text_sql("page_type")} AS page_type,
            time_on_page_seconds AS dwell
        FROM {DISTINCT_VIEWS} WHERE page_type IS NOT NULL AND dwell IS NOT NULL),
    centred AS (SELECT *, dwell - median(dwell) OVER (PARTITION BY page_type) AS excess FROM views)
    SELECT * EXCLUDE excess,
        0.6745 * excess / nullif(median(abs(excess)) OVER (PARTITION BY page_type), 0) AS score
    FROM centred QUALIFY abs(score) > 3.5"""


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, sessions and dwell time over a cube of device, country and referrer."""
    return engagement.engagement_cube(clean_page_views(event_log(spark, data_dir)))


ENGAGEMENT_CUBE_SQL = f"""
    SELECT device_type, country, referrer, count(*) AS page_views,
        count(DISTINCT session_id) AS sessions, avg(time_on_page_seconds) AS avg_time
    FROM ({CLEAN_PAGE_VIEWS_SQL})
    GROUP BY CUBE (device_type, country, referrer) HAVING count(*) > 0"""


def click_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks in each 60-pixel cell of each page."""
    return interactions.click_heatmap(clean_clicks(event_log(spark, data_dir)))


CLICK_HEATMAP_SQL = f"""
    SELECT page_url, x_position // 60 AS cell_x, y_position // 60 AS cell_y,
        count(*) AS click_count, count(*) / sum(count(*)) OVER (PARTITION BY page_url) AS share
    FROM ({CLEAN_CLICKS_SQL})
    WHERE page_url IS NOT NULL AND x_position BETWEEN 0 AND 1920 AND y_position BETWEEN 0 AND 1080
    GROUP BY page_url, cell_x, cell_y"""


def element_clicks_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks by element and by the device type of the preceding page view."""
    raw_events = event_log(spark, data_dir)
    return interactions.element_clicks_by_device(
        clean_clicks(raw_events), clean_page_views(raw_events)
    )


ELEMENT_CLICKS_BY_DEVICE_SQL = f"""
    WITH views AS ({CLEAN_PAGE_VIEWS_SQL}),
    placed AS (
        SELECT element_id, user_id, coalesce((
            SELECT device_type FROM views
            WHERE views.session_id = clicks.session_id AND views.timestamp <= clicks.timestamp
            ORDER BY views.timestamp DESC, device_type LIMIT 1), 'unknown') AS device_type
        FROM ({CLEAN_CLICKS_SQL}) AS clicks)
    SELECT element_id, device_type, count(*) AS click_count, count(DISTINCT user_id) AS users
    FROM placed GROUP BY ALL"""


def search_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report search volume, zero-result searches and conversions to a product view per term."""
    raw_events = event_log(spark, data_dir)
    return interactions.search_term_report(
        clean_searches(raw_events), timed(filter_by_type(raw_events, PRODUCT_VIEW))
    )


SEARCH_TERM_REPORT_SQL = f"""
    WITH flagged AS (
        SELECT *, EXISTS (
            SELECT 1 FROM {EVENTS} AS views
            WHERE views.event_type = 'product_view' AND views.session_id = searches.session_id
                AND views.timestamp
                    BETWEEN searches.timestamp AND searches.timestamp + INTERVAL 300 SECONDS
        ) AS is_followed
        FROM ({CLEAN_SEARCHES_SQL}) AS searches)
    SELECT query, count(*) AS searches, count(DISTINCT user_id) AS users,
        count(*) FILTER (results_count = 0) AS zero_results, avg(results_count) AS avg_results,
        count(*) FILTER (is_followed) AS followed
    FROM flagged GROUP BY ALL"""


def failed_search_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search term that never returns results, suggest the closest spelling that does."""
    return interactions.failed_search_corrections(
        clean_searches(event_log(spark, data_dir))
    )
