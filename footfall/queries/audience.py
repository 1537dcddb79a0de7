"""Queries on traffic, funnels and user activity patterns."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import audience, funnels
from footfall.operators.cleaners import TYPED_CLEANERS
from footfall.queries.cleaning import (
    CLEAN_CART_EVENTS_SQL,
    CLEAN_PAGE_VIEWS_SQL,
    CLEAN_PRODUCT_VIEWS_SQL,
)
from footfall.queries.sql_parts import DISTINCT_EVENTS, EVENTS, normalize_text_sql
from footfall.sources.tables import event_log

_USER_EVENTS = f"""(
    SELECT user_id, timestamp FROM {DISTINCT_EVENTS}
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL)"""


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw events of each type."""
    return audience.event_type_counts(event_log(spark, data_dir))


EVENT_TYPE_COUNTS_SQL = (
    "SELECT event_type, count(*) AS count FROM event_log GROUP BY ALL"
)


def funnel_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per event type."""
    return funnels.funnel_by_event_type(event_log(spark, data_dir))


FUNNEL_BY_EVENT_TYPE_SQL = """
    SELECT event_type, count(DISTINCT user_id) AS users FROM event_log GROUP BY ALL"""


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per stage: cleaned page views, product views and cart events."""
    raw_events = event_log(spark, data_dir)
    stages = {
        stage: TYPED_CLEANERS[stage](raw_events) for stage in funnels.FUNNEL_STAGES
    }
    return funnels.count_users_by_stage(stages)


FUNNEL_STAGES_SQL = f"""
    SELECT 'page_view' AS stage, count(DISTINCT [user_id]) AS users FROM ({CLEAN_PAGE_VIEWS_SQL})
    UNION ALL SELECT 'product_view', count(DISTINCT [user_id]) FROM ({CLEAN_PRODUCT_VIEWS_SQL})
    UNION ALL SELECT 'cart_event', count(DISTINCT [user_id]) FROM ({CLEAN_CART_EVENTS_SQL})"""


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each of the four checkout funnel steps in order."""
    return funnels.checkout_funnel(event_log(spark, data_dir))


def _funnel_step_sql(previous: str, condition: str) -> str:
    return f"""(
        SELECT session_id, min(timestamp) AS reached FROM events JOIN {previous} USING (session_id)
        WHERE timestamp >= {previous}.reached AND {condition} GROUP BY session_id)"""


ORDERED_FUNNEL_SQL = f"""
    WITH events AS (
        SELECT * REPLACE ({normalize_text_sql("action")} AS action, {normalize_text_sql("page_type")} AS page_type)
        FROM {EVENTS} WHERE session_id IS NOT NULL AND timestamp IS NOT NULL),
    viewed AS (
        SELECT session_id, min(timestamp) AS reached FROM events WHERE event_type = 'page_view'
        GROUP BY session_id),
    looked AS {_funnel_step_sql("viewed", "event_type = 'product_view'")},
    added AS {_funnel_step_sql("looked", "event_type = 'cart_event' AND action = 'add'")},
    checked_out AS {_funnel_step_sql("added", "event_type = 'page_view' AND page_type = 'checkout'")}
    SELECT *, sessions / nullif(lag(sessions) OVER (ORDER BY step), 0) AS conversion
    FROM (
        SELECT 1 AS step, 'page_view' AS stage, count(*) AS sessions FROM viewed
        UNION ALL SELECT 2, 'product_view', count(*) FROM looked
        UNION ALL SELECT 3, 'cart_add', count(*) FROM added
        UNION ALL SELECT 4, 'checkout', count(*) FROM checked_out)"""


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity gaps of over 30 minutes."""
    return audience.inactivity_sessions(event_log(spark, data_dir))


INACTIVITY_SESSIONS_SQL = f"""
    WITH marked AS (
        SELECT *, coalesce(timestamp > INTERVAL 30 MINUTES
            + lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp), true) AS begins
        FROM {_USER_EVENTS}),
    numbered AS (
        SELECT *, count(*) FILTER (begins) OVER (PARTITION BY user_id ORDER BY timestamp)::INTEGER
            AS visit_no
        FROM marked)
    SELECT user_id, visit_no, min(timestamp) AS start_time, max(timestamp) AS end_time,
        count(*) AS events
    FROM numbered GROUP BY ALL"""


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, daily, 7-day and 28-day active users for each date."""
    return audience.active_users_rolling(event_log(spark, data_dir))


ACTIVE_USERS_ROLLING_SQL = f"""
    WITH days AS (
        SELECT DISTINCT user_id, timestamp::DATE AS day,
            min(timestamp::DATE) OVER (PARTITION BY user_id) AS first_day
        FROM {_USER_EVENTS})
    SELECT event_date,
        count(DISTINCT user_id) FILTER (first_day = event_date) AS new_users,
        count(DISTINCT user_id) FILTER (day = event_date) AS users_1d,
        count(DISTINCT user_id) FILTER (day > event_date - 7) AS users_7d,
        count(DISTINCT user_id) AS users_28d
    FROM (SELECT DISTINCT day AS event_date FROM days)
    JOIN days ON day BETWEEN event_date - 27 AND event_date
    GROUP BY ALL"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by week for each weekly cohort of new users."""
    return audience.weekly_retention(event_log(spark, data_dir))


WEEKLY_RETENTION_SQL = f"""
    WITH weeks AS (
        SELECT user_id, date_trunc('week', timestamp)::DATE AS week,
            min(week) OVER (PARTITION BY user_id) AS cohort_week
        FROM {_USER_EVENTS}),
    cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS size FROM weeks GROUP BY ALL)
    SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_no,
        count(DISTINCT user_id) AS users, users / min(size) AS retention
    FROM weeks JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week"""


def burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users who send 20 or more events within one minute."""
    return audience.burst_users(event_log(spark, data_dir))


BURST_USERS_SQL = f"""
    SELECT user_id, max(rate) AS peak_events,
        first(timestamp ORDER BY rate DESC, timestamp) AS peak_at, count(*) AS events
    FROM (
        SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(timestamp)
            RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS rate
        FROM {_USER_EVENTS})
    GROUP BY user_id HAVING peak_events >= 20"""
