"""Queries that derive user, product and session tables from events, and enrich events."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import entities
from footfall.queries.sql_parts import EVENTS
from footfall.sources.tables import event_log, read_table


def _latest_non_null_sql(field: str) -> str:
    return f"""first({field} ORDER BY timestamp DESC NULLS LAST, {field} DESC)
        FILTER ({field} IS NOT NULL) AS {field}"""


def users_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with the latest non-null country."""
    return entities.users_table(event_log(spark, data_dir))


USERS_TABLE_SQL = f"""
    SELECT user_id, {_latest_non_null_sql("country")}
    FROM {EVENTS} WHERE user_id IS NOT NULL GROUP BY ALL"""


def products_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product with the latest non-null value of each attribute."""
    return entities.products_table(event_log(spark, data_dir))


PRODUCTS_TABLE_SQL = f"""
    SELECT product_id,
        {_latest_non_null_sql("product_name")}, {_latest_non_null_sql("category")}, {_latest_non_null_sql("price")}
    FROM {EVENTS}
    WHERE event_type IN ('product_view', 'cart_event') AND product_id IS NOT NULL GROUP BY ALL"""


def sessions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its user ID, start time and end time."""
    return entities.sessions_table(event_log(spark, data_dir))


SESSIONS_TABLE_SQL = f"""
    SELECT session_id,
        first(user_id ORDER BY timestamp NULLS LAST, user_id) FILTER (user_id IS NOT NULL)
            AS user_id,
        min(timestamp) AS start_time, max(timestamp) AS end_time
    FROM {EVENTS} WHERE session_id IS NOT NULL GROUP BY session_id"""


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich events with the user's registered country and product catalog attributes."""
    return entities.enrich_events(
        event_log(spark, data_dir),
        read_table(spark, data_dir, "shoppers"),
        read_table(spark, data_dir, "product_catalog"),
    )


ENRICH_EVENTS_SQL = """
    SELECT events.*, shoppers.country AS user_country, listed.product_name AS catalog_name,
        listed.category AS catalog_category, listed.price AS catalog_price
    FROM event_log AS events
    LEFT JOIN shoppers ON shoppers.user_id = if(event_type = 'page_view', events.user_id, NULL)
    LEFT JOIN product_catalog AS listed ON listed.product_id
        = if(event_type IN ('product_view', 'cart_event'), events.product_id, NULL)"""


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of user IDs linked by shared sessions."""
    return entities.linked_user_groups(event_log(spark, data_dir))


LINKED_USER_GROUPS_SQL = """
    WITH RECURSIVE members AS (
        SELECT DISTINCT session_id, user_id FROM event_log WHERE user_id IS NOT NULL),
    links AS MATERIALIZED (
        SELECT DISTINCT a.user_id AS reached, b.user_id AS neighbour
        FROM members AS a JOIN members AS b USING (session_id)),
    closure AS (
        SELECT user_id, user_id AS reached FROM members
        UNION SELECT user_id, neighbour FROM closure JOIN links USING (reached))
    SELECT user_id, min(reached) AS group_id, count(*) AS group_size FROM closure GROUP BY ALL"""
