"""Queries on products, carts and purchases."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import products, sales
from footfall.operators.cleaners import clean_cart_events, clean_product_views
from footfall.operators.cleaning import dedup_events
from footfall.queries.cleaning import CLEAN_CART_EVENTS_SQL, CLEAN_PRODUCT_VIEWS_SQL
from footfall.queries.sql_parts import EVENTS, normalize_text_sql
from footfall.sources.tables import event_log, read_table

_COMPLETED = f"""(
    SELECT * REPLACE (timezone('UTC', timestamp) AS timestamp)
    FROM purchases WHERE {normalize_text_sql("status")} = 'completed')"""


def product_gap_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare views with cart activity for each product ID."""
    return products.product_gap_by_id(dedup_events(event_log(spark, data_dir)))


PRODUCT_GAP_BY_ID_SQL = """
    WITH events AS (SELECT DISTINCT * FROM event_log),
    viewed AS (
        SELECT product_id, count(*) AS n FROM events WHERE event_type = 'product_view'
        GROUP BY ALL),
    carted AS (
        SELECT product_id, count(*) AS n FROM events WHERE event_type = 'cart_event' GROUP BY ALL)
    SELECT product_id, coalesce(viewed.n, 0) AS views, coalesce(carted.n, 0) AS carts,
        views - carts AS gap
    FROM viewed FULL JOIN carted USING (product_id)"""


def product_gap_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare views with cart adds for each viewed product name."""
    raw_events = event_log(spark, data_dir)
    return products.product_gap_by_name(
        clean_product_views(raw_events), clean_cart_events(raw_events)
    )


PRODUCT_GAP_BY_NAME_SQL = f"""
    WITH viewed AS (
        SELECT product_name, count(*) AS views FROM ({CLEAN_PRODUCT_VIEWS_SQL}) GROUP BY ALL),
    added AS (
        SELECT product_name, count(*) AS n FROM ({CLEAN_CART_EVENTS_SQL}) WHERE action = 'add'
        GROUP BY ALL)
    SELECT product_name, views, coalesce(n, 0) AS adds, views - adds AS gap
    FROM viewed LEFT JOIN added USING (product_name)"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history from the prices observed in product views."""
    return products.product_price_history(event_log(spark, data_dir))


PRODUCT_PRICE_HISTORY_SQL = f"""
    WITH shown AS (
        SELECT product_id, timestamp, max(price) AS price FROM {EVENTS}
        WHERE event_type = 'product_view' AND product_id IS NOT NULL AND timestamp IS NOT NULL
            AND price >= 0
        GROUP BY ALL),
    changes AS (
        SELECT * FROM shown
        QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY timestamp))
    SELECT product_id, timestamp AS valid_from,
        lead(timestamp) OVER (PARTITION BY product_id ORDER BY timestamp) AS valid_to, price
    FROM changes"""


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products viewed in the same sessions."""
    return products.co_viewed_products(event_log(spark, data_dir))


PRODUCTS_VIEWED_TOGETHER_SQL = """
    WITH viewed AS (
        SELECT session_id, product_id, count(*) OVER (PARTITION BY product_id) AS support
        FROM event_log
        WHERE event_type = 'product_view' AND session_id IS NOT NULL AND product_id IS NOT NULL
        GROUP BY session_id, product_id)
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS sessions,
        count(*) * (SELECT count(DISTINCT session_id) FROM viewed) / min(a.support * b.support)
            AS lift
    FROM viewed AS a JOIN viewed AS b USING (session_id)
    WHERE a.product_id < b.product_id GROUP BY product_a, product_b HAVING count(*) >= 2"""


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products that were left in a cart and not purchased within 24 hours."""
    cart_events = clean_cart_events(event_log(spark, data_dir))
    return sales.cart_abandonment(cart_events, read_table(spark, data_dir, "purchases"))


CART_ABANDONMENT_SQL = f"""
    WITH latest AS (
        SELECT * FROM ({CLEAN_CART_EVENTS_SQL})
        WHERE session_id IS NOT NULL AND timestamp IS NOT NULL AND action IN ('add', 'remove')
        QUALIFY row_number() OVER (PARTITION BY session_id, product_id
            ORDER BY timestamp DESC, action DESC, user_id NULLS LAST) = 1)
    SELECT session_id, product_id, user_id, timestamp AS added_at FROM latest
    WHERE action = 'add' AND NOT EXISTS (
        SELECT 1 FROM {_COMPLETED} AS bought
        WHERE bought.user_id = latest.user_id AND bought.product_id = latest.product_id
            AND bought.timestamp
                BETWEEN latest.timestamp AND latest.timestamp + INTERVAL 24 HOURS)"""


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each completed purchase to the last non-direct traffic source before it."""
    purchases = read_table(spark, data_dir, "purchases")
    return sales.purchase_attribution(purchases, event_log(spark, data_dir))


PURCHASE_ATTRIBUTION_SQL = f"""
    WITH touches AS (
        SELECT user_id, timestamp AS touched_at, {normalize_text_sql("referrer")} AS source FROM {EVENTS}
        WHERE event_type = 'page_view' AND source NOT IN ('', 'direct'))
    SELECT transaction_id, coalesce(source, 'direct') AS channel, touched_at
    FROM {_COMPLETED} AS bought
    LEFT JOIN touches ON touches.user_id = bought.user_id
        AND touched_at BETWEEN timestamp - INTERVAL 168 HOURS AND timestamp
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY touched_at DESC, source) = 1"""


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per category using prices as of the purchase time."""
    return sales.category_revenue(
        read_table(spark, data_dir, "purchases"),
        event_log(spark, data_dir),
        read_table(spark, data_dir, "product_catalog"),
    )


CATEGORY_REVENUE_SQL = f"""
    SELECT timestamp::DATE AS purchase_date, coalesce({normalize_text_sql("category")}, 'unknown') AS category,
        count(*) AS units, count(*) - count(coalesce(shown.price, listed.price)) AS unpriced,
        sum(coalesce(shown.price, listed.price, 0)) AS revenue
    FROM {_COMPLETED} AS bought
    LEFT JOIN ({PRODUCT_PRICE_HISTORY_SQL}) AS shown ON shown.product_id = bought.product_id
        AND valid_from <= timestamp AND timestamp < coalesce(valid_to, 'infinity')
    LEFT JOIN product_catalog AS listed ON listed.product_id = bought.product_id
    WHERE timestamp IS NOT NULL GROUP BY ALL"""
