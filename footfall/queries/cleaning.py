"""Event log queries for individual cleaning steps, full cleaning profiles and data quality."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics import quality
from footfall.operators import cleaners, cleaning, scaling
from footfall.queries.sql_parts import (
    DISTINCT_EVENTS,
    EVENTS,
    KNOWN_TYPES,
    NUMERIC_CASTS,
    integer_sql,
    normalize_text_sql,
    double_sql,
    timestamp_sql,
)
from footfall.schema import DWELL, PAGE_VIEW, PRODUCT_VIEW
from footfall.sources.tables import event_log, read_table


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events that were delivered more than once."""
    return cleaning.dedup_events(event_log(spark, data_dir))


DEDUP_EVENTS_SQL = "SELECT DISTINCT * FROM event_log"


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's timestamp."""
    return cleaning.parse_timestamps(event_log(spark, data_dir))


PARSE_TIMESTAMPS_SQL = (
    f"SELECT * REPLACE ({timestamp_sql('timestamp')} AS timestamp) FROM event_log"
)


def add_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's timestamp and add its UTC date."""
    return cleaning.add_event_date(parse_timestamps(spark, data_dir))


ADD_EVENT_DATE_SQL = (
    f"SELECT *, timestamp::DATE AS event_date FROM ({PARSE_TIMESTAMPS_SQL})"
)


def cast_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each event's numeric fields."""
    return cleaning.cast_numerics(event_log(spark, data_dir))


CAST_NUMERICS_SQL = f"SELECT * REPLACE ({NUMERIC_CASTS}) FROM event_log"


def cast_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each event's timestamp and numeric fields and add its UTC date."""
    return cleaning.cast_events(event_log(spark, data_dir))


CAST_EVENTS_SQL = f"SELECT *, timestamp::DATE AS event_date FROM {EVENTS}"


def split_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each event of a known type with its destination table in ``table_name``."""
    tables = cleaning.split_by_type(event_log(spark, data_dir))
    tagged_tables = (
        df.withColumn("table_name", F.lit(name)) for name, df in tables.items()
    )
    return reduce(DataFrame.union, tagged_tables)


SPLIT_BY_TYPE_SQL = f"""
    SELECT *, event_type AS table_name FROM event_log WHERE event_type IN {KNOWN_TYPES}"""


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw page views that have all their critical fields."""
    views = cleaning.filter_by_type(event_log(spark, data_dir), PAGE_VIEW)
    return cleaning.drop_incomplete(views, cleaners.CRITICAL_FIELDS[PAGE_VIEW])


_IS_COMPLETE_VIEW = """event_type = 'page_view'
    AND page_url IS NOT NULL AND page_type IS NOT NULL AND timestamp IS NOT NULL"""

DROP_INCOMPLETE_SQL = f"SELECT * FROM event_log WHERE {_IS_COMPLETE_VIEW}"


def fill_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing categorical values with the wide profile's defaults."""
    return cleaning.fill_categories(event_log(spark, data_dir), cleaners.WIDE_DEFAULTS)


_FILLED_LABELS = """
    coalesce(country, 'unknown') AS country, coalesce(device_type, 'unknown') AS device_type,
    coalesce(referrer, 'direct') AS referrer, coalesce(page_type, 'unknown') AS page_type"""

FILL_CATEGORIES_SQL = f"SELECT * REPLACE ({_FILLED_LABELS}) FROM event_log"


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numeric fields and fill missing dwell time and price with zero."""
    return cleaning.fill_zero(cast_numerics(spark, data_dir))


_FILLED_NUMBERS = """
    coalesce(time_on_page_seconds, 0) AS time_on_page_seconds, coalesce(price, 0) AS price"""

FILL_ZERO_SQL = f"SELECT * REPLACE ({_FILLED_NUMBERS}) FROM ({CAST_NUMERICS_SQL})"


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing dwell time in product views with their mean dwell time."""
    views = cleaning.filter_by_type(cast_numerics(spark, data_dir), PRODUCT_VIEW)
    return cleaning.impute_mean(views, DWELL)


IMPUTE_MEAN_SQL = f"""
    SELECT * REPLACE (
        coalesce(time_on_page_seconds, avg(time_on_page_seconds) OVER ()) AS time_on_page_seconds)
    FROM ({CAST_NUMERICS_SQL}) WHERE event_type = 'product_view'"""

_LOWER_CASE = (
    "page_type",
    "device_type",
    "referrer",
    "category",
    "element_type",
    "action",
    "query",
)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim categorical fields and queries, uppercasing country and lowercasing the rest."""
    return cleaning.normalize_text(
        event_log(spark, data_dir), _LOWER_CASE, upper=["country"]
    )


NORMALIZE_TEXT_SQL = f"""
    SELECT * REPLACE (
        {", ".join(f"{normalize_text_sql(field)} AS {field}" for field in _LOWER_CASE)},
        upper(trim(country, ' ')) AS country)
    FROM event_log"""


def zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time z-scores for page views using their mean and standard deviation."""
    views = cleaning.filter_by_type(cast_numerics(spark, data_dir), PAGE_VIEW)
    return scaling.zscore(views, DWELL, "time_zscore")


_TIME_ZSCORE = """(time_on_page_seconds - avg(time_on_page_seconds) OVER ())
    / nullif(stddev_samp(time_on_page_seconds) OVER (), 0) AS time_zscore"""

ZSCORE_SQL = f"SELECT *, {_TIME_ZSCORE} FROM ({CAST_NUMERICS_SQL}) WHERE event_type = 'page_view'"


def zscore_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of zero-filled dwell time for all events using page-view statistics."""
    events = fill_zero(spark, data_dir)
    return scaling.zscore_guarded(
        events, DWELL, "time_z", cleaning.filter_by_type(events, PAGE_VIEW)
    )


_OF_VIEWS = "(time_on_page_seconds) FILTER (event_type = 'page_view') OVER ()"
_TIME_Z = f"""(time_on_page_seconds - coalesce(avg{_OF_VIEWS}, 0))
    / coalesce(nullif(stddev_samp{_OF_VIEWS}, 0), 1) AS time_z"""

ZSCORE_GUARDED_SQL = f"SELECT *, {_TIME_Z} FROM ({FILL_ZERO_SQL})"


def minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale prices across product views."""
    views = cleaning.filter_by_type(cast_numerics(spark, data_dir), PRODUCT_VIEW)
    return scaling.minmax(views, "price", "price_norm")


_PRICE_NORM = """(price - min(price) OVER ())
    / nullif(max(price) OVER () - min(price) OVER (), 0) AS price_norm"""

MINMAX_SQL = f"SELECT *, {_PRICE_NORM} FROM ({CAST_NUMERICS_SQL}) WHERE event_type = 'product_view'"


def minmax_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale zero-filled prices across all events."""
    return scaling.minmax_guarded(fill_zero(spark, data_dir), "price", "price_norm")


_GUARDED_PRICE_NORM = """(price - min(price) OVER ())
    / coalesce(nullif(coalesce(nullif(max(price) OVER (), 0), 1) - min(price) OVER (), 0), 1)
    AS price_norm"""

MINMAX_GUARDED_SQL = f"SELECT *, {_GUARDED_PRICE_NORM} FROM ({FILL_ZERO_SQL})"


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all events as one wide table."""
    return cleaners.clean_events(event_log(spark, data_dir))


FILLED_EVENTS = (
    f"(SELECT * REPLACE ({_FILLED_LABELS}, {_FILLED_NUMBERS}) FROM {DISTINCT_EVENTS})"
)

CLEAN_EVENTS_SQL = f"SELECT *, {_TIME_Z}, {_GUARDED_PRICE_NORM} FROM {FILLED_EVENTS}"


def clean_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned page-view table."""
    return cleaners.clean_page_views(event_log(spark, data_dir))


_WHO_AND_WHEN = "user_id, session_id, timestamp, timestamp::DATE AS event_date"

CLEAN_PAGE_VIEWS_SQL = f"""
    WITH complete AS (
        SELECT * REPLACE ({timestamp_sql("timestamp")} AS timestamp, {NUMERIC_CASTS})
        FROM (SELECT DISTINCT * FROM event_log WHERE {_IS_COMPLETE_VIEW})),
    filled AS (
        SELECT DISTINCT * REPLACE (
            coalesce(time_on_page_seconds, trunc(avg(time_on_page_seconds) OVER ()))
                AS time_on_page_seconds,
            coalesce(country, 'UNKNOWN') AS country, coalesce(referrer, 'DIRECT') AS referrer,
            coalesce({normalize_text_sql("device_type")}, 'unknown') AS device_type,
            {normalize_text_sql("page_type")} AS page_type)
        FROM complete)
    SELECT {_WHO_AND_WHEN}, page_url, page_type, time_on_page_seconds,
        {normalize_text_sql("referrer")} AS referrer, device_type, upper(trim(country, ' ')) AS country,
        {_TIME_ZSCORE}
    FROM filled"""


def clean_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned product-view table."""
    return cleaners.clean_product_views(event_log(spark, data_dir))


CLEAN_PRODUCT_VIEWS_SQL = f"""
    SELECT {_WHO_AND_WHEN}, product_id, product_name, category, price, time_on_page_seconds,
        {_PRICE_NORM}
    FROM (
        SELECT DISTINCT * REPLACE (
            {normalize_text_sql("category")} AS category,
            coalesce(time_on_page_seconds, avg(time_on_page_seconds) OVER ())
                AS time_on_page_seconds)
        FROM (
            SELECT * REPLACE ({timestamp_sql("timestamp")} AS timestamp, {NUMERIC_CASTS})
            FROM (SELECT DISTINCT * FROM event_log)
            WHERE event_type = 'product_view'
                AND product_id IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL))"""


def clean_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned click table."""
    return cleaners.clean_clicks(event_log(spark, data_dir))


CLEAN_CLICKS_SQL = f"""
    SELECT {_WHO_AND_WHEN}, page_url, element_id, element_type, x_position, y_position
    FROM (
        SELECT DISTINCT * REPLACE (
            {timestamp_sql("timestamp")} AS timestamp, {NUMERIC_CASTS}, {normalize_text_sql("element_type")} AS element_type)
        FROM event_log
        WHERE event_type = 'click'
            AND x_position IS NOT NULL AND y_position IS NOT NULL AND element_id IS NOT NULL)"""


def clean_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned search table."""
    return cleaners.clean_searches(event_log(spark, data_dir))


CLEAN_SEARCHES_SQL = f"""
    SELECT {_WHO_AND_WHEN}, query, results_count
    FROM (
        SELECT DISTINCT * REPLACE ({normalize_text_sql("query")} AS query)
        FROM {EVENTS} WHERE event_type = 'search' AND query IS NOT NULL)"""


def clean_cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned cart-event table."""
    return cleaners.clean_cart_events(event_log(spark, data_dir))


CLEAN_CART_EVENTS_SQL = f"""
    SELECT {_WHO_AND_WHEN}, product_id, product_name, category, price, action
    FROM (
        SELECT DISTINCT * REPLACE ({normalize_text_sql("action")} AS action)
        FROM {EVENTS}
        WHERE event_type = 'cart_event' AND product_id IS NOT NULL AND action IS NOT NULL)"""


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw field per event type."""
    return quality.field_quality_profile(event_log(spark, data_dir))


FIELD_QUALITY_PROFILE_SQL = f"""
    SELECT event_type, field, count(*) AS row_count,
        count(*) FILTER (value IS NULL) AS null_count,
        count(*) FILTER (trim(value, ' ') = '') AS blank_count,
        count(value) FILTER (CASE
            WHEN field = 'timestamp' THEN {timestamp_sql("value")} IS NULL
            WHEN field IN ('time_on_page_seconds', 'price') THEN {double_sql("value")} IS NULL
            WHEN field IN ('x_position', 'y_position', 'results_count')
                THEN {integer_sql("value")} IS NULL END) AS unreadable_count,
        count(DISTINCT value) AS distinct_count, max(length(value))::INTEGER AS max_length
    FROM event_log UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE event_type)))
    GROUP BY ALL"""


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List user and product IDs in events or purchases that are missing from the master tables."""
    source_tables = {
        name: read_table(spark, data_dir, name) for name in ("event_log", "purchases")
    }
    master_tables = {
        "user_id": read_table(spark, data_dir, "shoppers"),
        "product_id": read_table(spark, data_dir, "product_catalog"),
    }
    return quality.foreign_key_audit(source_tables, master_tables)


FOREIGN_KEY_AUDIT_SQL = """
    WITH used AS (
        SELECT 'event_log' AS source_table, user_id, product_id FROM event_log
        UNION ALL SELECT 'purchases', user_id, product_id FROM purchases)
    SELECT source_table, 'user_id' AS field, user_id AS missing_id, count(*) AS row_count
    FROM used ANTI JOIN shoppers USING (user_id) WHERE user_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT source_table, 'product_id', product_id, count(*)
    FROM used ANTI JOIN product_catalog USING (product_id) WHERE product_id IS NOT NULL
    GROUP BY ALL"""
