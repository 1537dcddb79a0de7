"""Queries that run a publishing job directly on the source tables and return its output."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import entity_model, incremental
from footfall.jobs.metrics import run_landing_to_metrics
from footfall.plans.scorecard import WIDE_LAYOUT, build_scorecard
from footfall.queries import audience, cleaning, commerce, engagement, navigation
from footfall.queries.entities import (
    PRODUCTS_TABLE_SQL,
    SESSIONS_TABLE_SQL,
    USERS_TABLE_SQL,
)
from footfall.queries.sql_parts import FIELDS
from footfall.queries.validation import ACCEPTED_EVENTS
from footfall.session import new_scratch_path
from footfall.sinks import metrics
from footfall.sinks.batches import BatchStore
from footfall.sinks.tables import read_written_tables
from footfall.sources.tables import event_log, landing_area, read_table

WIDE_SCORECARD_SQL = f"""
    SELECT 'top_pages' AS metric, page_url AS label, NULL::VARCHAR AS detail, avg_time AS value
        FROM ({engagement.TOP_PAGES_SQL})
    UNION ALL SELECT 'bounce_rate', page_type, NULL, bounce_rate
        FROM ({engagement.BOUNCE_RATE_BY_ENTRY_SQL})
    UNION ALL SELECT 'funnel', event_type, NULL, users FROM ({audience.FUNNEL_BY_EVENT_TYPE_SQL})
    UNION ALL SELECT 'product_perf', product_id, NULL, gap FROM ({commerce.PRODUCT_GAP_BY_ID_SQL})
    UNION ALL SELECT 'top_paths', coalesce(array_to_string(path, ' > '), ''), NULL, count
        FROM ({navigation.TOP_PATHS_SQL})
    UNION ALL SELECT 'device_country', device_type, country, avg_time
        FROM ({engagement.DEVICE_COUNTRY_SQL})
    UNION ALL SELECT 'anomalies', session_id, page_url, time_z
        FROM ({engagement.DWELL_ANOMALIES_SQL})"""


def landing_to_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from landed files to metrics and return the scorecard."""
    output_tables = run_landing_to_metrics(
        spark, landing_area(data_dir), new_scratch_path(spark, "chain")
    )
    return build_scorecard(read_written_tables(spark, output_tables), WIDE_LAYOUT)


LANDING_TO_METRICS_JOB_SQL = f"""
    WITH event_log AS MATERIALIZED (SELECT {FIELDS} FROM {ACCEPTED_EVENTS}) {WIDE_SCORECARD_SQL}"""


def sink_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dwell time anomalies partitioned by event date and return the output table."""
    tables = {"anomalies": engagement.dwell_anomalies(spark, data_dir)}
    return metrics.sink_metrics(tables, new_scratch_path(spark, "metrics"))[
        "anomalies"
    ].read(spark)


SINK_METRICS_SQL = f"""
    SELECT *, timestamp::DATE AS event_date FROM ({engagement.DWELL_ANOMALIES_SQL})"""


def sink_metrics_keep_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned searches partitioned by their existing date column and return the table."""
    tables = {"searches": cleaning.clean_searches(spark, data_dir)}
    output_tables = metrics.sink_metrics_keep_date(
        tables, new_scratch_path(spark, "metrics")
    )
    return output_tables["searches"].read(spark)


SINK_METRICS_KEEP_DATE_SQL = cleaning.CLEAN_SEARCHES_SQL


def shoppers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users from events into a copy of the user table and return the outcome per user."""
    shoppers = read_table(spark, data_dir, "shoppers")
    store = BatchStore(spark, new_scratch_path(spark, "users"))
    incremental.seed_users(store, shoppers)
    incremental.upsert_users(store, event_log(spark, data_dir))
    return incremental.compare_users(incremental.USERS.read(store), shoppers)


SHOPPERS_UPSERT_SQL = f"""
    SELECT user_id, coalesce(seen.country, shoppers.country) AS country,
        CASE WHEN shoppers.user_id IS NULL THEN 'inserted'
            WHEN seen.country IS NULL OR seen.country = shoppers.country THEN 'unchanged'
            ELSE 'updated' END AS outcome
    FROM shoppers FULL JOIN ({USERS_TABLE_SQL}) AS seen USING (user_id)"""


def entity_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the entity model and count the events and purchases that reference each key."""
    table_names = ("event_log", "shoppers", "product_catalog", "purchases")
    input_tables = (read_table(spark, data_dir, name) for name in table_names)
    output_tables = entity_model.run_entity_model(
        *input_tables, new_scratch_path(spark, "model")
    )
    return entity_model.count_key_usage(read_written_tables(spark, output_tables)).drop(
        "rows"
    )


ENTITY_MODEL_JOB_SQL = f"""
    WITH mentions AS (
        SELECT * FROM (
            SELECT user_id AS users, product_id AS products, session_id AS sessions, 1 AS is_event
            FROM (SELECT DISTINCT * FROM event_log)
            UNION ALL SELECT user_id, product_id, NULL, 0 FROM purchases)
        UNPIVOT (id FOR entity IN (users, products, sessions))),
    described(entity, id, detail) AS (
        SELECT 'users', user_id, country FROM ({SHOPPERS_UPSERT_SQL})
        UNION ALL SELECT 'products', product_id, product_name FROM product_catalog
        UNION ALL SELECT 'products', product_id, product_name
            FROM ({PRODUCTS_TABLE_SQL}) ANTI JOIN product_catalog USING (product_id)
        UNION ALL SELECT 'sessions', session_id, user_id FROM ({SESSIONS_TABLE_SQL})
        UNION ALL SELECT 'transactions', transaction_id, status FROM purchases)
    SELECT entity, id, detail, count(*) FILTER (is_event = 1) AS event_refs,
        count(*) FILTER (is_event = 0) AS transaction_refs
    FROM described FULL JOIN mentions USING (entity, id) GROUP BY ALL"""
