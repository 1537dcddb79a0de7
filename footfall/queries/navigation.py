"""Queries for site navigation and path analysis."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import navigation, paths
from footfall.operators.cleaning import dedup_events, filter_by_type, parse_timestamps
from footfall.queries.sql_parts import DISTINCT_VIEWS, normalize_text_sql
from footfall.schema import PAGE_VIEW
from footfall.sources.tables import event_log


def _page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_timestamps(
        dedup_events(filter_by_type(event_log(spark, data_dir), PAGE_VIEW))
    )


def _placed_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return navigation.get_navigable_views(event_log(spark, data_dir))


PLACED_VIEWS = f"""(
    SELECT session_id, page_url, {normalize_text_sql("page_type")} AS page_type,
        row_number() OVER in_session AS step, lead(page_url) OVER in_session AS next_url
    FROM {DISTINCT_VIEWS}
    WHERE session_id IS NOT NULL AND page_url IS NOT NULL AND timestamp IS NOT NULL
    WINDOW in_session AS (PARTITION BY session_id ORDER BY timestamp, page_url))"""


def page_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each session's page views in timestamp order."""
    return paths.page_sequence(_page_views(spark, data_dir))


PAGE_SEQUENCE_SQL = f"""
    SELECT session_id, row_number() OVER (
            PARTITION BY session_id ORDER BY timestamp NULLS FIRST, page_url NULLS FIRST
        )::INTEGER AS rn, timestamp, page_url AS page
    FROM {DISTINCT_VIEWS}"""


def session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered list of page URLs for each session."""
    return paths.session_paths(_page_views(spark, data_dir))


SESSION_PATHS_SQL = f"""
    SELECT session_id, coalesce(
        list(page_url ORDER BY timestamp NULLS FIRST, page_url) FILTER (page_url IS NOT NULL), []
    ) AS path
    FROM {DISTINCT_VIEWS} GROUP BY session_id"""


def top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common complete session paths."""
    return paths.top_paths(_page_views(spark, data_dir))


TOP_PATHS_SQL = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, path)::INTEGER AS place, path,
        count(*) AS count
    FROM ({SESSION_PATHS_SQL}) GROUP BY path QUALIFY place <= 10"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive pages within sessions."""
    return navigation.page_transitions(_placed_views(spark, data_dir))


PAGE_TRANSITIONS_SQL = f"""
    SELECT page_url AS from_url, next_url AS to_url, count(*) AS transitions,
        count(*) / sum(count(*)) OVER (PARTITION BY page_url) AS share
    FROM {PLACED_VIEWS} WHERE next_url IS NOT NULL GROUP BY page_url, next_url"""


def entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session entries, exits and bounces per page."""
    return navigation.entry_exit_pages(_placed_views(spark, data_dir))


ENTRY_EXIT_PAGES_SQL = f"""
    SELECT page_url, count(*) AS views, count(*) FILTER (step = 1) AS entries,
        count(*) FILTER (next_url IS NULL) AS exits,
        count(*) FILTER (step = 1 AND next_url IS NULL) AS bounces, exits / views AS exit_rate
    FROM {PLACED_VIEWS} GROUP BY page_url"""


def frequent_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent page sequences with a minimum support of 1% of sessions."""
    return navigation.frequent_page_sequences(_placed_views(spark, data_dir))


FREQUENT_PAGE_SEQUENCES_SQL = f"""
    WITH RECURSIVE views AS MATERIALIZED {PLACED_VIEWS},
    needed AS (SELECT greatest(count(DISTINCT session_id) / 100, 5) AS sessions FROM views),
    found AS (
        SELECT DISTINCT session_id, []::VARCHAR[] AS pages, 0::BIGINT AS step FROM views
        UNION ALL
        SELECT session_id, list_append(pages, page_url), min(views.step)
        FROM found JOIN views USING (session_id)
        WHERE views.step > found.step AND len(pages) < 5
        GROUP BY session_id, pages, page_url
        QUALIFY count(*) OVER (PARTITION BY pages, page_url) >= (SELECT sessions FROM needed))
    SELECT array_to_string(pages, ' > ') AS pages, len(found.pages)::INTEGER AS page_count,
        count(*) AS sessions
    FROM found WHERE len(found.pages) >= 2 GROUP BY found.pages"""


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the navigation graph."""
    return navigation.page_rank(_placed_views(spark, data_dir))


def checkout_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching checkout from each page."""
    return navigation.checkout_reach_probability(_placed_views(spark, data_dir))


def page_depth_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's shortest-path distance from the home page over observed transitions."""
    return navigation.page_depth_from_home(_placed_views(spark, data_dir))


PAGE_DEPTH_FROM_HOME_SQL = f"""
    WITH RECURSIVE views AS MATERIALIZED {PLACED_VIEWS},
    reached (page_url, depth) USING KEY (page_url) AS (
        SELECT DISTINCT page_url, 0 FROM views WHERE page_type = 'home'
        UNION ALL
        SELECT DISTINCT next_url, depth + 1 FROM reached JOIN views USING (page_url)
        WHERE next_url NOT IN (SELECT page_url FROM recurring.reached))
    SELECT page_url, depth
    FROM (SELECT DISTINCT page_url FROM views) LEFT JOIN reached USING (page_url)"""
