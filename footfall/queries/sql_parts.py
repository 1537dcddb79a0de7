"""DuckDB SQL fragments shared across queries. Timestamps are timezone-naive UTC."""

from footfall.schema import EVENT_FIELDS

FIELDS = ", ".join(EVENT_FIELDS)
KNOWN_TYPES = "('page_view', 'click', 'search', 'product_view', 'cart_event')"


def timestamp_sql(expr: str) -> str:
    """Return SQL that parses an ISO-8601 string as a timestamp."""
    time_pattern = r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    offset_pattern = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
    return rf"""CASE
        WHEN trim({expr}) LIKE '0000%' THEN NULL
        WHEN regexp_full_match({expr}, ' *\d{{4}}-\d\d-\d\d({time_pattern})? *')
            THEN try_cast(trim({expr}) AS TIMESTAMP)
        WHEN regexp_full_match({expr}, ' *\d{{4}}-\d\d-\d\d{time_pattern}{offset_pattern} *')
            THEN timezone('UTC', try_cast(trim({expr}) AS TIMESTAMPTZ))
    END"""


def double_sql(expr: str) -> str:
    """Return SQL that parses a decimal string as a finite double."""
    return rf"""CASE
        WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE)
    END"""


def integer_sql(expr: str) -> str:
    """Return SQL that parses a numeric string and truncates it to a 32-bit integer."""
    return f"try_cast(trunc({double_sql(expr)}) AS INTEGER)"


def normalize_text_sql(expr: str) -> str:
    """Return SQL that trims spaces from a string and lowercases it."""
    return f"lower(trim({expr}, ' '))"


NUMERIC_CASTS = f"""
    {double_sql("time_on_page_seconds")} AS time_on_page_seconds,
    {double_sql("price")} AS price,
    {integer_sql("x_position")} AS x_position,
    {integer_sql("y_position")} AS y_position,
    {integer_sql("results_count")} AS results_count"""


def cast_events_sql(source: str) -> str:
    """Return a subquery that casts the timestamp and numeric columns of raw events."""
    return f"(SELECT * REPLACE ({timestamp_sql('timestamp')} AS timestamp, {NUMERIC_CASTS}) FROM {source})"


EVENTS = cast_events_sql("event_log")
DISTINCT_EVENTS = cast_events_sql("(SELECT DISTINCT * FROM event_log)")
DISTINCT_VIEWS = f"(SELECT * FROM {DISTINCT_EVENTS} WHERE event_type = 'page_view')"
