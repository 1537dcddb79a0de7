"""Queries that read landed files and write to the raw data lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics import deliveries
from footfall.queries.sql_parts import FIELDS, KNOWN_TYPES, timestamp_sql
from footfall.schema import CART_EVENT, EVENT_FIELDS, PAGE_VIEW
from footfall.session import new_scratch_path
from footfall.sinks.lake import sink_raw_lake
from footfall.sources import json_documents, lake, landing
from footfall.sources.tables import event_log, landed_files


def _is_strict_json_sql(text: str) -> str:
    """Build a JSON check that rejects the NaN, trailing commas and duplicate keys DuckDB allows."""
    return rf"""(
        json_valid({text})
        AND NOT regexp_matches(
            regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[]}}]')
        AND NOT EXISTS (
            SELECT 1 FROM json_tree(try_cast({text} AS JSON))
            GROUP BY parent, key HAVING count(*) > 1))"""


def _extract_fields_sql(json_expr: str) -> str:
    """Extract event fields as text. DuckDB reformats numbers, so only shortest forms round-trip."""
    return ", ".join(f"{json_expr} ->> '{field}' AS {field}" for field in EVENT_FIELDS)


def skip_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files that are not in quarantine."""
    return landed_files(spark, data_dir).drop("content")


FILES = """(
    SELECT * REPLACE (timezone('UTC', arrived_at) AS arrived_at), try(decode(content)) AS text
    FROM landing_files WHERE NOT starts_with(object_key, 'quarantine/'))"""

SKIP_QUARANTINED_SQL = f"SELECT object_key, bucket, size, arrived_at FROM {FILES}"


def scan_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split landed files into the numbered lines used for validation."""
    return landing.scan_file_lines(landed_files(spark, data_dir))


# Lines from all landed files, including quarantined files; ``record`` is null for corrupt lines.
ALL_LINES = rf"""(
    WITH split AS (
        SELECT object_key, string_split_regex(
            try(decode(content)), '\r\n|[\n\r\v\f\x1c-\x1e\x{{85}}\x{{2028}}\x{{2029}}]') AS lines
        FROM landing_files),
    stripped AS (
        SELECT object_key, generate_subscripts(lines, 1)::INTEGER AS line_no,
            regexp_replace(unnest(lines), '^[\pZ\t\x1f]+|[\pZ\t\x1f]+$', '', 'g') AS line
        FROM split)
    SELECT *, CASE WHEN line LIKE '{{%' AND {_is_strict_json_sql("line")} THEN line END AS record
    FROM stripped WHERE line <> '')"""
LINES = f"(SELECT * FROM {ALL_LINES} WHERE NOT starts_with(object_key, 'quarantine/'))"

SCAN_FILE_LINES_SQL = f"SELECT object_key, line_no, line FROM {LINES}"


def scan_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed JSON lines into the event schema, flagging corrupt lines."""
    return landing.scan_jsonl(landed_files(spark, data_dir))


SCAN_JSONL_SQL = f"""
    SELECT object_key, line_no, record IS NULL AS corrupt, {_extract_fields_sql("record")} FROM {LINES}"""


def scan_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed files that contain a single JSON document."""
    return json_documents.scan_json_documents(landed_files(spark, data_dir))


SCAN_JSON_DOCUMENTS_SQL = f"""
    WITH documents AS (
        SELECT object_key, try_cast(text AS JSON) AS document
        FROM {FILES} WHERE {_is_strict_json_sql("text")}),
    listed AS (
        SELECT object_key,
            if(json_type(document) = 'ARRAY', document -> '$[*]', [document]) AS elements
        FROM documents),
    numbered AS (
        SELECT object_key, generate_subscripts(elements, 1)::INTEGER AS element_no,
            unnest(elements) AS element
        FROM listed)
    SELECT object_key, element_no, {_extract_fields_sql("element")}
    FROM numbered WHERE json_type(element) = 'OBJECT'"""


def scan_raw_lake(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 12, 20),
    last: date = date(2024, 1, 10),
    event_types: tuple[str, ...] = (PAGE_VIEW, CART_EVENT),
) -> DataFrame:
    """Read the raw lake partitions for the given event types and inclusive date range."""
    return lake.scan_raw_lake(landed_files(spark, data_dir), first, last, event_types)


LAKE_FILES = rf"""(
    SELECT object_key, arrived_at, parts[5] AS folder_type,
        try_strptime(parts[2] || parts[3] || parts[4], 'year=%Y%B%d')::DATE AS folder_date
    FROM (SELECT *, string_split(object_key, '/') AS parts FROM {FILES})
    WHERE regexp_full_match(object_key, 'raw/year=\d{{4}}/\w+/\d\d/[^/]+/[^/]+')
        AND monthname(folder_date) = parts[3])"""

SCAN_RAW_LAKE_SQL = f"""
    SELECT object_key, line_no, folder_date, folder_type, {FIELDS}
    FROM ({SCAN_JSONL_SQL}) JOIN {LAKE_FILES} USING (object_key)
    WHERE NOT corrupt AND folder_type IN ('page_view', 'cart_event')
        AND folder_date BETWEEN DATE '2023-12-20' AND DATE '2024-01-10'"""


def infer_event_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed fields and JSON types for each event type."""
    return deliveries.infer_event_schema(landed_files(spark, data_dir))


INFER_EVENT_SCHEMA_SQL = f"""
    SELECT if(json_type(record, 'event_type') = 'VARCHAR', record ->> 'event_type', NULL)
            AS event_type,
        member.key AS field,
        CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
        count(*) AS line_count, min(arrived_at) AS first_seen,
        member.key IN {EVENT_FIELDS} AS declared
    FROM {LINES} JOIN {FILES} USING (object_key), json_each(record) AS member
    GROUP BY ALL"""


def raw_lake_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log to a new lake and count lines per partition (null if unroutable)."""
    lake_root = new_scratch_path(spark, "lake")
    sink_raw_lake(event_log(spark, data_dir), lake_root)
    unroutable_lines = spark.read.text(f"{lake_root}/unroutable").select(
        F.lit(None), "value"
    )
    counts = (
        lake.read_lake_lines(spark, f"{lake_root}/raw")
        .union(unroutable_lines)
        .groupBy("folder")
        .count()
    )
    year, month, day, event_type = (
        F.split("folder", "[=/]")[level] for level in range(1, 5)
    )
    return counts.select(year.cast("int"), month, day, event_type, "count").toDF(
        "year", "month", "day", "event_type", "events"
    )


RAW_LAKE_WRITE_JOB_SQL = f"""
    WITH routed AS (
        SELECT event_type, CASE
            WHEN event_type IN {KNOWN_TYPES} AND {timestamp_sql("timestamp")} IS NOT NULL
            THEN try_cast(trim(timestamp)[:10] AS DATE) END AS written
        FROM event_log)
    SELECT year(written)::INTEGER AS year, monthname(written) AS month,
        strftime(written, '%d') AS day, if(written IS NULL, NULL, event_type) AS event_type,
        count(*) AS events
    FROM routed GROUP BY ALL"""
