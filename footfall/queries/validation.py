"""Queries that validate landed lines and files and process the validation results."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import deliveries
from footfall.jobs import ingest as jobs
from footfall.operators import ingest, validation
from footfall.queries.landing import ALL_LINES, FILES, LAKE_FILES, LINES, SCAN_JSONL_SQL
from footfall.queries.sql_parts import (
    FIELDS,
    KNOWN_TYPES,
    timestamp_sql,
    cast_events_sql,
)
from footfall.session import new_scratch_path
from footfall.sources import notices
from footfall.sources.lake import read_lake_lines
from footfall.sources.landing import scan_file_lines
from footfall.sources.tables import landed_files, landing_area, read_table


def _validate_lines(
    spark: SparkSession, data_dir: str, *rules: validation.Rule
) -> DataFrame:
    lines = scan_file_lines(landed_files(spark, data_dir))
    return validation.validate_events(lines, rules).drop("line")


def _validate_lines_sql(*rules: str) -> str:
    return f"""
        SELECT object_key, line_no, error IS NULL AS valid, error
        FROM (SELECT *, CASE {" ".join(rules)} END AS error FROM {LINES})"""


def _format_value_sql(field: str) -> str:
    return f"""CASE coalesce((record -> '{field}')::VARCHAR, 'null')
        WHEN 'null' THEN 'None' WHEN 'true' THEN 'True' WHEN 'false' THEN 'False'
        ELSE record ->> '{field}' END"""


_TYPE = "coalesce(record ->> 'event_type', '')"
_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')"

_JSON_RULE = "WHEN record IS NULL THEN 'Invalid JSON'"
_EVENT_TYPE_RULE = f"""
    WHEN {_TYPE} NOT IN {KNOWN_TYPES} THEN 'Unknown event type: ' || {_format_value_sql("event_type")}"""
_ABSENT_KEYS = f"""list_filter(
    ['user_id', 'session_id', 'timestamp'] || CASE {_TYPE}
        WHEN 'page_view'
            THEN ['page_url', 'page_type', 'time_on_page_seconds', 'device_type', 'country']
        WHEN 'click' THEN ['element_id', 'element_type', 'page_url', 'x_position', 'y_position']
        WHEN 'search' THEN ['query', 'results_count']
        WHEN 'product_view' THEN ['product_id', 'category', 'price', 'time_on_page_seconds']
        WHEN 'cart_event' THEN ['product_id', 'action'] END,
    lambda key: NOT list_contains(json_keys(record), key))"""
_REQUIRED_FIELDS_RULE = f"""
    WHEN {_TYPE} IN {KNOWN_TYPES} AND len({_ABSENT_KEYS}) > 0
        THEN 'Missing fields: [''' || array_to_string({_ABSENT_KEYS}, ''', ''') || ''']'"""
_NUMERIC_RULE = f"""
    WHEN {_TYPE} = 'page_view'
        AND coalesce(json_type(record, 'time_on_page_seconds'), '') NOT IN {_NUMERIC_TYPES}
        THEN 'Invalid time_on_page_seconds'
    WHEN {_TYPE} = 'product_view'
        AND coalesce(json_type(record, 'price'), '') NOT IN {_NUMERIC_TYPES}
        THEN 'Invalid price type'"""
_NON_NEGATIVE_RULE = f"""
    WHEN {_TYPE} = 'page_view' AND try_cast(record ->> 'time_on_page_seconds' AS DOUBLE) < 0
        THEN 'Negative time_on_page_seconds'
    WHEN {_TYPE} = 'product_view' AND try_cast(record ->> 'price' AS DOUBLE) < 0
        THEN 'Negative price'"""
_ALLOWED_VALUES_RULE = f"""
    WHEN {_TYPE} = 'page_view'
        AND coalesce(record ->> 'device_type', '') NOT IN ('mobile', 'desktop', 'tablet')
        THEN 'Invalid device_type: ' || {_format_value_sql("device_type")}
    WHEN {_TYPE} = 'page_view' AND coalesce(record ->> 'page_type', '')
        NOT IN ('home', 'category', 'product', 'cart', 'checkout')
        THEN 'Invalid page_type: ' || {_format_value_sql("page_type")}
    WHEN {_TYPE} = 'cart_event' AND coalesce(record ->> 'action', '') NOT IN ('add', 'remove')
        THEN 'Invalid action: ' || {_format_value_sql("action")}"""
_ALL_RULES = f"""{_JSON_RULE} {_EVENT_TYPE_RULE} {_REQUIRED_FIELDS_RULE}
    {_NUMERIC_RULE} {_NON_NEGATIVE_RULE} {_ALLOWED_VALUES_RULE}"""


def check_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check only that each landed line is one strict JSON object."""
    return _validate_lines(spark, data_dir, validation.check_json)


CHECK_JSON_SQL = _validate_lines_sql(_JSON_RULE)


def check_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check only that each landed line is JSON with a known event type."""
    return _validate_lines(
        spark, data_dir, validation.check_json, validation.check_event_type
    )


CHECK_EVENT_TYPE_SQL = _validate_lines_sql(_JSON_RULE, _EVENT_TYPE_RULE)


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check only that each landed line is JSON with the required fields for its event type."""
    return _validate_lines(
        spark, data_dir, validation.check_json, validation.check_required_fields
    )


CHECK_REQUIRED_FIELDS_SQL = _validate_lines_sql(_JSON_RULE, _REQUIRED_FIELDS_RULE)


def check_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check only that each landed line is JSON whose dwell time or price is numeric."""
    return _validate_lines(
        spark, data_dir, validation.check_json, validation.check_numeric
    )


CHECK_NUMERIC_SQL = _validate_lines_sql(_JSON_RULE, _NUMERIC_RULE)


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check only that each landed line is JSON whose dwell time or price is non-negative."""
    return _validate_lines(
        spark, data_dir, validation.check_json, validation.check_non_negative
    )


CHECK_NON_NEGATIVE_SQL = _validate_lines_sql(_JSON_RULE, _NON_NEGATIVE_RULE)


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check only that each landed line is JSON with an allowed device, page type and action."""
    return _validate_lines(
        spark, data_dir, validation.check_json, validation.check_allowed_values
    )


CHECK_ALLOWED_VALUES_SQL = _validate_lines_sql(_JSON_RULE, _ALLOWED_VALUES_RULE)


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed line against all rules and report its first error."""
    return _validate_lines(spark, data_dir, *validation.RULES)


VALIDATE_EVENTS_SQL = _validate_lines_sql(_ALL_RULES)


def validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each landed file."""
    validation_results = validation.validate_files(landed_files(spark, data_dir))
    return validation_results.select("object_key", "size", "valid", "error")


VALIDATE_FILES_SQL = f"""
    WITH failures AS (
        SELECT object_key, min(line_no) AS line_no, arg_min(error, line_no) AS first_error
        FROM ({VALIDATE_EVENTS_SQL}) WHERE NOT valid GROUP BY ALL)
    SELECT object_key, size, text IS NOT NULL AND line_no IS NULL AS valid,
        if(text IS NULL, 'Invalid UTF-8', left('Line ' || line_no || ': '
            || if(first_error = 'Invalid JSON', '', 'Validation error - ') || first_error, 256))
            AS error
    FROM {FILES} LEFT JOIN failures USING (object_key)"""

ACCEPTED_EVENTS = f"""(
    SELECT object_key, line_no, {FIELDS}
    FROM ({SCAN_JSONL_SQL}) JOIN ({VALIDATE_FILES_SQL}) USING (object_key) WHERE valid)"""


def quarantine_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid files from the landing area and list them."""
    output_path = new_scratch_path(spark, "sweep")
    output_tables = jobs.run_quarantine_sweep(
        spark, landing_area(data_dir), output_path
    )
    quarantined_files = output_tables["quarantine"].read(spark)
    return quarantined_files.selectExpr(
        "* except (content)", "bigint(length(content)) as stored_bytes"
    )


QUARANTINE_FILES_SQL = f"""
    SELECT 'quarantine/' || object_key AS quarantine_key, object_key AS original_key,
        error AS validation_error, octet_length(content) AS stored_bytes
    FROM ({VALIDATE_FILES_SQL}) JOIN landing_files USING (object_key) WHERE NOT valid"""


def compact_accepted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the accepted files into one typed table and return it."""
    output_path = new_scratch_path(spark, "compacted")
    return jobs.run_compaction(spark, landing_area(data_dir), output_path).read(spark)


COMPACT_ACCEPTED_EVENTS_SQL = f"""
    SELECT object_key, line_no, timestamp::DATE AS event_date, {FIELDS}
    FROM {cast_events_sql(ACCEPTED_EVENTS)}"""


def salvage_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover valid lines from rejected files and return them with their provenance."""
    output_tables = jobs.run_quarantine_recovery(
        spark, landing_area(data_dir), new_scratch_path(spark, "salvage")
    )
    return output_tables["provenance"].read(spark)


SALVAGE_REJECTED_FILES_SQL = f"""
    SELECT object_key, line_no, regexp_replace(object_key, '^quarantine/', '') AS original_key, line
    FROM {ALL_LINES}
    WHERE object_key NOT IN (SELECT object_key FROM ({VALIDATE_FILES_SQL}) WHERE valid)
        AND CASE {_ALL_RULES} END IS NULL"""


def lake_refile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition landed lines into a new lake; return each with its partition or reject reason."""
    output_path = new_scratch_path(spark, "refiled")
    rejected_lines = jobs.run_lake_repartition(
        spark, landing_area(data_dir), output_path
    ).read(spark)
    partitioned_lines = read_lake_lines(spark, f"{output_path}/raw")
    return partitioned_lines.unionByName(
        rejected_lines.select("line", "reason"), allowMissingColumns=True
    )


LAKE_REFILE_JOB_SQL = f"""
    WITH judged AS (
        SELECT *, CASE {_ALL_RULES}
            WHEN {timestamp_sql("written")} IS NULL THEN 'Unreadable timestamp' END AS reason
        FROM (SELECT *, record ->> 'timestamp' AS written FROM {LINES}))
    SELECT CASE WHEN reason IS NULL
        THEN strftime(try_cast(trim(written)[:10] AS DATE), 'year=%Y/%B/%d/') || {_TYPE}
        END AS folder, line, reason
    FROM judged"""


def validation_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures and rejected files by arrival date and rule."""
    return deliveries.validation_error_summary(landed_files(spark, data_dir))


VALIDATION_ERROR_SUMMARY_SQL = f"""
    WITH failures AS (
        SELECT object_key, line_no, split_part(error, ':', 1) AS rule,
            line_no = min(line_no) OVER (PARTITION BY object_key) AS rejects
        FROM ({VALIDATE_EVENTS_SQL}) WHERE NOT valid
        UNION ALL
        SELECT object_key, NULL, 'Invalid UTF-8', true FROM {FILES} WHERE text IS NULL)
    SELECT arrived_at::DATE AS arrival_date, rule, count(line_no) AS bad_lines,
        count(DISTINCT object_key) AS files, count(*) FILTER (rejects) AS rejected_files
    FROM failures JOIN {FILES} USING (object_key) GROUP BY ALL"""


def lake_placement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving and incorrectly partitioned events in each lake partition."""
    return deliveries.lake_placement_audit(landed_files(spark, data_dir))


LAKE_PLACEMENT_AUDIT_SQL = f"""
    SELECT folder_date, folder_type, count(*) AS events,
        count(*) FILTER (event_type <> folder_type) AS wrong_type,
        count(*) FILTER (timestamp IS NULL) AS untimed,
        count(*) FILTER (timestamp::DATE <> folder_date) AS wrong_date,
        count(*) FILTER (arrived_at > timestamp + INTERVAL 24 HOURS) AS late
    FROM {cast_events_sql(ACCEPTED_EVENTS)} JOIN {LAKE_FILES} USING (object_key) GROUP BY ALL"""


def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return notices.parse_arrivals(read_table(spark, data_dir, "arrival_notices"))


def parse_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten arrival notifications into the file records to validate."""
    return _arrivals(spark, data_dir).drop("received_at")


# Keys are decoded one character at a time, because DuckDB rejects a whole key for one invalid byte.
ALL_RECORDS = r"""(
    WITH flat AS (
        SELECT delivery_id, received_at, generate_subscripts(records, 1)::INTEGER AS record_no,
            unnest(records).s3 AS s3
        FROM arrival_notices)
    SELECT delivery_id, record_no, received_at, s3.bucket.name AS bucket, s3.object.size AS size,
        coalesce(array_to_string(list_transform(
            regexp_extract_all(replace(s3.object.key, '+', ' '),
                '(?is)%[CD][0-9A-F]%[89AB][0-9A-F]|%E[0-9A-F](%[89AB][0-9A-F]){1,2}'
                || '|%F[0-4](%[89AB][0-9A-F]){1,3}|%[0-9A-F]{2}|.'),
            lambda part: if(length(part) = 1, part, coalesce(try(url_decode(part)), chr(65533)))
        ), ''), '') AS object_key,
        s3.bucket.name IS NULL OR s3.object.key IS NULL AS malformed
    FROM flat)"""
_RECORDS = f"""(
    SELECT * FROM {ALL_RECORDS}
    WHERE NOT malformed AND NOT starts_with(object_key, 'quarantine/'))"""

PARSE_ARRIVALS_SQL = f"""
    SELECT delivery_id, record_no, bucket, object_key, coalesce(size, 0) AS size FROM {_RECORDS}"""


def _manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    arrivals = _arrivals(spark, data_dir)
    referenced_files = landing_area(data_dir).fetch(arrivals)
    return ingest.ingest_manifest(arrivals, validation.validate_files(referenced_files))


_MANIFEST = f"""(
    SELECT records.*, valid
    FROM {_RECORDS} AS records
    JOIN landing_files USING (bucket, object_key)
    JOIN ({VALIDATE_FILES_SQL}) USING (object_key)
    QUALIFY valid OR row_number() OVER (
        PARTITION BY object_key ORDER BY received_at, delivery_id, record_no) = 1)"""


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file validation result for each processed arrival, without writing output."""
    return _manifest(spark, data_dir).select(
        "delivery_id", "record_no", "object_key", "valid"
    )


INGEST_MANIFEST_SQL = (
    f"SELECT delivery_id, record_no, object_key, valid FROM {_MANIFEST}"
)


def arrival_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, route and count the files in arrival notifications; return the written manifest."""
    output_tables = jobs.run_arrival_validation(
        read_table(spark, data_dir, "arrival_notices"),
        landing_area(data_dir),
        new_scratch_path(spark, "arrivals"),
    )
    return output_tables["manifest"].read(spark)


ARRIVAL_VALIDATION_JOB_SQL = INGEST_MANIFEST_SQL


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monitoring counters for all files referenced by arrival notifications."""
    return ingest.ingest_metrics(_manifest(spark, data_dir))


INGEST_METRICS_SQL = f"""
    WITH manifest AS {_MANIFEST}
    SELECT 'InvalidFiles' AS metric, count(*) AS value, 'Count' AS unit
    FROM manifest WHERE NOT valid
    UNION ALL SELECT 'FilesProcessed', count(*), 'Count' FROM manifest WHERE valid
    UNION ALL
    SELECT 'BytesProcessed', coalesce(sum(size), 0)::BIGINT, 'Bytes' FROM manifest WHERE valid"""


def arrival_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile arrival notifications against the landed files."""
    arrival_notices = read_table(spark, data_dir, "arrival_notices")
    return deliveries.arrival_reconciliation(
        arrival_notices, landed_files(spark, data_dir)
    )


ARRIVAL_RECONCILIATION_SQL = f"""
    SELECT bucket, object_key, count(delivery_id) AS notices, min(files.size) AS stored_size,
        CASE WHEN count(files.size) = 0 THEN 'missing_file'
            WHEN count(delivery_id) = 0 THEN 'unannounced'
            WHEN bool_or(records.size <> files.size) THEN 'size_mismatch'
            ELSE 'ok' END AS status
    FROM {_RECORDS} AS records FULL JOIN {FILES} AS files USING (bucket, object_key)
    GROUP BY ALL"""
