"""Batch job that processes raw file arrival notifications from an object store."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators import ingest
from footfall.operators.joins import lookup_join
from footfall.operators.validation import validate_files
from footfall.session import stored_temporarily
from footfall.sinks.files import read_unpacked_quarantine, unpack_quarantine
from footfall.sinks.tables import WrittenTable, write_tables
from footfall.sources.files import find_files, with_content
from footfall.sources.landing import is_quarantined
from footfall.sources.notices import (
    is_malformed,
    explode_notice_records,
    parse_arrivals,
    parse_messages,
)

log = logging.getLogger(__name__)


def run_notice_fetch(
    messages: DataFrame, buckets_path: str, output_path: str
) -> dict[str, WrittenTable]:
    """Fetch and validate only the referenced files, each at ``<buckets_path>/<bucket>/<key>``.

    ``messages`` has ``delivery_id``, ``received_at`` and the JSON payload in ``message``. A
    rejected file is copied to ``files/<bucket>/quarantine/<key>`` under ``output_path``, and its
    rejection reason to the sibling ``quarantine-reasons`` directory. Writes the per-record
    ``outcomes``, ``counters`` and ``unreadable_messages`` tables. Source buckets are not modified.
    """
    files_path = f"{output_path}/files"
    with stored_temporarily(parse_messages(messages)) as notices:
        arrivals = parse_arrivals(notices)
        with stored_temporarily(
            _validate_arrivals(arrivals, buckets_path)
        ) as validated:
            rejected = ingest.quarantine_files(validated, "bucket")
            unpack_quarantine(rejected, files_path)
            manifest = ingest.ingest_manifest(arrivals, validated)
            quarantined = read_unpacked_quarantine(rejected, files_path)
            tables = {
                "outcomes": _build_outcomes(
                    explode_notice_records(notices), validated, manifest, quarantined
                ),
                "counters": ingest.ingest_metrics(manifest),
                "unreadable_messages": notices.filter(~F.col("readable")).select(
                    messages.columns
                ),
            }
            written = write_tables(tables, output_path)
    if (unreadable := written["unreadable_messages"]).rows:
        log.warning(
            "%d messages could not be read; see %s", unreadable.rows, unreadable.path
        )
    return written


def _validate_arrivals(arrivals: DataFrame, buckets_path: str) -> DataFrame:
    """Validate each referenced file once, retaining content only for rejected files."""
    file_keys = arrivals.filter(~F.col("bucket").contains("/")).select(
        F.concat_ws("/", *ingest.FILE_ID).alias("key")
    )
    files = with_content(find_files(file_keys, buckets_path), buckets_path)
    validated = validate_files(files.withColumnRenamed("key", "object_key"))
    bucket, key = (F.split("object_key", "/", 2)[index] for index in range(2))
    with_bucket = validated.withColumns({"bucket": bucket, "object_key": key})
    return ingest.drop_accepted_content(with_bucket)


def _build_outcomes(
    records: DataFrame,
    validated: DataFrame,
    manifest: DataFrame,
    quarantined: DataFrame,
) -> DataFrame:
    record_keys = ["delivery_id", "record_no"]
    rejections = manifest.filter(~F.col("valid")).join(
        quarantined.withColumnRenamed("original_key", "object_key"),
        list(ingest.FILE_ID),
    )
    detail_cols = ["validation_error", "stored_bytes"]
    return (
        lookup_join(
            records, validated.select(*ingest.FILE_ID, "valid"), ingest.FILE_ID, "left"
        )
        .join(rejections.select(*record_keys, *detail_cols), record_keys, "left")
        .select(
            *record_keys,
            *(
                F.when(~is_malformed(), F.col(name)).alias(name)
                for name in ingest.FILE_ID
            ),
            _classify_outcome().alias("outcome"),
            *detail_cols,
        )
    )


def _classify_outcome() -> Column:
    return (
        F.when(is_malformed(), "malformed")
        .when(is_quarantined(), "skipped")
        .when(F.col("valid").isNull(), "missing")
        .when(F.col("valid"), "accepted")
        .when(F.col("validation_error").isNotNull(), "quarantined")
        .otherwise("already_quarantined")
    )
