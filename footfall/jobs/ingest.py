"""Jobs that validate landed files and either accept or quarantine them.

The jobs never modify the landing area, and rerunning one overwrites its output. The quarantine
is a Parquet table with the full content and rejection reason of each rejected file;
:func:`footfall.sinks.files.unpack_quarantine` exports it as plain files for inspection.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import storage
from footfall.operators import ingest
from footfall.operators.cleaning import cast_events
from footfall.operators.validation import validate_events, validate_files
from footfall.schema import EVENT_FIELDS
from footfall.session import stored_temporarily
from footfall.sinks.lake import append_lake_lines, lake_partition_path
from footfall.sinks.tables import WrittenTable, write_table, write_tables
from footfall.sources.landing import (
    LandingArea,
    parse_valid_lines,
    scan_file_lines,
    skip_quarantined,
)
from footfall.sources.notices import parse_arrivals

log = logging.getLogger(__name__)


def run_ingest(
    spark: SparkSession, landing: LandingArea, output_path: str
) -> dict[str, WrittenTable]:
    """Validate every file; write ``events``, ``quarantine``, ``verdicts`` and ``counters``."""
    with stored_temporarily(
        validate_files(skip_quarantined(landing.read(spark)))
    ) as validated:
        return write_tables(ingest.ingest_tables(validated), output_path)


def run_quarantine_sweep(
    spark: SparkSession, landing: LandingArea, output_path: str
) -> dict[str, WrittenTable]:
    """Validate every file and copy it, unparsed, to either ``accepted`` or ``quarantine``."""
    with stored_temporarily(
        validate_files(skip_quarantined(landing.read(spark)))
    ) as validated:
        tables = {
            "accepted": ingest.accepted_files(validated),
            "quarantine": ingest.quarantine_files(validated),
        }
        return write_tables(tables, output_path)


def run_arrival_validation(
    notifications: DataFrame, landing: LandingArea, output_path: str
) -> dict[str, WrittenTable]:
    """Validate each file referenced by ``notifications`` once, regardless of redeliveries.

    Writes the tables of :func:`run_ingest`, the ``manifest`` of processed records, and the
    ``failed_records`` that resolve to no file. Counters are computed from the manifest to match
    monitoring: a redelivered valid file is counted again, with the size from its notification.
    """
    arrivals = parse_arrivals(notifications)
    validation_results = ingest.drop_accepted_content(
        validate_files(landing.fetch(arrivals))
    )
    with stored_temporarily(validation_results) as validated:
        manifest = ingest.ingest_manifest(arrivals, validated)
        tables = ingest.ingest_tables(validated) | {
            "events": parse_valid_lines(
                scan_file_lines(landing.fetch(validated.filter("valid")))
            ),
            "manifest": manifest.select(
                "delivery_id", "record_no", "object_key", "valid"
            ),
            "counters": ingest.ingest_metrics(manifest),
            "failed_records": ingest.failed_records(notifications, validated),
        }
        written = write_tables(tables, output_path)
    failed = written["failed_records"]
    if failed.rows:
        log.warning(
            "%d records could not be processed; see %s", failed.rows, failed.path
        )
    return written


def run_compaction(
    spark: SparkSession, landing: LandingArea, output_path: str
) -> WrittenTable:
    """Compact valid files into the typed table ``compacted``, partitioned by date and type."""
    validated = validate_files(skip_quarantined(landing.read(spark)))
    events = cast_events(ingest.accepted_events(validated))
    ordered = events.select("object_key", "line_no", "event_date", *EVENT_FIELDS)
    return write_table(
        ordered, f"{output_path}/compacted", ["event_date", "event_type"]
    )


def run_quarantine_recovery(
    spark: SparkSession, landing: LandingArea, output_path: str
) -> dict[str, WrittenTable]:
    """Recover valid events from files that were rejected because of an invalid line.

    ``recovered`` holds them as JSON-lines files that would pass validation, and ``provenance``
    records the source of each. ``bad_lines`` holds the invalid lines with their errors.
    """
    with stored_temporarily(
        ingest.rejected_lines(validate_files(landing.read(spark)))
    ) as lines:
        valid = lines.filter("valid").drop("valid", "error")
        invalid = lines.filter(~F.col("valid")).drop("valid")
        written = write_tables({"provenance": valid, "bad_lines": invalid}, output_path)
        recovered = write_table(
            valid.select("line"), f"{output_path}/recovered", file_format="text"
        )
        return {**written, "recovered": recovered}


def run_lake_repartition(
    spark: SparkSession, landing: LandingArea, output_path: str
) -> WrittenTable:
    """Build a new lake, ``raw``, in which every file is valid and in the correct partition.

    Each valid line, even from an invalid file, is written unchanged to its date and event type
    partition. Rejected lines go to the table ``set_aside`` with a ``reason``. Returns that table.
    """
    lake_path = f"{output_path}/raw"
    if storage.glob_paths(spark, f"{lake_path}/*"):
        raise FileExistsError(
            f"{lake_path} is not empty; its lines would be filed twice"
        )
    lines = validate_events(scan_file_lines(skip_quarantined(landing.read(spark))))
    partition_cols = F.json_tuple("line", "event_type", "timestamp").alias(
        "event_type", "timestamp"
    )
    folder = F.when(F.col("valid"), lake_partition_path()).alias("folder")
    routed = lines.select("*", partition_cols).select(
        "object_key", "line_no", "line", "error", folder
    )
    with stored_temporarily(routed) as routed:
        rejected = routed.filter(F.col("folder").isNull()).select(
            "object_key",
            "line_no",
            "line",
            F.coalesce("error", F.lit("Unreadable timestamp")).alias("reason"),
        )
        written = write_table(rejected, f"{output_path}/set_aside")
        append_lake_lines(routed.filter(F.col("folder").isNotNull()), lake_path)
    return written
