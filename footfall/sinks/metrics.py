"""Publish metric tables as Parquet, each in a directory named after the table."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall import storage
from footfall.operators.cleaning import add_event_date
from footfall.session import persisted
from footfall.sinks.tables import WrittenTable, write_table, write_tables


def sink_metrics(
    metrics: Mapping[str, DataFrame], base_path: str, run_date: date | None = None
) -> dict[str, WrittenTable]:
    """Publish metric tables, partitioning those with a ``timestamp`` column by its UTC date.

    Any existing ``event_date`` column in those tables is recomputed.
    """
    dated_metrics = {
        name: add_event_date(rows) if "timestamp" in rows.columns else rows
        for name, rows in metrics.items()
    }
    return sink_metrics_keep_date(dated_metrics, base_path, run_date)


def sink_metrics_keep_date(
    metrics: Mapping[str, DataFrame], base_path: str, run_date: date | None = None
) -> dict[str, WrittenTable]:
    """Overwrite metric tables, partitioning each by its existing ``event_date`` column.

    If that column is missing, it is derived from ``timestamp``. Aggregates have neither: they
    overwrite only the ``run_date`` partition if one is given, and are otherwise unpartitioned.
    """

    def write_metric(rows: DataFrame, path: str) -> WrittenTable:
        if "event_date" in rows.columns:
            return write_table(rows, path, ["event_date"])
        if "timestamp" in rows.columns:
            return write_table(add_event_date(rows), path, ["event_date"])
        if run_date is not None:
            return replace_dates(
                rows.withColumn("event_date", F.lit(run_date)), path, [run_date]
            )
        return write_table(rows, path)

    return write_tables(metrics, base_path, write_metric)


def replace_dates(rows: DataFrame, path: str, dates: Collection[date]) -> WrittenTable:
    """Overwrite the partitions for ``dates`` with the matching ``rows``, preserving all others.

    Partitions that no longer have rows are emptied; a dynamic overwrite would leave them stale.
    """
    spark = rows.sparkSession
    rows = rows.filter(event_date_in(dates))
    partition_dirs = storage.glob_paths(spark, f"{path}/event_date=*")
    existing_dates = {
        partition_dir.rpartition("=")[2] for partition_dir in partition_dirs
    }
    dates_to_overwrite = {day for day in dates if day.isoformat() in existing_dates}
    if not dates_to_overwrite:
        return write_table(rows, path, ["event_date"], keep_other_partitions=True)

    with persisted(rows):
        for day in dates_to_overwrite.difference(collect_event_dates(rows)):
            write_table(rows.drop("event_date").limit(0), f"{path}/event_date={day}")
        return write_table(rows, path, ["event_date"], keep_other_partitions=True)


def event_date_in(dates: Collection[date]) -> Column:
    """Build an ``event_date IN (...)`` predicate that enables partition pruning on stored tables."""
    # Use SQL literals, because very old Python dates are altered when passed to the JVM.
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return F.expr(f"event_date IN ({literals})") if dates else F.lit(False)


def collect_event_dates(rows: DataFrame) -> list[date]:
    """Collect the sorted, distinct event dates. Result size depends on date range, not row count."""
    return sorted(
        row.event_date
        for row in rows.select("event_date").dropna().distinct().collect()
    )
