"""Read the raw lake: JSON Lines partitioned by year, month name, day and event type."""

from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import storage
from footfall.schema import EVENT_TYPES, RAW_EVENT_SCHEMA
from footfall.sources.events import read_jsonl
from footfall.sources.landing import scan_jsonl

# Month directories use English names regardless of the system locale.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
LAKE_KEY_PATTERN = (
    rf"^raw/year=((?!0000)\d{{4}}/(?:{'|'.join(MONTH_NAMES)})/\d\d)/([^/]+)/[^/]+\z"
)
FOLDER_COLUMNS = ("folder_date", "folder_type")


def lake_files(files: DataFrame) -> DataFrame:
    """Filter to landed files at ``raw/year=YYYY/Month/DD/type/name`` and add partition columns."""
    date_str = F.regexp_extract("object_key", LAKE_KEY_PATTERN, 1)
    return files.withColumns(
        {
            "folder_date": F.try_to_date(date_str, "yyyy/MMMM/dd"),
            "folder_type": F.regexp_extract("object_key", LAKE_KEY_PATTERN, 2),
        }
    ).dropna(subset="folder_date")


def scan_raw_lake(
    files: DataFrame,
    start_date: date,
    end_date: date,
    event_types: Sequence[str] = EVENT_TYPES,
) -> DataFrame:
    """Read events from landed lake files for ``event_types`` and an inclusive date range.

    Files are selected by partition path alone, before parsing. Corrupt lines are dropped.
    """
    # Prefix filters are pushed down to the scan, which then skips row groups for other months.
    prefixes = (
        f"raw/{directory}/" for directory in _covering_folders(start_date, end_date)
    )
    prefix_filter = reduce(
        or_, map(F.col("object_key").startswith, prefixes), F.lit(False)
    )
    selected_files = lake_files(files.filter(prefix_filter)).filter(
        F.col("folder_date").between(start_date, end_date)
        & F.col("folder_type").isin(*event_types)
    )
    return (
        scan_jsonl(selected_files, FOLDER_COLUMNS)
        .filter(~F.col("corrupt"))
        .drop("corrupt")
    )


def _covering_folders(start_date: date, end_date: date) -> Iterator[str]:
    """Yield the month directories covering a date range, collapsing full years to the year."""
    for year in range(start_date.year, end_date.year + 1):
        start_month = start_date.month if year == start_date.year else 1
        months = MONTH_NAMES[
            start_month - 1 : end_date.month if year == end_date.year else None
        ]
        if months == MONTH_NAMES:
            yield f"year={year:04d}"
        else:
            yield from (f"year={year:04d}/{month}" for month in months)


def read_raw_lake(
    spark: SparkSession,
    root: str,
    start_date: date,
    end_date: date,
    event_types: Sequence[str] = EVENT_TYPES,
) -> DataFrame:
    """Read the given dates and event types from lake files, listing only matching partitions.

    Directories below the year may use bare values (``January/05/click``), as producers and
    :mod:`footfall.sinks.lake` do, or Hive-style names (``month=January/day=05/type=click``).
    """

    def build_glob(column: str, values: Sequence[str]) -> str:
        return "{" + ",".join(f"{value},{column}={value}" for value in values) + "}"

    dates = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    paths = []
    for (year, month), days in groupby(dates, key=lambda day: (day.year, day.month)):
        segments = (
            build_glob("month", [MONTH_NAMES[month - 1]]),
            build_glob("day", [f"{day.day:02d}" for day in days]),
            build_glob("type", event_types),
        )
        paths += storage.glob_paths(spark, "/".join((root, f"year={year}", *segments)))
    return (
        read_jsonl(spark, paths)
        if paths
        else spark.createDataFrame([], RAW_EVENT_SCHEMA)
    )


def read_lake_lines(spark: SparkSession, lake_path: str) -> DataFrame:
    """Read each ``line`` written by :mod:`footfall.sinks.lake`, with its partition ``folder``."""
    partition_dir = F.regexp_extract(
        "_metadata.file_path", r"/(year=\d+(?:/[^/]+){3})/[^/]+\z", 1
    )
    lines = spark.read.text(lake_path, recursiveFileLookup=True)
    return lines.select(partition_dir.alias("folder"), F.col("value").alias("line"))
