"""Appending raw events to the lake: JSON lines in ``raw/year=2024/January/05/click``."""

import logging
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall import storage
from footfall.functions.parsing import parsed
from footfall.schema import EVENT_TYPES
from footfall.sinks.tables import write_table
from footfall.sources.events import parse_lines
from footfall.sources.lake import MONTH_NAMES

log = logging.getLogger(__name__)


def lake_partition_path() -> Column:
    """Build a raw event's partition path from the date in its timestamp, without UTC conversion.

    Returns null if the timestamp cannot be parsed or the event type is unknown.
    """
    timestamp = F.trim("timestamp")
    month = F.get(F.lit(list(MONTH_NAMES)), timestamp.substr(6, 2).try_cast("int") - 1)
    segments = (timestamp.substr(1, 4), month, timestamp.substr(9, 2), "event_type")
    is_routable = (
        F.col("event_type").isin(*EVENT_TYPES) & parsed("timestamp").isNotNull()
    )
    return F.when(is_routable, F.format_string("year=%s/%s/%s/%s", *segments))


def sink_raw_lake(raw_events: DataFrame, root: str) -> None:
    """Append raw events to the lake under ``root``. Those with no partition go to ``unroutable``."""
    _route_events(raw_events.withColumn("line", F.to_json(F.struct("*"))), root)


def sink_raw_lines(lines: DataFrame, root: str) -> None:
    """Like :func:`sink_raw_lake`, but write each ``line`` verbatim, including corrupt lines."""
    _route_events(parse_lines(lines), root)


def _route_events(events: DataFrame, root: str) -> None:
    routed_df = events.select(lake_partition_path().alias("folder"), "line")
    append_lake_lines(routed_df.filter(F.col("folder").isNotNull()), f"{root}/raw")
    unroutable_df = routed_df.filter(F.col("folder").isNull()).drop("folder")
    write_table(unroutable_df, f"{root}/unroutable", mode="append", file_format="text")


def append_lake_lines(lines: DataFrame, lake_path: str) -> int:
    """Append each ``line`` to its ``folder`` under ``lake_path`` and return the line count.

    Spark only writes ``column=value`` partition directories, so files are staged in that layout
    and then moved into place. File names are unique, so existing files are never overwritten.
    """
    spark = lines.sparkSession
    storage.make_folder(spark, lake_path)
    with storage.temporary_folder(spark, lake_path.rpartition("/")[0]) as staging_dir:
        staged = write_table(
            lines.select("folder", "line"), staging_dir, ["folder"], "append", "text"
        )
        for path in storage.glob_paths(spark, f"{staging_dir}/folder=*/part-*"):
            partition_dir, stem = re.search(
                r"/folder=([^/]+)/([^/]+)\.txt$", path
            ).groups()
            storage.move(
                spark, path, f"{lake_path}/{unquote(partition_dir)}/{stem}.json"
            )
    log.info("Filed %d lines in %s", staged.rows, lake_path)
    return staged.rows
