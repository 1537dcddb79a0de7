"""Write tables and return metadata about each write."""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WrittenTable:
    """The result of one write: the table's path, schema and format, and the rows written."""

    path: str
    rows: int
    schema: StructType = field(repr=False)
    file_format: str = "parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full table with the schema it was written with, even if it is empty."""
        return spark.read.load(self.path, self.file_format, self.schema).select(
            *self.schema.names
        )


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    file_format: str = "parquet",
    keep_other_partitions: bool = False,
    rebalance: bool = True,
) -> WrittenTable:
    """Write ``rows`` to ``path``, counting them in the same pass.

    Rows are first rebalanced on the partition columns. Small partitions get one file and large ones
    are split, so the file count scales with data size and no task writes a whole skewed partition.
    Disable ``rebalance`` if the rows are already evenly range-partitioned on those columns.
    """
    output_df = (
        rows.hint("rebalance", *partition_by) if partition_by and rebalance else rows
    )
    observation = Observation()
    output_df.observe(observation, F.count("*").alias("rows")).write.save(
        path,
        file_format,
        mode,
        list(partition_by),
        partitionOverwriteMode="dynamic" if keep_other_partitions else "static",
    )
    written = WrittenTable(path, observation.get["rows"], rows.schema, file_format)
    log.info("Wrote %d rows to %s", written.rows, path)
    return written


def write_tables(
    tables: Mapping[str, DataFrame],
    base_path: str,
    write_fn: Callable[[DataFrame, str], WrittenTable] = write_table,
) -> dict[str, WrittenTable]:
    """Write each table to ``<base_path>/<name>``.

    Writes run concurrently so that one write's small final stages do not leave the cluster idle.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(rows.sparkSession)(write_fn),
                rows,
                f"{base_path}/{name}",
            )
            for name, rows in tables.items()
        }
    return {name: future.result() for name, future in futures.items()}


def read_written_tables(
    spark: SparkSession, tables: Mapping[str, WrittenTable]
) -> dict[str, DataFrame]:
    """Read back the tables written by a job."""
    return {name: table.read(spark) for name, table in tables.items()}
