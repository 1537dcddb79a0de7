"""Read the shop's source tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from footfall.schema import TABLE_SCHEMAS
from footfall.sources.landing import LandingArea, skip_quarantined


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table, such as ``shoppers``, ``product_catalog`` or ``purchases``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event history as 21 string columns, including duplicates and invalid values."""
    return read_table(spark, data_dir, "event_log")


def landing_area(data_dir: str) -> LandingArea:
    """Return the landing area, backed by a Parquet table with one row per file."""
    return LandingArea(f"{data_dir}/landing_files.parquet", packed=True)


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing files, excluding those already quarantined."""
    return skip_quarantined(landing_area(data_dir).read(spark))
