"""Approximate and sampling queries, which have no exact expected result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics import estimates
from footfall.jobs.summaries import run_session_sample, run_user_sketches
from footfall.session import new_scratch_path
from footfall.sources.tables import event_log


def approx_funnel_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily user sketches and use them to estimate daily, weekly and total distinct users."""
    sketch_table = run_user_sketches(
        event_log(spark, data_dir), new_scratch_path(spark, "sketches")
    )
    return estimates.estimate_users(sketch_table.read(spark))


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of dwell time by page type and device."""
    return estimates.approx_dwell_quantiles(event_log(spark, data_dir))


def approx_frequent_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent search terms using bounded memory."""
    return estimates.approx_frequent_searches(event_log(spark, data_dir))


def sample_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% sample of complete sessions and count events per session."""
    sample_table = run_session_sample(
        event_log(spark, data_dir), new_scratch_path(spark, "sample")
    )
    return (
        sample_table.read(spark).groupBy("session_id").agg(F.count("*").alias("events"))
    )
