"""Tests for temporary tables partitioned by a low-cardinality column."""

from pyspark.sql import functions as F

from footfall.session import concurrent_writer_session, stored_temporarily
from tests.comparison import assert_same_rows

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_concurrent_partition_writes_leave_session_config_unchanged(spark):
    df = spark.range(60).withColumn("kind", F.nullifzero(F.col("id") % 6))
    writer_session = concurrent_writer_session(spark, 6)
    with stored_temporarily(df, "kind", writer=writer_session) as stored_df:
        assert_same_rows(stored_df, df)
    assert int(writer_session.conf.get(MAX_FILE_WRITERS_KEY)) > 6
    assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"
