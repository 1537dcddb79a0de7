"""Start streaming queries that write each batch exactly once."""

import json
import logging
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.sinks.batches import BatchStore, KeyedTable

log = logging.getLogger(__name__)

# Streams without a watermark accumulate more state than fits on the JVM heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_REPORT_INTERVAL_SECONDS = 5

# Starting a query temporarily changes the session config, so queries start one at a time.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamTarget:
    """Output path, checkpoint location and trigger interval for a streaming query.

    Reuse both paths together to resume a query. With an ``interval`` such as ``"1 minute"``, the
    query runs until stopped. Without one, it processes all available input in as many batches as
    needed and then terminates.
    """

    output_path: str
    progress_path: str
    interval: str | None = None


def append_rows(df: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append a stream to a Parquet table using the transaction log of Spark's file sink."""
    writer = df.writeStream.format("parquet").option("path", target.output_path)
    return _start_query(df.sparkSession, writer, target)


def upsert_rows(
    df: DataFrame, table: KeyedTable, target: StreamTarget
) -> StreamingQuery:
    """Upsert the rows that each batch changes in a streaming aggregate."""
    return for_each_new_batch(df, table.upsert, target)


def for_each_new_batch(
    df: DataFrame,
    commit_batch: Callable[[BatchStore, int, DataFrame], None],
    target: StreamTarget,
) -> StreamingQuery:
    """Call ``commit_batch`` for each batch not yet committed to the target's store."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = BatchStore(batch_df.sparkSession, target.output_path)
        if store.has(batch_id):
            # A replayed batch must not be rewritten, but it must still run to commit its state.
            log.info("Batch %d is in %s already", batch_id, store.path)
            batch_df.write.format("noop").mode("append").save()
        else:
            commit_batch(store, batch_id, batch_df)

    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start_query(df.sparkSession, writer, target)


def run_on_trigger(
    spark: SparkSession, callback: Callable[[BatchStore], None], target: StreamTarget
) -> StreamingQuery:
    """Run ``callback`` at the target's interval, or once if no interval is set.

    The callback uses the store to determine which input is new.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        callback(BatchStore(batch_df.sparkSession, target.output_path))

    rate_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    # The rate source does not need to resume, so each run uses a fresh checkpoint.
    run_target = replace(
        target, progress_path=f"{target.progress_path}/ticks/{uuid.uuid4().hex}"
    )
    return _start_query(
        spark, rate_df.writeStream.foreachBatch(process_batch), run_target
    )


def await_termination(query: StreamingQuery) -> Counter[str]:
    """Wait for a query to terminate and return its ``late_rows`` and ``corrupt_lines`` totals.

    Nonzero counts are also logged per batch. Late rows are counted by the operator that drops
    them, which may run after duplicates have been merged.
    """
    totals = Counter()
    last_batch_id = -1
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
        for progress in query.recentProgress:
            if progress.numInputRows and progress.batchId > last_batch_id:
                last_batch_id = progress.batchId
                late_count = sum(
                    op.numRowsDroppedByWatermark for op in progress.stateOperators
                )
                metrics = json.loads(progress.json).get("observedMetrics", {})
                corrupt_count = metrics.get("input", {}).get("corrupt_lines", 0)
                if dropped := +Counter(
                    late_rows=late_count, corrupt_lines=corrupt_count
                ):
                    log.warning("Batch %d left out %s", last_batch_id, dict(dropped))
                    totals += dropped
    return totals


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, target: StreamTarget
) -> StreamingQuery:
    trigger = (
        {"processingTime": target.interval}
        if target.interval
        else {"availableNow": True}
    )
    with _START_LOCK, _default_settings(spark, ROCKSDB_STATE_CONF):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", target.progress_path)
            .start()
        )


@contextmanager
def _default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the config at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
