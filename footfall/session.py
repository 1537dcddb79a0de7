"""SparkSession setup and shared storage for intermediate results."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from footfall import storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    app_name: str = "footfall", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with adaptive query execution (AQE), which joins rely on to handle skew.

    Set the master, memory and shuffle partition count through ``spark-submit`` or ``settings``.
    """
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a folder that goes when Python
    ends. On a cluster, a folder on one machine would be invisible to the others.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir:
        if not current_dir.startswith(f"{storage.qualified(spark, configured_dir)}/"):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="footfall-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path in shared storage."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    Unlike a checkpoint, which keeps its plan's size estimate, the table reports its actual size.
    A join can then broadcast a small result without first shuffling the other side, and estimates
    do not compound across loop iterations.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, prefix))


@contextmanager
def stored_temporarily(
    rows: DataFrame, *partition_by: str, writer: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Store ``rows`` in a scratch table for the duration of a ``with`` block.

    Prefer this to caching when many large queries read the data: each gets column pruning,
    identical shuffles are reused within a query, and the data survives executor loss. If
    ``writer`` is given, the rows are computed with that session's configuration.
    """
    spark = rows.sparkSession
    with storage.temporary_folder(spark, get_shared_dir(spark)) as temp_dir:
        yield _write_and_read(rows, f"{temp_dir}/table", partition_by, writer)


def _write_and_read(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    writer: SparkSession | None = None,
) -> DataFrame:
    source_df = _rebind_to_session(rows, writer) if writer else rows
    source_df.write.parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _rebind_to_session(rows: DataFrame, session: SparkSession) -> DataFrame:
    view_name = f"rows_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def fixed_plan_session(spark: SparkSession, max_partitions: int) -> SparkSession:
    """Clone ``spark`` with AQE disabled and at most ``max_partitions`` shuffle partitions.

    AQE launches a job and replans at every shuffle, which is needless overhead for a long chain
    of shuffles known to have no skew. The original session's configuration is unchanged.
    """
    session = _clone_session(spark)
    conf_key = "spark.sql.shuffle.partitions"
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set(
        conf_key, max(1, min(max_partitions, int(spark.conf.get(conf_key))))
    )
    return session


def concurrent_writer_session(spark: SparkSession, max_partitions: int) -> SparkSession:
    """Clone ``spark`` so each task can write up to ``max_partitions`` partitions concurrently.

    Otherwise each task sorts its rows by partition, and compressed input yields many rows per task.
    """
    session = _clone_session(spark)
    # Spark falls back to sorting as soon as the limit is reached, not when it is exceeded.
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", max_partitions + 1)
    return session


def _clone_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files as soon as it finishes, within a ``with`` block.

    Otherwise they remain until the next garbage collection, long after the output table has
    been written.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost cache blocks are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()
