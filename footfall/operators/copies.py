"""Deduplication helpers for tables that are too large to hold in memory or to shuffle twice.

A plain ``distinct`` first aggregates each input split in a hash table. When most rows are unique,
this partial aggregation saves nothing, and a highly compressed split expands to gigabytes in
memory. These helpers shuffle first, so that each task holds a partition of controlled size.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall import storage
from footfall.operators.joins import lookup_join
from footfall.session import checkpointed, materialize

# Target task size, in rows and in compressed input bytes.
TASK_ROWS = 200_000
TASK_FILE_BYTES = 3 * 2**20

# Sampling fraction. The sample only affects partitioning, never the results.
SAMPLE_SHARE = 0.001

# Up to this partition count, Spark writes shuffle files directly. Above it, each map task buffers
# and sorts its whole split. That uses more memory than deduplicating an oversized partition, so
# the session's higher setting applies only once tasks exceed MAX_SHARES_PER_TASK times the target.
UNBUFFERED_PARTITIONS = 200
MAX_SHARES_PER_TASK = 10

MAX_BROADCAST_HASHES = 4_000_000

# Groups larger than this fraction of the target task size are salted across all partitions.
MAX_GROUP_SHARE = 0.1
SPREAD = "_spread"


def is_large(rows: DataFrame) -> bool:
    """Return whether the input files of ``rows`` need more tasks than Spark would plan."""
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism, _get_shuffle_partitions(rows)
    )
    return _estimate_task_count(rows) > parallelism


def gather_copies(
    rows: DataFrame,
    floods: bool = True,
    ranged_by: str | None = None,
    together: str | None = None,
) -> DataFrame:
    """Repartition ``rows`` to co-locate duplicates, preserving every distinct row.

    Hot rows, which have enough duplicates to fill half a task, are detected by sampling and
    deduplicated before the shuffle. ``floods=False`` skips that extra pass over ``rows``.
    ``ranged_by`` range-partitions the result by the given column.

    Alternatively, ``together`` partitions by the given column and salts only the large groups, so
    that a downstream aggregation on it shuffles one row per group instead of every row. This
    always samples, and adds the salt column :data:`SPREAD`, which is equal for duplicate rows.
    """
    if floods or together:
        sample_counts = _sample_duplicate_counts(rows)
        rows, num_tasks = _dedup_hot_rows(rows, sample_counts)
    else:
        num_tasks = _estimate_task_count(rows)
    num_partitions = _clamp_partition_count(rows, num_tasks)
    # Exclude floating-point keys: grouping normalises them, which would trigger another shuffle.
    keys = [
        name for name, dtype in rows.dtypes if dtype not in ("float", "double")
    ] or rows.columns
    if ranged_by:
        return rows.repartitionByRange(
            num_partitions, *dict.fromkeys([ranged_by, *keys])
        )
    if together:
        return _with_salt(rows, sample_counts, together, keys).repartition(
            num_partitions, together, SPREAD
        )
    return rows.repartition(num_partitions, *keys)


def _sample_duplicate_counts(rows: DataFrame) -> DataFrame:
    sample = rows.sample(SAMPLE_SHARE, seed=0)
    return checkpointed(
        sample.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    )


def _with_salt(
    rows: DataFrame, sample_counts: DataFrame, group_key: str, keys: list[str]
) -> DataFrame:
    """Add a salt column: a hash of ``keys`` for rows in large groups, and null otherwise."""
    group_sizes = sample_counts.groupBy(group_key).agg(F.sum("_copies").alias("_size"))
    large_groups = group_sizes.filter(
        F.col("_size") > SAMPLE_SHARE * TASK_ROWS * MAX_GROUP_SHARE
    )
    salt = F.when(F.col("_size").isNotNull(), F.xxhash64(*keys))
    joined = lookup_join(rows, F.broadcast(large_groups), [group_key], "left")
    return joined.withColumn(SPREAD, salt).drop("_size")


def _dedup_hot_rows(rows: DataFrame, sample_counts: DataFrame) -> tuple[DataFrame, int]:
    """Deduplicate hot rows and estimate the number of tasks needed for the remaining rows."""
    is_hot = F.col("_copies") > SAMPLE_SHARE * TASK_ROWS / 2
    non_hot_sum = F.zeroifnull(F.sum(F.when(~is_hot, F.col("_copies"))))
    hot_count, non_hot_count = sample_counts.agg(
        F.count_if(is_hot), non_hot_sum
    ).first()
    if hot_count:
        hot_rows = sample_counts.filter(is_hot).drop("_copies")
        rows = lookup_join(
            rows, F.broadcast(hot_rows), rows.columns, "left_anti"
        ).union(hot_rows)
    return rows, math.ceil(non_hot_count / SAMPLE_SHARE / TASK_ROWS)


def drop_existing_rows(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop rows that match an ``existing`` row on all of its columns, using null-safe equality.

    The tables are first compared by row hash, and only rows whose hash occurs in both are
    shuffled and compared in full. Falls back to a full anti join if there are too many common
    hashes to broadcast.
    """
    if existing.isEmpty():
        return rows
    row_hash = F.xxhash64(*existing.columns)
    old_hashes, new_hashes = (
        df.select(row_hash.alias("_hash")) for df in (existing, rows)
    )
    common_hashes = materialize(
        old_hashes.join(new_hashes, "_hash", "left_semi"), "hashes"
    )
    if common_hashes.count() > MAX_BROADCAST_HASHES:
        return _anti_join(rows, existing)

    def join_on_hash(df: DataFrame, how: str) -> DataFrame:
        return df.join(F.broadcast(common_hashes), row_hash == F.col("_hash"), how)

    collisions = _anti_join(
        join_on_hash(rows, "left_semi"), join_on_hash(existing, "left_semi")
    )
    return join_on_hash(rows, "left_anti").union(materialize(collisions, "lookalikes"))


def _anti_join(rows: DataFrame, existing: DataFrame) -> DataFrame:
    return lookup_join(rows, existing, existing.columns, "left_anti")


def _clamp_partition_count(rows: DataFrame, num_tasks: int) -> int:
    max_partitions = UNBUFFERED_PARTITIONS
    if num_tasks > max_partitions * MAX_SHARES_PER_TASK:
        max_partitions = max(max_partitions, _get_shuffle_partitions(rows))
    return max(1, min(num_tasks, max_partitions))


def _estimate_task_count(rows: DataFrame) -> int:
    input_bytes = storage.estimate_size(rows.sparkSession, rows.inputFiles())
    return math.ceil(input_bytes / TASK_FILE_BYTES)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
