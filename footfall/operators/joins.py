"""Joins that stay balanced when join keys are skewed."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import add_duration, time_bucket
from footfall.operators.ordered import with_running_aggregate, with_slice


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with one or a few rows per key, using null-safe equality.

    Adaptive query execution uses runtime sizes to broadcast a small table or split skewed
    partitions. It can only split a join that has its own shuffles, whereas a plain join shares
    one with an adjacent aggregation on the same key. The null-safe condition hashes the keys
    differently, which guarantees dedicated shuffles.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def as_of_join(
    rows: DataFrame, history: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Join each row to the latest ``history`` row for its key at or before its ``timestamp``.

    ``history`` must have at most one row per key and timestamp. The match is added as the struct
    column ``name``, which is null if there is none. Null keys and timestamps never match. To avoid
    a range join, both sides are unioned and the latest match is forward-filled in time order.
    """
    value_columns = [
        column for column in history.columns if column not in (*keys, "timestamp")
    ]
    entries = history.dropna(subset=[*keys, "timestamp"]).select(
        *keys, "timestamp", F.struct("timestamp", *value_columns).alias("_entry")
    )
    # Rows with a null timestamp sort first. Salt them to avoid a skewed slice.
    salt = F.when(
        F.col("timestamp").isNull(), F.pmod(F.xxhash64(*rows.columns), F.lit(4096))
    )
    merged = with_running_aggregate(
        with_slice(rows.unionByName(entries, allowMissingColumns=True), "_slice", keys),
        name,
        F.max,
        F.col("_entry"),
        keys=keys,
        slices=[F.col("_slice"), salt],
        order=["timestamp", F.col("_entry").isNull()],
    )
    return merged.filter(F.col("_entry").isNull()).drop("_entry", "_slice")


def flag_followed_within(
    rows: DataFrame,
    follow_ups: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    name: str,
) -> DataFrame:
    """Flag rows whose key occurs in ``follow_ups`` at most ``max_gap`` after their ``timestamp``.

    Both bounds are inclusive, and null keys and timestamps never match. Events are bucketed into
    intervals of ``max_gap``. A row is flagged if the last follow-up in its bucket is at or after
    it, or the first in the next bucket is within ``max_gap``. Each row therefore joins to one
    summary row instead of every candidate.
    """
    bucket = time_bucket("timestamp", max_gap)
    summaries = (
        follow_ups.dropna(subset=[*keys, "timestamp"])
        .withColumn("_back", F.explode(F.lit([0, 1])))
        .groupBy(*keys, (bucket - F.col("_back")).alias("_bucket"))
        .agg(
            F.max(F.when(F.col("_back") == 0, F.col("timestamp"))).alias("_last_here"),
            F.min(F.when(F.col("_back") == 1, F.col("timestamp"))).alias("_first_next"),
        )
    )
    in_same_bucket = F.col("_last_here") >= F.col("timestamp")
    in_next_bucket = F.col("_first_next") <= add_duration("timestamp", max_gap)
    return lookup_join(
        rows.withColumn("_bucket", bucket), summaries, [*keys, "_bucket"], "left"
    ).select(
        *rows.columns,
        F.coalesce(in_same_bucket | in_next_bucket, F.lit(False)).alias(name),
    )
