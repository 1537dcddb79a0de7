"""Per-session page sequences and frequent sequential pattern mining."""

import math
from collections.abc import Sequence
from fractions import Fraction

import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import to_micros
from footfall.operators.joins import lookup_join
from footfall.operators.ordered import SLICE_WIDTH, with_slice
from footfall.session import checkpointed, materialize

SLICES_PER_CHUNK = 128
LONG_SESSION_STEPS = 10_000


def collect_sorted(value: str, order: Sequence[str]) -> Column:
    """Collect a group's ``value`` column into an array sorted by ``order``, then by ``value``."""
    return F.sort_array(F.collect_list(F.struct(*order, value)))[value]


def prune_sequence(items: Column, max_length: int) -> Column:
    """Drop array items that add no new subsequence of up to ``max_length`` items.

    An item's cost is the length of the shortest subsequence that requires its next occurrence
    and cannot be matched by an earlier one (Fleischer and Kufleitner, 2018). The output length
    depends on the number of distinct items, not on the input length. Chunks of a sequence can
    be pruned independently before they are concatenated.
    """

    def prune(sequence: Sequence[str]) -> list[str]:
        retained_items, costs = [], {}
        for item in sequence:
            cost = costs.get(item, 1)
            if cost <= max_length:
                retained_items.append(item)
                costs = {
                    other: min(old_cost, cost + 1) for other, old_cost in costs.items()
                }
                costs[item] = cost + 1
        return retained_items

    @F.pandas_udf("array<string>")
    def prune_udf(sequences: pd.Series) -> pd.Series:
        return sequences.map(prune)

    return prune_udf(items)


def frequent_sequences(
    steps: DataFrame,
    min_share: float,
    min_sessions: int,
    max_length: int,
    long_session_steps: int = LONG_SESSION_STEPS,
) -> DataFrame:
    """Return each frequent ``sequence`` (gaps allowed) with its support count in ``sessions``.

    ``steps`` has the columns ``session_id``, ``timestamp`` and ``item``. PrefixSpan needs each
    session as a single array, so infrequent items are dropped first and long sessions are pruned
    slice by slice. Neither step affects the support counts.
    """
    steps = checkpointed(steps)
    session_lengths = checkpointed(steps.groupBy("session_id").count())
    min_count = max(
        math.ceil(session_lengths.count() * Fraction(str(min_share))), min_sessions, 1
    )
    frequent_items = (
        steps.groupBy("item")
        .agg(F.countDistinct("session_id").alias("sessions"))
        .where(F.col("sessions") >= min_count)
    )
    frequent_steps = lookup_join(
        steps, materialize(frequent_items, "items"), ["item"], "left_semi"
    )
    long_sessions = materialize(
        session_lengths.where(F.col("count") > long_session_steps), "sessions"
    )
    sequences = checkpointed(
        _collect_session_sequences(frequent_steps, long_sessions, max_length)
    )
    sequence_count = sequences.count()
    if not sequence_count:
        return steps.sparkSession.createDataFrame(
            [], "sequence array<string>, sessions bigint"
        )

    # PrefixSpan takes a fraction and rounds the resulting count up, so subtract half a session.
    prefix_span = PrefixSpan(
        minSupport=(min_count - 0.5) / sequence_count, maxPatternLength=max_length
    )
    patterns = prefix_span.findFrequentSequentialPatterns(
        sequences.select(
            F.transform("items", lambda item: F.array(item)).alias("sequence")
        )
    )
    return patterns.select(
        F.flatten("sequence").alias("sequence"), F.col("freq").alias("sessions")
    )


def _collect_session_sequences(
    steps: DataFrame, long_sessions: DataFrame, max_length: int
) -> DataFrame:
    """Collect each session's ``items``. Only the rare long sessions go through the pandas UDF."""
    short_steps = lookup_join(steps, long_sessions, ["session_id"], "left_anti")
    long_steps = lookup_join(steps, long_sessions, ["session_id"], "left_semi")
    short_sequences = short_steps.groupBy("session_id").agg(
        collect_sorted("item", ["timestamp"]).alias("items")
    )
    return short_sequences.unionByName(
        _collect_pruned_sequences(long_steps, max_length)
    )


def _collect_pruned_sequences(steps: DataFrame, max_length: int) -> DataFrame:
    """Collect and prune items in stages: per slice, per chunk of slices, then per session."""

    def prune_items(sequences: DataFrame) -> DataFrame:
        return sequences.withColumn("items", prune_sequence(F.col("items"), max_length))

    merged_items = F.flatten(collect_sorted("items", ["part"])).alias("items")
    chunk_id = F.floor(F.col("part") / to_micros(SLICES_PER_CHUNK * SLICE_WIDTH))
    return (
        with_slice(steps, "part", ["session_id"])
        .groupBy("session_id", "part")
        .agg(collect_sorted("item", ["timestamp"]).alias("items"))
        .transform(prune_items)
        .groupBy("session_id", chunk_id)
        .agg(F.min("part").alias("part"), merged_items)
        .transform(prune_items)
        .groupBy("session_id")
        .agg(merged_items)
        .transform(prune_items)
    )
