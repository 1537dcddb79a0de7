"""Deduplication and watermark helpers that limit skew and optionally bound streaming state."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.parsing import parsed


def with_watermark(
    df: DataFrame, time_col: str, lateness: timedelta | None
) -> DataFrame:
    """Add a watermark on ``time_col`` with a delay of ``lateness``, unless it is ``None``."""
    if lateness is None:
        return df
    return df.withWatermark(time_col, f"{lateness.total_seconds():.0f} seconds")


def dedup_within_partitions(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch of a partition, without a shuffle.

    Unlike in a batch query, a streaming ``distinct`` shuffles every row. Without this step, a
    heavily duplicated event would cause skew by sending all its copies to one task.
    """

    def dedup_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(dedup_batches, df.schema)


def dedup_event_stream(raw: DataFrame, lateness: timedelta | None) -> DataFrame:
    """Keep the first occurrence of each raw event, storing only a compact key in state."""
    events = dedup_within_partitions(raw).withColumn("_key", _dedup_key(raw.columns))
    if lateness is None:
        return events.dropDuplicates(["_key"]).drop("_key")
    watermarked = with_watermark(
        events.withColumn("_time", parsed("timestamp")), "_time", lateness
    )
    return watermarked.dropDuplicates(["_key", "_time"]).drop("_key", "_time")


def _dedup_key(fields: Sequence[str]) -> Column:
    """Build a key from the raw timestamp's minute prefix and the SHA-256 of all ``fields``.

    Hashing the lengths marks field boundaries and distinguishes null from empty. The prefix
    co-locates events that arrive together in the state store, so old files are rarely accessed.
    """
    lengths = (F.coalesce(F.octet_length(field), F.lit(-1)) for field in fields)
    digest = F.unhex(F.sha2(F.concat_ws(",", *lengths, *fields), 256))
    minute_prefix = F.substring(
        F.concat_ws("", "timestamp"), 1, len("2024-01-05T12:30")
    )
    return F.concat(minute_prefix.cast("binary"), digest)
