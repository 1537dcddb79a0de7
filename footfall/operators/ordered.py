"""Window operations on groups that may be too large for one task.

A window over a whole session or user sends all its rows to one task. These operators split each
group into ordered slices, process the slices in parallel, and combine the results using one or
two boundary rows per slice. A group's sequential work therefore scales with its time span rather
than its row count. Time buckets that contain a burst are split further.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import to_micros, time_bucket

SLICE_WIDTH = timedelta(minutes=10)

# A key's time bucket is a burst if it exceeds both BURST_ROWS and 1 / MAX_BURSTS of all rows.
# The second condition keeps the number of bursts below MAX_BURSTS, few enough to broadcast.
BURST_ROWS = 100_000
MAX_BURSTS = 1_000_000


def time_slice(timestamp: Column | str) -> Column:
    """Return the index of the ``SLICE_WIDTH`` time bucket that contains ``timestamp``."""
    return time_bucket(timestamp, SLICE_WIDTH)


def with_slice(rows: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """Add a slice id that increases with ``timestamp`` and splits each key into bounded slices.

    A slice is one time bucket or, in a burst, an equal-width interval of the burst's duration.
    Rows with the same timestamp share a slice, and null timestamps get a null slice id.
    """
    micros = F.unix_micros("timestamp")
    bucket = time_slice("timestamp")
    bucketed = rows.withColumn("_period", F.struct(*keys, bucket))
    bucket_stats = bucketed.groupBy("_period").agg(
        F.count(micros).alias("rows"), (F.max(micros) - F.min(micros) + 1).alias("span")
    )
    threshold = F.greatest(
        F.lit(BURST_ROWS), bucket_stats.agg(F.sum("rows") / MAX_BURSTS).scalar()
    )
    width = F.ceil(F.col("span") * BURST_ROWS / F.col("rows"))
    bursts = bucket_stats.filter(F.col("rows") > threshold).select(
        "_period", width.alias("_width")
    )
    start = F.greatest(
        bucket * to_micros(SLICE_WIDTH), micros - F.pmod(micros, F.col("_width"))
    )
    joined = bucketed.join(F.broadcast(bursts), "_period", "left")
    return joined.select(*rows.columns, start.alias(name))


def with_running_aggregate(
    rows: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    slices: Sequence[Column],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add the running aggregate of ``value`` within each key, up to and including each row.

    ``agg_func`` must be able to merge its own partial results, like ``F.sum`` and ``F.max``.
    Sorting by ``slices`` must be consistent with ``order``. Each slice is seeded with one extra
    row that holds the aggregate of all preceding slices.
    """
    slice_columns = {f"_slice_{level}": column for level, column in enumerate(slices)}
    sliced = rows.withColumns(
        {**slice_columns, "_value": value, "_is_input": F.lit(True)}
    )

    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy(*slice_columns)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        sliced.groupBy(*keys, *slice_columns)
        .agg(agg_func("_value").alias("_value"))
        .withColumns(
            {
                "_value": agg_func("_value").over(prefix_window),
                "_is_input": F.lit(False),
            }
        )
        .filter(F.col("_value").isNotNull())
    )

    running_window = (
        Window.partitionBy(*keys, *slice_columns)
        .orderBy("_is_input", *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(name, agg_func("_value").over(running_window))
        .filter("_is_input")
        .select(*rows.columns, name)
    )


def with_previous(
    rows: DataFrame,
    name: str,
    value: str,
    keys: Sequence[str],
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add the lag of ``value`` within each key, ordered by ``timestamp`` and then ``ties``."""
    return _with_neighbour(
        rows, name, value, keys, [F.asc(c) for c in ("timestamp", *ties)]
    )


def with_next(
    rows: DataFrame,
    name: str,
    value: str,
    keys: Sequence[str],
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add the lead of ``value`` within each key, ordered by ``timestamp`` and then ``ties``."""
    return _with_neighbour(
        rows, name, value, keys, [F.desc(c) for c in ("timestamp", *ties)]
    )


def _with_neighbour(
    rows: DataFrame, name: str, value: str, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    lagged = with_slice(rows, "_slice", keys).withColumns(
        {
            name: F.lag(value).over(slice_window),
            "_opens": F.lag(F.lit(False), default=True).over(slice_window),
            "_closes": F.lead(F.lit(False), default=True).over(slice_window),
        }
    )
    # The first row of each slice takes its lag value from the last row of the previous slice.
    boundary_window = Window.partitionBy(*keys).orderBy(*order, F.desc("_opens"))
    first_rows = (
        lagged.filter(F.col("_opens") | F.col("_closes"))
        .withColumn(name, F.lag(value).over(boundary_window))
        .filter("_opens")
    )
    return (
        lagged.filter(~F.col("_opens"))
        .unionByName(first_rows)
        .select(*rows.columns, name)
    )


def top_k_per_group(
    rows: DataFrame, k: int, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows per ``by`` group, or overall, with the row number in ``place``.

    Each task keeps only its local top ``k`` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    if by:
        return rows.withColumn("place", row_number).filter(F.col("place") <= k)
    return rows.orderBy(*order).limit(k).withColumn("place", row_number)
