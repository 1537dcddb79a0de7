"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup_join
from footfall.operators.ordered import with_running_aggregate

# Values are sliced on a log scale, so each slice has a relative width of about 0.1%.
SLICES_PER_LOG_UNIT = 1024


def exact_medians(
    histogram: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Return the median of ``column`` per key, where each row represents ``count`` observations.

    An even number of observations gives the mean of the middle two. The built-in ``median``
    collects all distinct values of a group in one task, so this ranks them per slice instead.
    """
    ranked = with_running_aggregate(
        histogram.select(*keys, column, "count"),
        "_last_rank",
        F.sum,
        F.col("count"),
        keys=keys,
        slices=[
            F.floor(F.signum(column) * F.log1p(F.abs(column)) * SLICES_PER_LOG_UNIT)
        ],
        order=[column],
    )
    totals = histogram.groupBy(*keys).agg(F.sum("count").alias("_total"))
    midpoint = F.col("_total") / 2
    return (
        lookup_join(ranked, totals, keys)
        .filter(
            midpoint.between(F.col("_last_rank") - F.col("count"), F.col("_last_rank"))
        )
        .groupBy(*keys)
        .agg((F.min(column) / 2 + F.max(column) / 2).alias(name))
    )
