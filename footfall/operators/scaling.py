"""Z-score and min-max scaling using whole-table statistics.

The statistics are computed in scalar subqueries, so scaling is lazy and needs no join. When the
scale is undefined, the guarded variants fall back to defaults and the others return null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _stddev_or_null(value: Column | str) -> Column:
    # Rounding error from merging partial aggregates can give a constant column a nonzero stddev.
    return F.when(F.min(value) < F.max(value), F.stddev_samp(value))


def _or_default(statistic: Column, default: float) -> Column:
    return F.coalesce(F.nullifzero(statistic), F.lit(default))


def _scaling_params(centre: Column, scale: Column) -> Column:
    return F.struct(centre.alias("centre"), scale.alias("scale"))


def _apply_scaling(column: str, params: Column) -> Column:
    return F.try_divide(F.col(column) - params["centre"], params["scale"])


def guarded_moments(value: Column | str) -> Column:
    """Aggregate to the mean as ``centre`` and the sample standard deviation as ``scale``.

    A null mean defaults to 0, and a null or zero standard deviation to 1.
    """
    return _scaling_params(
        _or_default(F.avg(value), 0.0), _or_default(_stddev_or_null(value), 1.0)
    )


def guarded_range(value: Column | str) -> Column:
    """Aggregate to the minimum as ``centre`` and the range as ``scale``.

    A null minimum defaults to 0, and a null or zero maximum to 1. If the resulting range is 0, it
    also defaults to 1.
    """
    min_value = _or_default(F.min(value), 0.0)
    max_value = _or_default(F.max(value), 1.0)
    return _scaling_params(min_value, _or_default(max_value - min_value, 1.0))


def rescale(rows: DataFrame, **specs: tuple[str, Column]) -> DataFrame:
    """Add a column computed as ``(column - centre) / scale`` for each ``name=(column, params)``.

    All scaling parameters are computed in one pass over ``rows``.
    """
    stats = rows.agg(
        F.struct(*(params.alias(name) for name, (_, params) in specs.items()))
    ).scalar()
    return rows.withColumns(
        {name: _apply_scaling(specs[name][0], stats[name]) for name in specs}
    )


def zscore(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Add the z-score of ``column``, using the sample standard deviation."""
    return rescale(
        rows,
        **{name: (column, _scaling_params(F.avg(column), _stddev_or_null(column)))}
    )


def zscore_guarded(
    rows: DataFrame, column: str, name: str, reference: DataFrame
) -> DataFrame:
    """Add the z-score of ``column``, using the :func:`guarded_moments` of ``reference``."""
    return rows.withColumn(
        name, _apply_scaling(column, reference.agg(guarded_moments(column)).scalar())
    )


def minmax(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``column`` min-max scaled to the range [0, 1]."""
    return rescale(
        rows,
        **{
            name: (
                column,
                _scaling_params(F.min(column), F.max(column) - F.min(column)),
            )
        }
    )


def minmax_guarded(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Like :func:`minmax`, but using :func:`guarded_range`."""
    return rescale(rows, **{name: (column, guarded_range(column))})
