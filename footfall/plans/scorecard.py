"""All published metrics in one long-format table, for dashboards and for comparing two runs."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# SQL expressions for each table's label, detail and value columns.
WIDE_LAYOUT = {
    "top_pages": ("page_url", "null", "avg_time"),
    "bounce_rate": ("page_type", "null", "bounce_rate"),
    "funnel": ("event_type", "null", "users"),
    "product_perf": ("product_id", "null", "gap"),
    "top_paths": ("array_join(path, ' > ')", "null", "count"),
    "device_country": ("device_type", "country", "avg_time"),
    "anomalies": ("session_id", "page_url", "time_z"),
}
TYPED_LAYOUT = WIDE_LAYOUT | {
    "funnel": ("stage", "null", "users"),
    "product_perf": ("product_name", "null", "gap"),
}


def build_scorecard(
    tables: Mapping[str, DataFrame],
    layout: Mapping[str, tuple[str, str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Union metric tables into the ``by`` columns followed by ``metric, label, detail, value``."""

    def to_long_format(metric: str) -> DataFrame:
        label, detail, value = (F.expr(expression) for expression in layout[metric])
        return tables[metric].select(
            *by,
            F.lit(metric).alias("metric"),
            label.cast("string").alias("label"),
            detail.cast("string").alias("detail"),
            value.cast("double").alias("value"),
        )

    return reduce(DataFrame.union, map(to_long_format, tables))
