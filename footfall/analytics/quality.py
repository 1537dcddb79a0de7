"""Data quality checks for the event log: field profiling and referential integrity."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.parsing import FIELD_PARSERS
from footfall.schema import EVENT_FIELDS


def field_quality_profile(raw_events: DataFrame) -> DataFrame:
    """Profile each field per event type, to show what cleaning will drop, fill or fail to parse.

    Rows are pre-aggregated by value, so each distinct value is checked only once.
    """
    fields = [field for field in EVENT_FIELDS if field != "event_type"]
    value = F.col("value")
    parse_failures = (
        F.when(F.col("field") == field, parse(value).isNull())
        for field, parse in FIELD_PARSERS.items()
    )
    conditions = {
        "row_count": F.lit(True),
        "null_count": value.isNull(),
        "blank_count": F.trim(value) == "",
        "unreadable_count": value.isNotNull() & F.coalesce(*parse_failures),
    }
    return (
        raw_events.unpivot("event_type", fields, "field", "value")
        .groupBy("event_type", "field", "value")
        .count()
        .groupBy("event_type", "field")
        .agg(
            *(
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def foreign_key_audit(
    sources: Mapping[str, DataFrame], master_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """List the foreign key values in ``sources`` that are missing from their master table.

    ``master_tables`` maps each key column to the table that should contain all its values.
    """

    def find_orphan_keys(source: str, field: str) -> DataFrame:
        key_counts = sources[source].dropna(subset=field).groupBy(field).count()
        return key_counts.join(master_tables[field], field, "left_anti").select(
            F.lit(source).alias("source_table"),
            F.lit(field).alias("field"),
            F.col(field).alias("missing_id"),
            F.col("count").alias("row_count"),
        )

    audits = (
        find_orphan_keys(source, field) for source in sources for field in master_tables
    )
    return reduce(DataFrame.union, audits)
