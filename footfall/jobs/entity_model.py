"""Batch job that publishes the five entity tables and validates their primary and foreign keys."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.analytics.entities import products_table, sessions_table, users_table
from footfall.operators.cleaning import cast_events, dedup_events
from footfall.sinks.tables import (
    WrittenTable,
    read_written_tables,
    write_table,
    write_tables,
)

PRIMARY_KEYS = {
    "users": "user_id",
    "products": "product_id",
    "sessions": "session_id",
    "transactions": "transaction_id",
}
# The tables each table references. A foreign key has the same name as the referenced primary key.
REFERENCES = {
    "events": ("users", "products", "sessions"),
    "transactions": ("users", "products"),
    "sessions": ("users",),
}
# The main descriptive column of each table.
DETAIL_COLUMNS = {
    "users": "country",
    "products": "product_name",
    "sessions": "user_id",
    "transactions": "status",
}
EVENT_PARTITION_COLUMNS = ("year", "month", "day", "type")


def run_entity_model(
    raw_events: DataFrame,
    shoppers: DataFrame,
    catalog: DataFrame,
    purchases: DataFrame,
    output_path: str,
) -> dict[str, WrittenTable]:
    """Write ``users``, ``products``, ``sessions``, ``transactions`` and ``events``.

    Users and products known only by id are added with null attributes. The written tables are
    validated, and a duplicate primary key or an orphaned foreign key raises ``ValueError``.
    """

    def write(df: DataFrame, path: str) -> WrittenTable:
        return write_table(
            df, path, EVENT_PARTITION_COLUMNS if path.endswith("/events") else ()
        )

    tables = {
        "users": _build_users(raw_events, shoppers, purchases),
        "products": _build_products(raw_events, catalog, purchases),
        "sessions": sessions_table(raw_events),
        "transactions": purchases,
        "events": _build_events(raw_events),
    }
    written = write_tables(tables, output_path, write)
    if violations := find_integrity_violations(
        read_written_tables(raw_events.sparkSession, written)
    ).take(5):
        raise ValueError(
            f"Keys are repeated or missing in {output_path}, such as {violations}"
        )
    return written


def count_key_usage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count primary key ``rows`` and foreign key references for each ``entity`` and ``id``."""
    key_usages = [
        tables[name].select(F.lit(name), key, DETAIL_COLUMNS[name], F.lit("own"))
        for name, key in PRIMARY_KEYS.items()
    ]
    for source, targets in REFERENCES.items():
        foreign_keys = tables[source].select(
            *(F.col(PRIMARY_KEYS[name]).alias(name) for name in targets)
        )
        references = foreign_keys.unpivot([], list(targets), "entity", "id").dropna()
        key_usages.append(references.select("entity", "id", F.lit(None), F.lit(source)))
    return (
        reduce(DataFrame.union, key_usages)
        .toDF("entity", "id", "detail", "role")
        .groupBy("entity", "id")
        .agg(
            F.max("detail").alias("detail"),
            F.count_if(F.col("role") == "events").alias("event_refs"),
            F.count_if(F.col("role") == "transactions").alias("transaction_refs"),
            F.count_if(F.col("role") == "own").alias("rows"),
        )
    )


def find_integrity_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate primary keys (``rows`` > 1) and orphaned foreign keys (``rows`` = 0)."""
    return (
        count_key_usage(tables)
        .filter(F.col("rows") != 1)
        .select("entity", "id", "rows")
    )


def _build_users(
    raw_events: DataFrame, shoppers: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Build the users table, preferring the latest country in events over the registered one."""
    registered_users = shoppers.select("user_id", F.col("country").alias("listed"))
    return (
        users_table(raw_events)
        .unionByName(registered_users, allowMissingColumns=True)
        .unionByName(purchases.select("user_id").dropna(), allowMissingColumns=True)
        .groupBy("user_id")
        .agg(F.coalesce(F.max("country"), F.max("listed")).alias("country"))
    )


def _build_products(
    raw_events: DataFrame, catalog: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Append missing products to the catalog, with attributes from events where available."""
    referenced_ids = (
        raw_events.select("product_id")
        .union(purchases.select("product_id"))
        .dropna()
        .distinct()
    )
    missing_ids = referenced_ids.join(catalog, "product_id", "left_anti")
    return catalog.unionByName(
        missing_ids.join(products_table(raw_events), "product_id", "left")
    )


def _build_events(raw_events: DataFrame) -> DataFrame:
    """Deduplicate and cast events, then add the partition columns.

    ``type`` is separate from ``event_type`` because not every string is a valid directory name.
    """
    day = F.col("event_date")
    event_type = F.col("event_type")
    type_partition = F.when(~event_type.rlike(r"\A[ -~]{1,64}\z"), "other").otherwise(
        event_type
    )
    partition_cols = dict(
        zip(
            EVENT_PARTITION_COLUMNS,
            (F.year(day), F.month(day), F.day(day), type_partition),
        )
    )
    return cast_events(dedup_events(raw_events)).withColumns(partition_cols)
