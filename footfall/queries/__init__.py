"""Predefined queries over a directory of the shop's tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job
give it a new directory in shared storage and return its output. A ``<NAME>_SQL`` constant next to
a query holds the equivalent DuckDB SQL, which the tests use as the reference for its result.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.queries import (
    audience,
    cleaning,
    commerce,
    engagement,
    entities,
    estimates,
    feed,
    landing,
    navigation,
    publishing,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    landing,
    validation,
    feed,
    cleaning,
    engagement,
    navigation,
    audience,
    entities,
    commerce,
    publishing,
    estimates,
)


def catalog() -> dict[str, Query]:
    """Return all queries by name."""
    return {
        name: function
        for topic in TOPICS
        for name, function in vars(topic).items()
        if inspect.isfunction(function) and inspect.getmodule(function) is topic
        if not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
