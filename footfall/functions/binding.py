"""Helpers that bind an expensive expression so it is evaluated only once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which may reference it multiple times."""
    return F.transform(F.array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters do not recompute it.

    Predicate pushdown inlines a column's expression into every filter it pushes toward the
    scan, but it cannot push a filter past a generator that the filter depends on.
    """
    return F.explode(F.array(value))
