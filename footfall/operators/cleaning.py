"""Individual cleaning steps, which :mod:`footfall.operators.cleaners` chains into profiles."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.binding import evaluate_once
from footfall.functions.parsing import parsed
from footfall.functions.text import lower_label, upper_label
from footfall.functions.times import utc_date
from footfall.operators.copies import SPREAD, gather_copies, is_large
from footfall.schema import DOUBLE_FIELDS, EVENT_TYPES, INTEGER_FIELDS


def dedup_events(
    events: DataFrame,
    floods: bool = True,
    ranged_by: str | None = None,
    together: str | None = None,
) -> DataFrame:
    """Deduplicate events on all columns.

    Events have no id, so redeliveries can only be detected by content. Drop columns only after
    this step, or distinct events will be merged. Large tables are first repartitioned by
    :func:`footfall.operators.copies.gather_copies`, which takes the options and samples eagerly.
    """
    if ranged_by or is_large(events):
        return (
            gather_copies(events, floods, ranged_by, together).distinct().drop(SPREAD)
        )
    # Comparing raw events as a single struct is about 20% faster. Avoid this for typed events:
    # the optimizer would inline all their casts into every downstream field reference.
    if all(data_type == "string" for _, data_type in events.dtypes):
        return events.select(F.struct("*").alias("event")).distinct().select("event.*")
    return events.distinct()


def filter_by_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Keep the events whose type is exactly one of ``event_types``."""
    return events.filter(F.col("event_type").isin(*event_types))


def split_by_type(events: DataFrame) -> dict[str, DataFrame]:
    """Return one DataFrame per known event type. Events of unknown types are excluded."""
    return {
        event_type: filter_by_type(events, event_type) for event_type in EVENT_TYPES
    }


def drop_incomplete(events: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop the rows that have a null in any ``required`` column."""
    # Unlike ``dropna``, plain null checks are pushed down to the scan.
    return events.filter(
        reduce(and_, (F.col(column).isNotNull() for column in required))
    )


def parse_timestamps(events: DataFrame) -> DataFrame:
    """Parse the ``timestamp`` string column. Invalid values become null."""
    return events.withColumn("timestamp", parsed("timestamp"))


def timed(events: DataFrame, *required: str) -> DataFrame:
    """Parse ``timestamp`` and drop rows where it or any ``required`` column is null."""
    complete_events = drop_incomplete(events, [*required, "timestamp"])
    parsed_events = complete_events.withColumn(
        "timestamp", evaluate_once(parsed("timestamp"))
    )
    return drop_incomplete(parsed_events, ["timestamp"])


def add_event_date(events: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of the parsed ``timestamp``."""
    return events.withColumn("event_date", utc_date("timestamp"))


def cast_numerics(
    events: DataFrame, fields: Sequence[str] = DOUBLE_FIELDS + INTEGER_FIELDS
) -> DataFrame:
    """Cast numeric fields from strings to doubles or integers. Invalid values become null."""
    return events.withColumns({field: parsed(field) for field in fields})


def cast_events(events: DataFrame) -> DataFrame:
    """Cast the timestamp and numeric fields of raw events, and add ``event_date``."""
    return add_event_date(cast_numerics(parse_timestamps(events)))


def fill_categories(events: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Fill nulls in categorical columns with per-column defaults. Empty strings are unchanged."""
    return events.fillna(dict(defaults))


def fill_zero(events: DataFrame, columns: Sequence[str] = DOUBLE_FIELDS) -> DataFrame:
    """Fill nulls in numeric ``columns`` with zero."""
    return events.fillna(0, list(columns))


def impute_mean(events: DataFrame, column: str, truncate: bool = False) -> DataFrame:
    """Fill nulls with the column mean, truncated toward zero if ``truncate`` is set."""
    mean = F.avg(column)
    fill_value = events.agg(mean - mean % 1 if truncate else mean).scalar()
    return events.withColumn(column, F.coalesce(column, fill_value))


def normalize_text(
    events: DataFrame, lower: Sequence[str] = (), upper: Sequence[str] = ()
) -> DataFrame:
    """Trim spaces from the given columns and convert them to lower or upper case."""
    return events.withColumns(
        {column: lower_label(column) for column in lower}
        | {column: upper_label(column) for column in upper}
    )
