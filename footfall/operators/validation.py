"""Validation rules for landed events, applied per line and per file.

A rule is a column expression that returns an error message, or null if the line passes. Rules
inspect the parsed JSON rather than the event schema, which cannot distinguish a missing key
from a null, or the number 30 from the string "30".
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.binding import let, evaluate_once
from footfall.functions.strict_json import (
    JSON_OBJECT_TYPE,
    json_type,
    parse_strict,
    quote_numbers,
)
from footfall.functions.text import is_utf8, split_lines, strip_line
from footfall.schema import CART_EVENT, CLICK, DWELL, PAGE_VIEW, PRODUCT_VIEW, SEARCH
from footfall.sources.landing import is_large, split_large_files

# Required keys (null values are allowed), in the order that error messages list them.
COMMON_KEYS = ("user_id", "session_id", "timestamp")
KEYS_BY_TYPE = {
    PAGE_VIEW: ("page_url", "page_type", DWELL, "device_type", "country"),
    CLICK: ("element_id", "element_type", "page_url", "x_position", "y_position"),
    SEARCH: ("query", "results_count"),
    PRODUCT_VIEW: ("product_id", "category", "price", DWELL),
    CART_EVENT: ("product_id", "action"),
}

# Fields that must be non-negative numbers: (event type, field, error for a wrong JSON type).
NUMERIC_FIELD_CHECKS = (
    (PAGE_VIEW, DWELL, "Invalid time_on_page_seconds"),
    (PRODUCT_VIEW, "price", "Invalid price type"),
)

# Categorical fields with a fixed set of values: (event type, field, allowed values).
ALLOWED_VALUES = (
    (PAGE_VIEW, "device_type", ("mobile", "desktop", "tablet")),
    (PAGE_VIEW, "page_type", ("home", "category", "product", "cart", "checkout")),
    (CART_EVENT, "action", ("add", "remove")),
)

INVALID_JSON = "Invalid JSON"
INVALID_UTF8 = "Invalid UTF-8"
MAX_FILE_ERROR_LENGTH = 256


@dataclass(frozen=True)
class Record:
    """A line to validate: its raw text, top-level JSON members and event type as a string."""

    line: Column
    members: Column
    event_type: Column

    def complaint(self, prefix: str, field: str) -> Column:
        """Build an error message from ``prefix`` and the value of ``field``."""
        value, path = self.members[field], f"$.{field}"
        formatted_value = let(
            json_type(value),
            lambda value_type: F.when(value_type == "null", "None")
            .when(
                value_type == "boolean",
                F.when(value.cast("boolean"), "True").otherwise("False"),
            )
            .when(value_type == "string", value.cast("string"))
            .when(
                value_type == "number",
                F.get_json_object(quote_numbers(self.line), path),
            )
            .otherwise(F.get_json_object(self.line, path)),
        )
        return F.concat(F.lit(f"{prefix}: "), formatted_value)


Rule = Callable[[Record], Column]


def check_json(record: Record) -> Column:
    """Check that the line is exactly one strict JSON object."""
    return F.when(record.members.isNull(), INVALID_JSON)


def check_event_type(record: Record) -> Column:
    """Check that the event type is one of the five known types."""
    is_known = record.event_type.isin(*KEYS_BY_TYPE)
    return F.when(is_known, None).otherwise(
        record.complaint("Unknown event type", "event_type")
    )


def check_required_fields(record: Record) -> Column:
    """Check that the event has all keys required for its type."""
    required_keys = F.coalesce(
        *(
            F.when(record.event_type == event_type, F.lit([*COMMON_KEYS, *keys]))
            for event_type, keys in KEYS_BY_TYPE.items()
        )
    )
    missing_keys = F.array_except(required_keys, F.map_keys(record.members))
    message = F.format_string(
        "Missing fields: ['%s']", F.array_join(missing_keys, "', '")
    )
    return F.when(F.size(missing_keys) > 0, message)


def check_numeric(record: Record) -> Column:
    """Check that numeric fields are JSON numbers or booleans. Quoted numbers are rejected."""
    return F.coalesce(
        *(
            F.when(
                (record.event_type == event_type)
                & ~json_type(record.members[field]).isin("number", "boolean"),
                message,
            )
            for event_type, field, message in NUMERIC_FIELD_CHECKS
        )
    )


def check_non_negative(record: Record) -> Column:
    """Check that numeric fields are non-negative."""
    return F.coalesce(
        *(
            F.when(
                (record.event_type == event_type)
                & (record.members[field].try_cast("double") < 0),
                f"Negative {field}",
            )
            for event_type, field, _ in NUMERIC_FIELD_CHECKS
        )
    )


def check_allowed_values(record: Record) -> Column:
    """Check device type, page type and cart action against their allowed values."""
    return F.coalesce(
        *(
            F.when(
                (record.event_type == event_type)
                & ~F.coalesce(
                    record.members[field].cast("string").isin(*values), F.lit(False)
                ),
                record.complaint(f"Invalid {field}", field),
            )
            for event_type, field, values in ALLOWED_VALUES
        )
    )


RULES = (
    check_json,
    check_event_type,
    check_required_fields,
    check_numeric,
    check_non_negative,
    check_allowed_values,
)


def line_error(line: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Return the first failing rule's error message, or null. The line is parsed only once."""

    def get_first_error(members: Column) -> Column:
        return let(
            members["event_type"].cast("string"),
            lambda event_type: F.coalesce(
                *(rule(Record(line, members, event_type)) for rule in rules)
            ),
        )

    return let(parse_strict(line, JSON_OBJECT_TYPE), get_first_error)


def validate_events(lines: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``valid`` and ``error`` to a DataFrame with one JSON string per row in ``line``."""
    return _with_valid_flag(
        lines.withColumn("error", evaluate_once(_row_error(tuple(rules))))
    )


def validate_files(files: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``valid`` and ``error`` to landed files. The first invalid line rejects the whole file.

    Small files are validated within a single row, so their content can be routed by the result
    without a shuffle. Large files are split into chunks that are validated in parallel.
    """
    first_failure = evaluate_once(_first_failure(tuple(rules)))
    small_files = files.filter(~is_large()).withColumn("failure", first_failure)

    line_no = F.col("failure.line_no")
    error = F.col("failure.error")
    file_failure = F.struct(
        (F.col("lines_before") + line_no).alias("line_no"), error.alias("error")
    )
    failures = (
        split_large_files(files)
        .withColumn("failure", first_failure)
        .filter(error.isNotNull())
        .groupBy("object_key")
        .agg(F.min(file_failure).alias("failure"))
    )
    large_files = files.filter(is_large()).join(failures, "object_key", "left")

    error_prefix = F.when(error == INVALID_JSON, "").otherwise("Validation error - ")
    message = F.concat(F.format_string("Line %d: ", line_no), error_prefix, error)
    file_error = F.when(
        is_utf8(F.col("content")), message.substr(1, MAX_FILE_ERROR_LENGTH)
    )
    validated_files = small_files.unionByName(large_files).withColumn(
        "error", file_error.otherwise(INVALID_UTF8)
    )
    return _with_valid_flag(validated_files.drop("failure"))


# Cache these two expressions: they are slow to build and streams need them for every micro-batch.
@cache
def _row_error(rules: tuple[Rule, ...]) -> Column:
    return line_error(F.col("line"), rules)


@cache
def _first_failure(rules: tuple[Rule, ...]) -> Column:
    """Find the first invalid line's number and error. Later lines are not parsed."""

    def make_state(line_no: Column, error: Column) -> Column:
        return F.struct(line_no.alias("line_no"), error.alias("error"))

    def validate_next_line(state: Column, line: Column) -> Column:
        error = let(
            strip_line(line), lambda text: F.when(text != "", line_error(text, rules))
        )
        next_state = make_state(state["line_no"] + 1, error)
        return F.when(state["error"].isNull(), next_state).otherwise(state)

    content = F.col("content")
    initial_state = make_state(F.lit(0), F.lit(None).cast("string"))
    return F.when(
        is_utf8(content),
        F.aggregate(split_lines(content), initial_state, validate_next_line),
    )


def _with_valid_flag(df: DataFrame) -> DataFrame:
    other_columns = [column for column in df.columns if column != "error"]
    return df.select(*other_columns, F.col("error").isNull().alias("valid"), "error")
