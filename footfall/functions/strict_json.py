"""Strict JSON parsing: one value, with no duplicate keys, ``NaN``, single quotes or trailing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.binding import let

JSON_OBJECT_TYPE = "map<string, variant>"
_STRING_MAP_TYPE = "map<string, string>"

# Matches a numeric member that a parser would reformat, such as 1.50, 1e2 or -0. A quote after
# a word character always closes a string, so the pattern never matches inside a string literal.
_REFORMATTED_NUMBER_PATTERN = r'"(?<=\w")\s*+:\s*+(-?\d++[.eE][\d.eE+-]*+|-0)'


def parse_strict(text: Column, data_type: str) -> Column:
    """Parse ``text`` as exactly one JSON value of ``data_type``, or return null.

    Spark's parser ignores anything after the first value. To detect trailing content, the text
    is wrapped in an array with its own hash appended as a sentinel. The sentinel is the second
    element only if nothing follows the first value in the text.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    return let(
        wrapped,
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "string") == sentinel,
            F.try_variant_get(pair, "$[0]", data_type),
        ),
    )


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, null, array or object."""
    return let(
        F.schema_of_variant(value),
        lambda schema: F.when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.isNull() | (schema == "VOID"), "null")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.startswith("OBJECT"), "object")
        .otherwise("number"),
    )


def quote_numbers(json: Column) -> Column:
    """Quote the numeric members that parsing would otherwise reformat."""
    return F.regexp_replace(json, _REFORMATTED_NUMBER_PATTERN, '":"$1"')


def parse_string_map(json: Column, quoted_json: Column | None = None) -> Column:
    """Parse a JSON object into a string map, preserving the original formatting of numbers.

    ``quoted_json`` is an optional precomputed result of :func:`quote_numbers` on the same object.
    Nested values are taken from the original JSON, so their numbers remain unquoted.
    """
    verbatim_map = F.from_json(
        quote_numbers(json) if quoted_json is None else quoted_json, _STRING_MAP_TYPE
    )
    with_nested_values = F.map_zip_with(
        F.from_json(json, _STRING_MAP_TYPE),
        verbatim_map,
        lambda _, value, text: F.when(
            value.substr(1, 1).isin("{", "["), value
        ).otherwise(text),
    )
    return F.when(F.locate("{", json, 2) > 0, with_nested_values).otherwise(
        verbatim_map
    )
