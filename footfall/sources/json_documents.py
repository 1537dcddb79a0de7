"""Landed files that hold one whole JSON document, such as pretty-printed exports."""

import re
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.binding import evaluate_once
from footfall.functions.strict_json import (
    json_type,
    parse_string_map,
    parse_strict,
    quote_numbers,
)
from footfall.functions.text import is_utf8
from footfall.operators.joins import lookup_join
from footfall.sources.landing import is_large, with_event_fields

PART_BYTES = 1024 * 1024

# Spark's parser fails silently on values of roughly this size or larger.
_MAX_ELEMENT_BYTES = 16 * 1024 * 1024
# Matches up to the next bracket or comma outside a string literal.
_NEXT_DELIMITER_RE = re.compile(
    rb'(?:[^"\[\]{},]++|"(?:[^"\\]++|\\.)*+")*+([\[\]{},])', re.DOTALL
)
_JSON_WHITESPACE = b" \t\r\n"
_PART_SCHEMA = pa.schema(
    {"object_key": pa.string(), "before": pa.int32(), "document": pa.string()}
)


def scan_json_documents(files: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Parse files containing a single JSON object or array into one row per object.

    ``element_no`` is the object's 1-based array position. Other files yield no rows; in particular,
    a multi-record JSON Lines file is never truncated to its first record. Large arrays are split at
    element boundaries, parsed in parallel, and accepted only if every part is valid. An element
    too large to parse raises an error instead of being treated as malformed JSON.
    """
    utf8_files = files.filter(is_utf8(F.col("content")))
    text = F.col("content").cast("string")
    document = F.col("document")
    array_json = F.when(F.col("is_array"), text).otherwise(
        F.concat(F.lit("["), text, F.lit("]"))
    )
    small_documents = (
        utf8_files.filter(~is_large())
        .withColumn("is_array", text.rlike(r"\A[ \t\r\n]*\["))
        .withColumns({"before": F.lit(0), "document": evaluate_once(array_json)})
        .transform(_with_element_types)
        .filter(
            F.col("kinds").isNotNull() & (F.col("is_array") | (F.size("kinds") == 1))
        )
    )
    parts = _with_element_types(
        _split_large_documents(utf8_files.filter(is_large()), part_bytes)
    )
    invalid_files = (
        parts.filter(F.col("kinds").isNull()).select("object_key").distinct()
    )
    valid_parts = lookup_join(parts, invalid_files, ["object_key"], "left_anti")

    elements = F.arrays_zip(
        F.col("kinds").alias("kind"),
        F.from_json(document, "array<string>").alias("json"),
        F.from_json(quote_numbers(document), "array<string>").alias("quoted"),
    )
    objects = (
        small_documents.select(valid_parts.columns)
        .union(valid_parts)
        .select(
            "object_key", "before", F.posexplode(elements).alias("offset", "element")
        )
        .filter(F.col("element.kind") == "object")
        .selectExpr("object_key", "before + offset + 1 AS element_no", "element")
    )
    field_map = parse_string_map(F.col("element.json"), F.col("element.quoted"))
    return with_event_fields(objects, field_map).drop("element")


def _with_element_types(documents: DataFrame) -> DataFrame:
    """Add the array elements' JSON types as ``kinds``, or null if strict JSON parsing fails."""
    element_types = F.transform(
        parse_strict(F.col("document"), "array<variant>"), json_type
    )
    message = F.format_string(
        "%s has an element that is too large to parse", "object_key"
    )
    size_error = F.when(
        F.octet_length("document") > _MAX_ELEMENT_BYTES, F.raise_error(message)
    )
    return documents.withColumn(
        "kinds", evaluate_once(F.coalesce(element_types, size_error))
    )


def _split_large_documents(files: DataFrame, part_bytes: int) -> DataFrame:
    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, content in zip(batch["object_key"].to_pylist(), batch["content"]):
                for offset, part in _split_document(
                    content.as_py().strip(_JSON_WHITESPACE), part_bytes
                ):
                    yield pa.record_batch(
                        [[key], [offset], [part]], schema=_PART_SCHEMA
                    )

    return (
        files.select("object_key", "content")
        .mapInArrow(split_files, "object_key string, before int, document string")
        .repartition(
            files.sparkSession.sparkContext.defaultParallelism, "object_key", "before"
        )
    )


def _split_document(text: bytes, part_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Split a document into JSON arrays, yielding ``(element offset, array)`` pairs.

    Only bracket depth is checked. Yields nothing unless the brackets close at the end of the text.
    """
    is_array = text.startswith(b"[")
    text = text if is_array else b"[" + text + b"]"
    splits = [(0, 0)]
    element_index = 0
    depth = 1
    pos = 1
    while depth and (match := _NEXT_DELIMITER_RE.match(text, pos)):
        pos = match.end()
        depth += (match[1] in b"[{") - (match[1] in b"]}")
        if depth == 1 and match[1] == b",":
            element_index += 1
            if pos - splits[-1][1] > part_bytes:
                splits.append((element_index, pos - 1))
    if (
        depth
        or pos < len(text)
        or not text.endswith(b"]")
        or (element_index and not is_array)
    ):
        return
    for (offset, start), (_, stop) in pairwise([*splits, (element_index, pos - 1)]):
        # An empty part in a split array means a missing element; emit a comma so parsing fails.
        body = text[start + 1 : stop].strip(_JSON_WHITESPACE) or b"," * (
            len(splits) > 1
        )
        yield offset, b"[" + body + b"]"
