"""Tests for validation rules, their precedence and error messages. Invalid lines are synthetic."""

import json

import pytest

from footfall.operators.validation import validate_events, validate_files
from footfall.sources.landing import LARGE_FILE_BYTES, LINES_PER_PART, scan_file_lines
from footfall.sources.tables import landed_files
from tests.builders import event, jsonl, landed, write_tables
from tests.comparison import assert_same_rows, to_tuples


def drop_keys(record, *keys):
    return {key: value for key, value in record.items() if key not in keys}


LINE_CASES = [
    (event("page_view"), None),
    (event("page_view", country=None, timestamp="n/a", extra={"a": 1}), None),
    (event("page_view", time_on_page_seconds=True), None),
    (event("page_view", time_on_page_seconds=-0.0), None),
    (event("product_view", price=0, time_on_page_seconds="long"), None),
    (event("click", x_position="left", device_type="toaster"), None),
    (event("cart_event", action="remove", price=-1), None),
    ({"event_type": "scroll", "user_id": "ada"}, "Unknown event type: scroll"),
    (event("click", event_type="Click"), "Unknown event type: Click"),
    (event("click", event_type=["click", 1]), 'Unknown event type: ["click",1]'),
    (event("click", event_type=False), "Unknown event type: False"),
    ({}, "Unknown event type: None"),
    (drop_keys(event("page_view"), "country"), "Missing fields: ['country']"),
    (
        drop_keys(event("search"), "query", "user_id"),
        "Missing fields: ['user_id', 'query']",
    ),
    (
        drop_keys(event("page_view", device_type="tv"), "page_url"),
        "Missing fields: ['page_url']",
    ),
    (event("page_view", time_on_page_seconds="30"), "Invalid time_on_page_seconds"),
    (event("page_view", time_on_page_seconds=None), "Invalid time_on_page_seconds"),
    (
        event("page_view", time_on_page_seconds=-1, page_type="x"),
        "Negative time_on_page_seconds",
    ),
    (event("page_view", device_type="tv", page_type="x"), "Invalid device_type: tv"),
    (event("page_view", device_type=None), "Invalid device_type: None"),
    (event("page_view", page_type="backoffice"), "Invalid page_type: backoffice"),
    (
        event("page_view", page_type={"z": 1, "a": "é"}),
        'Invalid page_type: {"z":1,"a":"é"}',
    ),
    (event("cart_event", action="null"), "Invalid action: null"),
    (event("cart_event", action=True), "Invalid action: True"),
    (event("product_view", price="-3"), "Invalid price type"),
    (event("product_view", price=-0.01), "Negative price"),
    (event("product_view", price=float("nan")), "Invalid JSON"),
    ([event("click")], "Invalid JSON"),
    (None, "Invalid JSON"),
]

# Enough valid lines to fill 2.5 file parts, with a blank line at the end of the first part.
PADDED_CLICK = json.dumps(
    event("click", padding="x" * (LARGE_FILE_BYTES // LINES_PER_PART // 2))
)
MANY_LINES = [PADDED_CLICK] * (LINES_PER_PART * 5 // 2)
MANY_LINES[LINES_PER_PART - 1] = ""

FILE_CASES = {
    "large": (jsonl(*MANY_LINES), None),
    "large with two bad parts": (
        jsonl(*MANY_LINES[:LINES_PER_PART], "{", *MANY_LINES, "{}"),
        f"Line {LINES_PER_PART + 1}: Invalid JSON",
    ),
    "large and not UTF-8": (jsonl(*MANY_LINES) + b"\xff", "Invalid UTF-8"),
    "good": (jsonl(event("click"), "", event("search")).rstrip(), None),
    "empty": (b"", None),
    "blank": (b" \r\n\t\n", None),
    "first bad line decides": (
        jsonl(event("click"), "", event("product_view", price=-1), "{"),
        "Line 3: Validation error - Negative price",
    ),
    "pretty-printed": (
        json.dumps(event("click"), indent=2).encode(),
        "Line 1: Invalid JSON",
    ),
    "byte-order mark": (
        "\ufeff".encode() + jsonl(event("click")),
        "Line 1: Invalid JSON",
    ),
    "line separator in a string": (
        json.dumps(event("search", query="a\u2028b"), ensure_ascii=False).encode(),
        "Line 1: Invalid JSON",
    ),
    "not UTF-8": (b"{\n\xff", "Invalid UTF-8"),
    "long message": (
        jsonl(event("cart_event", action="😀" * 300)),
        ("Line 1: Validation error - Invalid action: " + "😀" * 300)[:256],
    ),
}


@pytest.fixture(scope="module")
def line_verdicts(spark):
    lines_df = spark.createDataFrame(
        [(json.dumps(record),) for record, _ in LINE_CASES], ["line"]
    )
    return {
        line: (valid, error)
        for line, valid, error in to_tuples(validate_events(lines_df))
    }


@pytest.fixture(scope="module")
def file_verdicts(spark, tmp_path_factory):
    rows = [landed(key, content) for key, (content, _) in FILE_CASES.items()]
    files_df = landed_files(
        spark, write_tables(tmp_path_factory.mktemp("files"), landing_files=rows)
    )
    return {row.object_key: row for row in validate_files(files_df).collect()}


@pytest.mark.parametrize(("record", "error"), LINE_CASES)
def test_validate_events_reports_first_error(line_verdicts, record, error):
    assert line_verdicts[json.dumps(record)] == (error is None, error)


@pytest.mark.parametrize("key", FILE_CASES)
def test_validate_files_reports_first_error_and_preserves_content(file_verdicts, key):
    content, error = FILE_CASES[key]
    result = file_verdicts[key]
    assert (result.valid, result.error, result.content) == (
        error is None,
        error,
        content,
    )


def test_scan_preserves_line_numbers_in_large_file(spark, tmp_path):
    lines = [
        line and f"{line_number}{line}"
        for line_number, line in enumerate(MANY_LINES, start=1)
    ]
    file_row = landed("large", "\r\n".join(lines).encode())
    actual_df = scan_file_lines(
        landed_files(spark, write_tables(tmp_path, landing_files=[file_row]))
    )
    expected = [
        ("large", line_number, line)
        for line_number, line in enumerate(lines, start=1)
        if line
    ]
    assert_same_rows(actual_df, expected)
