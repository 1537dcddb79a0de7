"""Tests for column functions, checked against hand-computed results and Python's parsers.

The malformed JSON and URL escapes are synthetic test data.
"""

import json
from datetime import date, datetime
from urllib.parse import unquote_plus

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.functions.parsing import parse_integer, parse_number, parse_time
from footfall.functions.strict_json import (
    JSON_OBJECT_TYPE,
    parse_string_map,
    parse_strict,
)
from footfall.functions.text import (
    decode_url_key,
    lower_label,
    split_lines,
    strip_line,
    upper_label,
)
from footfall.functions.times import (
    DAY,
    add_duration,
    utc_date,
    utc_hour_of_day,
    week_start,
)
from tests.comparison import to_tuples

bulk_settings = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def evaluate(spark, column_fn, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return dict(to_tuples(df.select("text", column_fn(F.col("text")))))


def generate_strings(rng, fragments, count=2000):
    return {"".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(count)}


def test_parse_time_defaults_to_utc_and_respects_offsets(spark):
    cases = {
        "2024-01-05": datetime(2024, 1, 5),
        " 2024-01-05 10:00:00 ": datetime(2024, 1, 5, 10),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-05T10:00:00.9999999Z": datetime(2024, 1, 5, 10, 0, 0, 999999),
        "2024-01-05T01:00:00+05:30": datetime(2024, 1, 4, 19, 30),
        "2024-02-29T23:00:00.5-01:00": datetime(2024, 3, 1, 0, 0, 0, 500000),
    }
    assert evaluate(spark, parse_time, cases) == cases


def test_parse_time_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        "now",
        "2024",
        "2024-1-5",
        "2023-02-29",
        "0000-01-01",
        "2024-01-05Z",
    ]
    texts += [
        "2024-01-05T10:00",
        "2024-01-05T24:00:00",
        "2024-01-05T10:00:60",
        "\t2024-01-05",
    ]
    texts += ["2024-01-05T10:00:00 UTC", "2024-01-05T10:00:00+25:00", "2024-01-05\n"]
    assert evaluate(spark, parse_time, texts) == dict.fromkeys(texts)


def test_parse_number_accepts_only_finite_decimals(spark):
    cases = {" 7 ": 7.0, "-1.5e2": -150.0, "+.5": 0.5, "3.": 3.0}
    invalid = [None, "", "NaN", "Infinity", "1e999", "30d", "0x10", "12,99", "٣", "7\n"]
    cases |= dict.fromkeys(invalid)
    assert evaluate(spark, parse_number, cases) == cases


def test_parse_integer_truncates_toward_zero_within_int32_range(spark):
    cases = {"1.9": 1, "-1.9": -1, "1e3": 1000}
    cases |= {"2147483647.9": 2**31 - 1, "-2147483648.9": -(2**31)}
    cases |= dict.fromkeys(["2147483648", "-2147483649", "1e999", "NaN"])
    assert evaluate(spark, parse_integer, cases) == cases


def test_date_arithmetic_ignores_session_time_zone(spark):
    df = spark.createDataFrame(
        [("2024-03-10T00:45:00",), ("1969-12-31T23:59:59.5",)], ["text"]
    )
    timestamp = parse_time(F.col("text"))
    day = utc_date(timestamp)
    assert to_tuples(
        df.select(
            day,
            week_start(day),
            utc_hour_of_day(timestamp),
            add_duration(timestamp, DAY),
        )
    ) == [
        (date(2024, 3, 10), date(2024, 3, 4), 0, datetime(2024, 3, 11, 0, 45)),
        (
            date(1969, 12, 31),
            date(1969, 12, 29),
            23,
            datetime(1970, 1, 1, 23, 59, 59, 500000),
        ),
    ]


def test_label_normalization_trims_only_spaces_and_uses_unicode_casing(spark):
    texts = [" Straße ", "\tÉlan", "ΟΔΟΣ", "İzmir\xa0"]
    assert evaluate(spark, lower_label, texts) == {
        t: t.strip(" ").lower() for t in texts
    }
    assert evaluate(spark, upper_label, texts) == {
        t: t.strip(" ").upper() for t in texts
    }


@bulk_settings
@given(st.randoms(use_true_random=True))
def test_decode_url_key_matches_unquote_plus(spark, rng):
    escapes = "% %2 %25 %2B %c3 %A9 %E2 %82 %ED %F0 %9F %F4 %C0".split()
    keys = generate_strings(rng, [*escapes, "%E0", "%-1", "+", "é", "a", "/"])
    assert evaluate(spark, decode_url_key, keys) == {
        key: unquote_plus(key) for key in keys
    }


@bulk_settings
@given(st.randoms(use_true_random=True))
def test_line_splitting_and_stripping_match_python(spark, rng):
    def enumerate_nonempty(lines):
        return [(index, line) for index, line in enumerate(lines) if line]

    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    texts = generate_strings(
        rng, [*whitespace, *["\r\n", "\r", "\n", "é", "\ufeff", "\u200b"] * 4]
    )
    lines_by_text = evaluate(
        spark, lambda text: F.transform(split_lines(text), strip_line), texts
    )
    for text, lines in lines_by_text.items():
        assert enumerate_nonempty(lines) == enumerate_nonempty(
            map(str.strip, text.splitlines())
        )


def is_strict_json_object(text):
    def reject(_):
        raise ValueError

    def require_unique_keys(pairs):
        return dict(pairs) if len(dict(pairs)) == len(pairs) else reject(pairs)

    try:
        return isinstance(
            json.loads(
                text, object_pairs_hook=require_unique_keys, parse_constant=reject
            ),
            dict,
        )
    except ValueError:
        return False


@bulk_settings
@given(st.randoms(use_true_random=True))
def test_parse_strict_accepts_only_single_valid_object(spark, rng):
    values = ["1", "-0", "01", "1.", "1e999", "NaN", "tru"]
    values += ["'a'", '"\t"', '"\\x"', '"}"', "[1,]", "[{}]"]
    values += [
        '{"k":1,"k":2}',
        '{"k":1,"K":2}',
        '1,"\\u0061":2',
        "1,",
        "/**/1",
        "1" * 50,
    ]
    objects = [f'{{"a":{value}}}' for value in values]
    texts = generate_strings(
        rng, [*objects, *["{}", " ", "]", "[", ",", "}", "0", '"', "\ufeff"] * 3]
    )
    accepted = evaluate(
        spark, lambda text: parse_strict(text, JSON_OBJECT_TYPE).isNotNull(), texts
    )
    assert accepted == {text: is_strict_json_object(text) for text in texts}


def test_parse_string_map_preserves_value_formatting(spark):
    cases = {
        f'{{"v" : {number}}}': number
        for number in ("1.50", "1E2", "-0", "-0.0", "0.00001")
    }
    cases |= {
        '{"v":12345678901234567890.10}': "12345678901234567890.10",
        '{"\\u0076":2.50}': "2.50",
        '{"x":{"v":1.10},"v":3.10}': "3.10",
        '{"v":true}': "true",
        '{"v":null}': None,
        '{"V":1}': None,
        '{"v":":1.50"}': ":1.50",
        '{"v":"{\\"a\\":1.50, \\u00e9"}': '{"a":1.50, é',
        '{"v":{"z": 1.5, "a": [2.5]}}': '{"z":1.5,"a":[2.5]}',
        '{"v":[{"z": 1.5}]}': '[{"z":1.5}]',
    }
    assert evaluate(spark, lambda text: parse_string_map(text)["v"], cases) == cases
