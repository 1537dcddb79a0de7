"""Tests that fingerprints ignore paragraph order, count duplicates and update incrementally."""

import hashlib
import struct

import pytest
from pyspark.sql import functions as F

from footfall.llm import fingerprints
from footfall.llm.fingerprints import checksum, fingerprint, estimate_jaccard_similarity
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def plain_fingerprint(text: str | None) -> tuple[int, ...]:
    lanes = [0] * 512
    for line in filter(None, (text or "").encode().splitlines()):
        digest = hashlib.shake_128(line).digest(1056)
        signs = [
            1 if byte >> bit & 1 else -1
            for byte in digest[1024:]
            for bit in range(7, -1, -1)
        ]
        lanes = [
            a + b for a, b in zip(lanes, [*struct.unpack_from("<256i", digest), *signs])
        ]
    return tuple((lane + 2**31) % 2**32 - 2**31 for lane in lanes)


def make_paragraphs(numbers) -> str:
    return "\n".join(f"Paragraph {number}." for number in numbers)


def create_pairs_df(spark, rows):
    return spark.createDataFrame(rows, "a string, b string").coalesce(1)


def test_lanes_are_sums_of_paragraph_hashes(spark):
    texts = [*EDGE_CASE_TEXTS, make_paragraphs(range(5000))]
    actual = documents(spark, enumerate(texts)).select("doc_id", fingerprint("text"))
    assert_same_rows(actual, enumerate(map(plain_fingerprint, texts)))


def test_checksums_match_only_for_equal_paragraph_multisets(spark):
    cases = {
        ("x\ny\nx", "y\r\n\nx\nx\n"): True,
        (None, ""): True,
        ("x\ny\nx", "x\ny"): False,
        ("x\nx", ""): False,
        ("x\n" * 65_536, ""): False,
        ("x y", "y x"): False,
    }
    checksums_match = checksum(fingerprint("a")) == checksum(fingerprint("b"))
    actual = to_tuples(
        create_pairs_df(spark, list(cases)).select("a", "b", checksums_match)
    )
    assert {(a, b): is_match for a, b, is_match in actual} == cases


def test_incremental_updates_match_full_recompute(spark):
    overlapping = (make_paragraphs(range(40)), make_paragraphs(range(30, 90)))
    pairs_df = create_pairs_df(spark, [overlapping, (None, "x"), ("x", "")])
    combined = fingerprint(F.concat_ws("\n", "b", "a"))
    insert_matches = fingerprints.insert_paragraphs(fingerprint("a"), "b") == combined
    delete_matches = fingerprints.delete_paragraphs(combined, "a") == fingerprint("b")
    assert (
        to_tuples(pairs_df.select(insert_matches, delete_matches)) == [(True, True)] * 3
    )


def test_estimates_jaccard_similarity_of_paragraphs(spark):
    offsets = [0, 10, 50, 90, 100]
    rows = [
        (make_paragraphs(range(100)), make_paragraphs(range(n, n + 100)))
        for n in offsets
    ]
    pairs_df = create_pairs_df(spark, [*rows, (None, ""), ("", "x")])
    estimates = pairs_df.select(
        estimate_jaccard_similarity(fingerprint("a"), fingerprint("b"))
    )
    actual = [value for (value,) in to_tuples(estimates)]
    assert actual[:-2] == pytest.approx(
        [(100 - n) / (100 + n) for n in offsets], abs=0.1
    )
    assert (actual[0], actual[-2], actual[-1]) == (1, 1, 0)
