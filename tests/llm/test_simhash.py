"""Tests that SimHash fingerprints, similar pairs and groups match reference implementations."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from footfall.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    find_near_duplicates,
    simhash,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def test_simhash_matches_reference_on_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", "echo " * 70_000 + generate_text(3, 50_000)]
    actual = documents(spark, enumerate(texts)).select("doc_id", simhash("text"))
    assert_same_rows(actual, enumerate(map(plain_simhash, texts)))


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(0, 64), (2, 64), (2, 4), (3, 24)]
)
def test_finds_each_similar_pair_once_despite_skewed_buckets(
    spark, max_distance, bucket_size
):
    rng, fingerprints = random.Random(2), set()
    for variable_bits in (range(64), range(7), range(56, 64), range(0, 64, 6)):
        base_hash = rng.getrandbits(64)
        bit_flips = (rng.sample(variable_bits, rng.randint(0, 4)) for _ in range(200))
        fingerprints |= {
            to_signed_int64(base_hash ^ sum(1 << bit for bit in bits))
            for bits in bit_flips
        }
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": list(fingerprints)})
    )
    expected = [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert_same_rows(
        find_similar_pairs(fingerprints_df, max_distance, bucket_size), expected
    )


def test_groups_are_connected_components(spark):
    variants = [
        f"{generate_text(seed, 500)} {generate_text(9, n)}"
        for seed in range(3)
        for n in range(40)
    ]
    texts = [*EDGE_CASE_TEXTS, *variants, *[generate_text(5, 50)] * 60]
    fingerprints = list(map(plain_simhash, texts))
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2:
            min_id, max_id = sorted([component_ids[a], component_ids[b]])
            component_ids = [
                min_id if component == max_id else component
                for component in component_ids
            ]
    assert any(
        hamming_distance(fingerprints[n], fingerprints[component]) > 2
        for n, component in enumerate(component_ids)
    )

    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    assert_same_rows(
        find_near_duplicates(docs).drop("text_hash"),
        zip(range(len(texts)), fingerprints, component_ids),
    )
    assert_same_rows(
        drop_near_duplicates(docs), docs.filter(F.col("doc_id").isin(component_ids))
    )


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    docs = documents(
        spark, [(2, "a b"), (2, "a b"), (None, "A  b"), (None, "c"), (2, "d")]
    )
    deduplicated = drop_near_duplicates(docs).select("doc_id", "text")
    assert_same_rows(deduplicated, [(2, "a b"), (None, "c"), (2, "d")])
