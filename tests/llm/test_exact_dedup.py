"""Tests that exact deduplication treats heavy hitters and rare texts consistently."""

import hashlib
from collections import Counter, defaultdict
from itertools import chain

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.llm import exact_dedup
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

TEXTS = [*EDGE_CASE_TEXTS, "É", "é", *["Hot text", "hOT TEXT"] * 150]
TEXTS += [f"text {n % 170}" for n in range(400)]


@given(
    st.lists(st.lists(st.integers(0, 12), max_size=30), max_size=8), st.integers(1, 6)
)
def test_misra_gries_size_and_undercount_are_bounded(batches, counters):
    exact_counts = Counter(chain(*batches))
    summary = exact_dedup.misra_gries(batches, counters)
    assert len(summary) <= counters
    for item, count in exact_counts.items():
        assert 0 <= count - summary[item] <= exact_counts.total() / (counters + 1)


@pytest.mark.parametrize("counters", [3, exact_dedup.MAX_COUNTERS])
def test_groups_match_brute_force(spark, counters):
    groups = defaultdict(list)
    for doc_id, text in enumerate(TEXTS):
        groups[hashlib.sha256((text or "").encode().lower()).digest()].append(doc_id)
    docs = with_conflicting_columns(documents(spark, enumerate(TEXTS)))
    assert_same_rows(
        exact_dedup.find_exact_duplicates(docs, counters),
        [
            (n, ids[-1], len(ids), n == ids[-1], key)
            for key, ids in groups.items()
            for n in ids
        ],
    )
    expected = docs.filter(F.col("doc_id").isin([ids[-1] for ids in groups.values()]))
    assert_same_rows(exact_dedup.drop_exact_duplicates(docs, counters), expected)


def test_heavy_hitter_is_resolved_before_shuffle(spark):
    docs = documents(spark, enumerate(TEXTS))
    digests = docs.select("doc_id", exact_dedup.text_digest("text")).toDF(
        "id", "digest"
    )
    heavy_hitters = to_tuples(exact_dedup.find_heavy_hitters(digests, 3))
    assert len(heavy_hitters) <= 3
    assert (
        hashlib.sha256(b"hot text").digest(),
        len(EDGE_CASE_TEXTS) + 301,
        300,
    ) in heavy_hitters


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, "A"), (None, "b"), (1, "c")])
    assert_same_rows(
        exact_dedup.find_exact_duplicates(docs).drop("digest"),
        [(1, 1, 3, True)] * 2
        + [(None, 1, 3, False), (None, None, 1, True), (1, 1, 1, True)],
    )
    deduplicated = exact_dedup.drop_exact_duplicates(docs).select("doc_id", "text")
    assert_same_rows(deduplicated, [(1, "a"), (None, "b"), (1, "c")])
