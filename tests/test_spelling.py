"""Tests that the signature-based fuzzy join finds the same pairs as a brute-force cross join."""

import random

import duckdb
import pyarrow as pa
import pytest

from footfall.operators.spelling import SHORT_TERM_LENGTH, fuzzy_join_terms
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_join_matches_brute_force_across_term_lengths(spark, max_edits):
    rng, terms = random.Random(6), set()
    for length in (1, 3, 8, *range(SHORT_TERM_LENGTH - 2, SHORT_TERM_LENGTH + 4), 90):
        base_term = "".join(rng.choices("ab ", k=length))
        for _ in range(40):
            term = base_term
            for _ in range(rng.randint(0, 2)):
                pos = rng.randint(0, len(term))
                term = (
                    term[:pos]
                    + rng.choice(["", "a", "c"])
                    + term[pos + rng.randint(0, 1) :]
                )
            terms.add(term)
    arrow_table = pa.table({"term": sorted(terms)})
    terms_df = spark.createDataFrame(arrow_table)
    expected = duckdb.sql(f"""
        WITH terms(term) AS (SELECT unnest({sorted(terms)}))
        SELECT a.term, b.term AS other, levenshtein(a.term, b.term) AS distance
        FROM terms a, terms b WHERE distance <= {max_edits}""")
    actual_df = fuzzy_join_terms(
        terms_df.toDF("probe"), terms_df.toDF("target"), max_edits
    ).distinct()
    assert_same_rows(actual_df, expected.fetchall())
