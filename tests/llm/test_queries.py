"""Tests for the corpus queries on sample, edge-case and empty tables."""

import hashlib

import pytest
from pyspark.sql import functions as F

from footfall.llm import queries
from footfall.llm.__main__ import main
from tests.comparison import assert_same_rows, run_checks_in_parallel, to_tuples
from tests.llm.corpus import run_corpus_sql

WORD_COUNT_SQL = r"len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+'))"
RECORDS_SQL = """
    SELECT page_id, strlen(html), sha1(html), if(original IS NULL, 'response', 'revisit'), original
    FROM (
        SELECT *, nullif(max(page_id) FILTER (strlen(html) >= 1000) OVER same, page_id) AS original
        FROM (SELECT page_id, coalesce(html, '') AS html FROM pages)
        WINDOW same AS (PARTITION BY html))"""

# Maps each query to the result expressions that can be checked in SQL and their reference SQL.
SQL_EQUIVALENTS = {
    queries.url_verdicts: (["*"], queries.URL_VERDICTS_SQL),
    queries.exact_duplicate_groups: (["*"], queries.EXACT_DUPLICATE_GROUPS_SQL),
    queries.archived_pages: (["*"], RECORDS_SQL),
    queries.text_probabilities: (
        [
            "doc_id",
            "n_tokens",
            "(held_out OR n_known = n_tokens) AND score BETWEEN -1e9 AND 0",
        ],
        f"SELECT doc_id, {WORD_COUNT_SQL} + 1, true FROM documents",
    ),
    queries.toxicity_scores: (
        ["doc_id", "score BETWEEN 0 AND 1"],
        "SELECT doc_id, true FROM documents",
    ),
    queries.near_duplicate_groups: (
        ["doc_id", "fingerprint RLIKE '^[0-9a-f]{16}$' AND component_id <= doc_id"],
        "SELECT doc_id, true FROM documents",
    ),
    queries.token_round_trips: (
        ["doc_id", "decoded_sha256"],
        "SELECT doc_id, sha256(coalesce(text, '')) FROM documents",
    ),
    queries.source_mix: (
        ["doc_id", "size", "source_size", "taken <= 3 * size"],
        f"""SELECT doc_id, {WORD_COUNT_SQL} AS words, sum(words) OVER (PARTITION BY source)::LONG, true
            FROM documents""",
    ),
    queries.document_languages: (
        ["doc_id", "lang_pred != 'und'", "score BETWEEN 0 AND 1"],
        r"SELECT doc_id, regexp_matches(coalesce(text, ''), '\p{L}'), true FROM documents",
    ),
}


@pytest.mark.parametrize("query", SQL_EQUIVALENTS, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, corpus_dir, odd_corpus_dir, empty_corpus_dir, query):
    expressions, sql = SQL_EQUIVALENTS[query]

    def check(data_dir):
        result = query(spark.newSession(), data_dir)
        assert_same_rows(result.selectExpr(*expressions), run_corpus_sql(sql, data_dir))

    run_checks_in_parallel(check, corpus_dir, odd_corpus_dir, empty_corpus_dir)


def test_token_ids_are_hashed_as_comma_separated_decimals(spark):
    rows = [(([7, 50_000], b""),), (([], b""),)]
    encoded = spark.createDataFrame(rows, "c struct<ids: array<int>, decoded: binary>")
    actual = encoded.select(queries.token_digests(F.col("c"))).select(
        "n_tokens", "ids_sha256"
    )
    expected = [
        (2, hashlib.sha256(b"7,50000").hexdigest()),
        (0, hashlib.sha256().hexdigest()),
    ]
    assert to_tuples(actual) == expected


def test_language_id_accuracy_on_held_out_documents(spark, large_dir):
    predictions = queries.document_languages(spark, large_dir).filter("held_out")
    joined = predictions.join(queries.read_corpus_table(spark, large_dir), "doc_id")
    assert (
        joined.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
        > 0.99
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_dir
):
    scores = queries.toxicity_scores(spark, large_dir).filter("held_out")
    joined = scores.join(
        queries.read_corpus_table(spark, large_dir, "labels"), "doc_id"
    )
    # Some low-quality texts are labelled toxic even though corruption removed all their toxic terms.
    joined = joined.filter("toxic = 0 OR quality = 1")
    positive_rates = dict(to_tuples(joined.groupBy("toxic").agg(F.avg("predicted"))))
    assert positive_rates[1] > 0.95 and positive_rates[0] < 0.01


def test_held_out_log_likelihood_exceeds_unigram_baseline(spark, large_dir):
    scores = queries.text_probabilities(spark, large_dir).filter("held_out")
    base_score, score = scores.agg(F.sum("base_score"), F.sum("score")).first()
    assert base_score < score < 0


def test_cli_writes_query_result(spark, odd_corpus_dir, tmp_path):
    main(["exact_duplicate_groups", odd_corpus_dir, f"{tmp_path}/groups"])
    expected = run_corpus_sql(queries.EXACT_DUPLICATE_GROUPS_SQL, odd_corpus_dir)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/groups"), expected)
