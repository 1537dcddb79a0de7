"""Tests for chaining and resuming the corpus pipeline stages."""

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from footfall.session import materialize
from tests.comparison import assert_same_rows, run_checks_in_parallel, to_tuples
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


def test_each_stage_produces_expected_rows(spark):
    rows = [
        (n, generate_text(n, 100), "aa", "big" if n else "A small one")
        for n in range(40)
    ]
    rows += [
        (50, "12 34", "aa", "big"),
        (51, None, None, None),
        (52, generate_text(1, 100).upper(), None, "big"),
        (53, generate_text(2, 100).replace(" ", "\n "), "aa", "big"),
        rows[3],
    ]
    docs = original_docs = with_conflicting_columns(documents(spark, rows))
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == original_docs.columns
        previous_docs, docs = docs, materialize(stage(spark, docs, "unused"), name)
        ids_by_stage[name] = sorted(
            doc_id for (doc_id,) in to_tuples(docs.select("doc_id"))
        )

    assert ids_by_stage["language_id"] == sorted([*range(40), 3, 52, 53])
    assert ids_by_stage["exact_dedup"] == [0, *range(2, 40), 52, 53]
    assert ids_by_stage["simhash_near_dedup"] == [0, *range(2, 40), 52]
    assert (
        ids_by_stage["mix_sources"].count(0) == 3
        and len(set(ids_by_stage["mix_sources"])) == 38
    )
    mixed_rows = to_tuples(previous_docs.select("doc_id", "text"))
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in mixed_rows
    ]
    assert_same_rows(docs.select("doc_id", "decoded_sha256"), digests)


def test_pipeline_handles_edge_case_and_empty_tables(
    spark, odd_corpus_dir, empty_corpus_dir
):
    def check(data_dir):
        result = corpus_pipeline.run(spark.newSession(), data_dir)
        assert result.isEmpty() == (data_dir == empty_corpus_dir)
        assert result.filter("n_tokens = 0 OR n_tokens != size(ids)").isEmpty()

    run_checks_in_parallel(check, odd_corpus_dir, empty_corpus_dir)


def test_failed_run_resumes_unless_input_changed(spark, tmp_path, monkeypatch):
    started_stages, failing_stages = [], {"b"}

    def make_append_stage(letter):
        def stage(spark, docs, data_dir):
            started_stages.append(letter)
            suffix = (
                F.raise_error(F.lit("stopped"))
                if letter in failing_stages
                else F.lit(letter)
            )
            return docs.withColumn("text", F.concat("text", suffix))

        return letter, stage

    def run_pipeline():
        result = corpus_pipeline.run_or_resume(
            spark, str(tmp_path), str(tmp_path / "work")
        )
        return sorted(text for (text,) in to_tuples(result.select("text")))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_append_stage(letter) for letter in "abc"]
    )
    documents(spark, [(1, "x")]).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(Exception, match="stopped"):
        run_pipeline()
    failing_stages.clear()
    assert (
        run_pipeline() == run_pipeline() == ["xabc"]
        and "".join(started_stages) == "abbc"
    )
    documents(spark, [(2, "y")]).write.parquet(
        f"{tmp_path}/documents.parquet", "append"
    )
    assert run_pipeline() == ["xabc", "yabc"]
