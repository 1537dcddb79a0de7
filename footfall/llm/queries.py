"""Queries that apply the corpus operators to the ``documents``, ``labels`` and ``pages`` tables.

Every query takes ``(spark, data_dir)`` and returns one row per input row. Where present, the
``<NAME>_SQL`` constant next to a query is the equivalent DuckDB SQL.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (
    bpe,
    exact_dedup,
    katz,
    language_id,
    mixing,
    simhash,
    toxicity,
    url_filter,
)
from footfall.llm.warc_reader import locate_records, read_records, resolve_revisits
from footfall.llm.warc_writer import write_packages
from footfall.session import new_scratch_path

URL_RULES = (
    (url_filter.ALLOW, "org", "/"),
    (url_filter.BLOCK, "example.org", "/es/"),
    (url_filter.BLOCK, "example.org", "/en/1"),
    (url_filter.ALLOW, "com", "/fr/"),
    (url_filter.BLOCK, "com", "/de/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``labels`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold, for a deterministic holdout split."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def train_corpus_language_model(docs: DataFrame) -> language_id.LanguageModel:
    """Train the language identification model on three quarters of the documents."""
    return language_id.train_language_model(docs.filter(~in_fold(2, 4)))


def plan_corpus_mix(docs: DataFrame) -> mixing.Mix:
    """Plan a data mix the size of the corpus, with sources weighted by ``SOURCE_WEIGHTS``."""
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def load_corpus_codec(tokenizer_dir: str | None = None) -> bpe.BytePairCodec:
    """Load the multilingual BPE codec from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.BytePairCodec.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def token_digests(round_trip: Column) -> list[Column]:
    """Return the token count and the SHA-256 digests of the token ids and decoded bytes."""
    ids = F.btrim(F.to_json(round_trip["ids"]), F.lit("[]"))
    return [
        F.size(round_trip["ids"]).cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2(round_trip["decoded"], 256).alias("decoded_sha256"),
    ]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES``; unmatched URLs are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return url_filter.classify_urls(
        pages, url_filter.create_rule_table(spark, URL_RULES)
    )


def _ascii_lower_sql(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


URL_VERDICTS_SQL = f"""
    WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
    urls AS (
        SELECT page_id,
            {_ascii_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM urls u LEFT JOIN rules r
        ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Katz backoff model trained on six sevenths of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(2, 7)
    model = katz.train_katz(docs.filter(~held_out), new_scratch_path(spark, "katz"))
    return katz.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity lexicon trained on four fifths of the labels."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels")
    lexicon = toxicity.train_lexicon(docs, labels.filter(~held_out))
    return docs.select("doc_id", lexicon.assess("text").alias("assessed")).select(
        "doc_id",
        held_out.alias("held_out"),
        "assessed.score",
        (F.col("assessed.score") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components of similar SimHash fingerprints."""
    return simhash.find_near_duplicates(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of both results."""
    round_trip = load_corpus_codec().round_trip("text").alias("coded")
    docs = read_corpus_table(spark, data_dir)
    return docs.select("doc_id", round_trip).select(
        "doc_id", *token_digests(F.col("coded"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the data mix."""
    return plan_corpus_mix(read_corpus_table(spark, data_dir)).report()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document."""
    docs = read_corpus_table(spark, data_dir)
    return docs.select(
        "doc_id", train_corpus_language_model(docs).identify("text").alias("guess")
    ).select(
        "doc_id",
        in_fold(2, 4).alias("held_out"),
        F.col("guess.lang").alias("lang_pred"),
        "guess.score",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archive packages, read them back and return the record metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    records = read_records(
        locate_records(write_packages(pages, new_scratch_path(spark, "warc")))
    )
    payload_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    record_metadata = records.withColumns(payload_columns).select(
        "record_id", "record_type", "page_id", "refers_to", *payload_columns
    )
    id_type = pages.schema["page_id"].dataType
    return resolve_revisits(record_metadata, list(payload_columns)).select(
        F.col("page_id").cast(id_type),
        *payload_columns,
        "record_type",
        F.col("original_page_id").cast(id_type).alias("refers_to"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case."""
    groups = exact_dedup.find_exact_duplicates(read_corpus_table(spark, data_dir))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


EXACT_DUPLICATE_GROUPS_SQL = f"""
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        doc_id = keep_id AS kept, text_sha256
    FROM (SELECT doc_id, sha256({_ascii_lower_sql("coalesce(text, '')")}) AS text_sha256 FROM documents)
    WINDOW copies AS (PARTITION BY text_sha256)"""
