"""From raw documents to a deduplicated, mixed and tokenised training corpus.

    python corpus_pipeline.py <folder with documents.parquet> <new output folder> [--work-dir DIR]

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All but the last return rows from their input with the schema unchanged. See each operator's module
for how it handles nulls, duplicate rows and empty tables.
"""

import argparse
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import storage
from footfall.llm import queries
from footfall.llm.exact_dedup import drop_exact_duplicates
from footfall.llm.language_id import filter_by_language_score
from footfall.llm.simhash import drop_near_duplicates
from footfall.session import build_session, new_scratch_path

log = logging.getLogger(__name__)

FINISHED = "_FINISHED"


def identify_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose language is undetermined, such as those containing no letters."""
    return filter_by_language_score(docs, queries.train_corpus_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the last document for each text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the first document in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, and shuffle the documents."""
    return queries.plan_corpus_mix(docs).documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token ``ids``, with digests of the ids and of the decoded text."""
    round_trip = queries.load_corpus_codec().round_trip("text")
    encoded = docs.select("doc_id", "source", round_trip.alias("coded"))
    return encoded.select(
        "doc_id", *queries.token_digests(F.col("coded")), "source", "coded.ids"
    )


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, each reading the previous stage's Parquet output."""
    return run_or_resume(spark, data_dir, new_scratch_path(spark, "corpus"))


def run_or_resume(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage in ``work_dir`` and skip completed stages.

    Each attempt writes to a new directory and then adds a completion marker, so partial output is
    never mistaken for a result. Changing the input files restarts the pipeline; after changing the
    stages, use a new ``work_dir``. Concurrent runs must not share a ``work_dir``.
    """
    docs = queries.read_corpus_table(spark, data_dir)
    checkpoint_dir = f"{work_dir}/input-{_compute_file_signature(docs)}"
    for name, stage in STAGES:
        if markers := storage.glob_paths(
            spark, f"{checkpoint_dir}/{name}/*/{FINISHED}"
        ):
            stage_path = markers[0].removesuffix(f"/{FINISHED}")
        else:
            stage_path = f"{checkpoint_dir}/{name}/{uuid.uuid4().hex}"
            stage(spark, docs, data_dir).write.parquet(stage_path)
            storage.touch(spark, f"{stage_path}/{FINISHED}")
        log.info("The result of %s is in %s", name, stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def _compute_file_signature(df: DataFrame) -> str:
    """Hash a table's file paths, sizes and modification times without reading any data columns."""
    meta = df.metadataColumn("_metadata")
    digest = F.xxhash64(
        meta["file_path"], meta["file_size"], meta["file_modification_time"]
    )
    file_digests = df.select(digest.alias("digest")).distinct()
    return file_digests.agg(F.hex(F.zeroifnull(F.bit_xor("digest")))).first()[0]


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the tokenised corpus")
    parser.add_argument(
        "--work-dir", help="shared folder from which a stopped run can resume"
    )
    args = parser.parse_args()
    logging.basicConfig()
    log.setLevel(logging.INFO)
    spark = build_session("corpus pipeline")
    work_dir = args.work_dir or new_scratch_path(spark, "corpus")
    run_or_resume(spark, args.data_dir, work_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
