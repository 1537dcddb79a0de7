"""Tests that chunked BPE encoding matches unchunked encoding and round-trips through decoding."""

import base64
import dataclasses
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from footfall.llm.bpe import SPLIT_PATTERN
from footfall.llm.queries import load_corpus_codec
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def plain():
    pairs = map(bytes.split, load_corpus_codec().rank_lines.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("chunk_chars", [1, 7, 32_768])
def test_chunking_preserves_token_ids(spark, plain, chunk_chars):
    rng = random.Random(4)
    fragments = [
        *" \n\r\t\x0b\x1c\x85\xa0\u3000'.!é語😀1²",
        "  ",
        "'s",
        "'ll",
        "the",
        "42",
        "\n\n",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, generate_text(1, 20_000)]
    codec = dataclasses.replace(load_corpus_codec(), chunk_chars=chunk_chars)
    result = documents(spark, enumerate(texts)).select(
        "doc_id", codec.round_trip("text").alias("c")
    )
    non_null_texts = [text or "" for text in texts]
    expected = [
        (n, tuple(plain.encode_ordinary(t)), t.encode())
        for n, t in enumerate(non_null_texts)
    ]
    assert_same_rows(result.select("doc_id", "c.*"), expected)


def test_round_trip_preserves_long_repeated_sequences(spark):
    codec = load_corpus_codec()
    texts = [" " * 1_200_000 + "x", "ab" * 600_000, "語" * 200_000]
    decoded = codec.decode(codec.encode("text")).cast("string")
    assert (
        documents(spark, enumerate(texts)).filter(decoded == F.col("text")).count() == 3
    )


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, plain):
    partial_utf8_token = plain.encode_single_token(b"\xe8")
    id_lists = [[partial_utf8_token], [], None, [1, None], [10**6], [-1]]
    ids_df = spark.createDataFrame(
        list(enumerate(id_lists)), "n int, ids array<int>"
    ).coalesce(1)
    decoded = sorted(to_tuples(ids_df.select("n", load_corpus_codec().decode("ids"))))
    assert [value for _, value in decoded] == [b"\xe8", b"", None, None, None, None]
