"""An n-gram language model with Good-Turing discounts and Katz backoff (Katz, 1987).

    P(w | h) = discounted(count(h w)) / total(h)     if h w was seen,
               weight(h) * P(w | h without its first word)     otherwise.

``weight(h)`` redistributes the discounted mass to unseen words, so every context sums to 1.
N-grams are not pruned; they are stored in sharded tables that are never broadcast.

Tokenization splits on ASCII whitespace, lowercases A to Z and appends one end token.
A null text is treated as empty, so it yields only the end token.
"""

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.ngram_tables import (
    BLOCK_SCHEMA,
    Grams,
    Sharding,
    lookup_ngrams,
    numbers_of,
    aggregate_to_shards,
    sum_by_ngram,
    to_blocks,
)
from footfall.llm.texts import WORD_PATTERN, ascii_lower, iter_texts, text_bytes
from footfall.session import releasing_shuffles, materialize

ORDER = 2
# Counts above this threshold are not discounted.
MAX_DISCOUNTED_COUNT = 5
# Bytes of text a task processes per batch. Each shard holds the n-grams of about this much text.
BATCH_BYTES = 4_000_000

# End-of-text token, and the context for the next text's first word. Words are lowercased, so
# none can collide with it.
_BOUNDARY = b"</S>"
_NORMALIZATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b" " * 5))
)
# Value columns stored per n-gram. A context's total is its count plus a pseudocount of 0 or 1.
_COUNT, _EXTRA, _LOG_WEIGHT = _COLUMNS = range(3)
# A word is hot if its frequency, estimated from a sample, exceeds this fraction of a shard.
_HOT_WORD_SHARE = 1 / 4
_SAMPLE_SHARE, _MIN_SAMPLE_TEXTS = 1 / 256, 500
_SETTINGS_SCHEMA = (
    "order int, shards long, busy_words array<string>, batch_bytes long, tokens long, "
    "vocabulary long, discounted array<array<double>>, unseen_mass double, total double"
)


def good_turing(counts_of_counts: Sequence[int]) -> list[float]:
    """Return the discounted values of counts 0 to k; ``counts_of_counts`` is also indexed from 0.

    k is the largest cutoff for which Katz's formula reduces every count but keeps it positive. If
    there is none, as in tiny or highly repetitive corpora, singletons are discounted to 0.5.
    """
    n = counts_of_counts
    for k in range(len(n) - 2, 1, -1):
        if all(n[1 : k + 1]) and (tail := (k + 1) * n[k + 1] / n[1]) < 1:
            values = [
                ((r + 1) * n[r + 1] / n[r] - r * tail) / (1 - tail)
                for r in range(1, k + 1)
            ]
            if all(0 < value < r for r, value in enumerate(values, 1)):
                return [0.0, *values]
    return [0.0, 0.5]


@dataclass(frozen=True)
class KatzModel:
    """A Katz model stored in ``folder`` as ``counts`` and ``contexts`` tables plus these settings.

    ``tokens`` and ``vocabulary`` are the total and distinct training token counts. The unigram
    ``total`` reserves ``unseen_mass`` for out-of-vocabulary words, each at most as likely as a
    singleton. A context with no discounted mass gets a pseudocount of one for unseen words, so
    that no text has zero probability.
    """

    folder: str
    order: int
    shards: int
    busy_words: list[str]
    batch_bytes: int
    tokens: int
    vocabulary: int
    discounted: list[list[float]]
    unseen_mass: float
    total: float

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "KatzModel":
        """Load a model written by ``train_katz``."""
        settings = (
            spark.read.schema(_SETTINGS_SCHEMA).json(f"{model_dir}/settings").first()
        )
        return cls(model_dir, **settings.asDict())

    @property
    def sharding(self) -> Sharding:
        return Sharding(self.shards, self.busy_words)

    @property
    def unknown_word_probability(self) -> float:
        return min(self.unseen_mass, self.discounted[0][1]) / self.total

    def discount(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts of n-grams of one order."""
        values = np.array(self.discounted[order - 1])
        return np.where(
            counts < len(values), values.take(counts.astype(int), mode="clip"), counts
        )

    def log10_probabilities(
        self, order: int, values: Mapping[int, np.ndarray], positions: np.ndarray
    ) -> np.ndarray:
        """Return log10 probabilities of the tokens at ``positions``, backing off from ``order``.

        ``values[n]`` holds the table row for the n-gram that ends at each position.
        """
        counts = values[order][positions, _COUNT]
        seen = counts > 0
        result = np.empty(len(positions))
        totals = (
            _context_totals(values[order - 1])[positions[seen] - 1]
            if order > 1
            else self.total
        )
        result[seen] = np.log10(self.discount(order, counts[seen]) / totals)
        if order > 1:
            weights = values[order - 1][positions[~seen] - 1, _LOG_WEIGHT]
            result[~seen] = weights + self.log10_probabilities(
                order - 1, values, positions[~seen]
            )
        else:
            result[~seen] = math.log10(self.unknown_word_probability)
        return result

    def table(self, spark: SparkSession, name: str, order: int) -> DataFrame:
        """Read one order's partition of ``counts`` or ``contexts``, with one block per shard."""
        blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{self.folder}/{name}")
        return blocks.filter(F.col("order") == order)


def _context_totals(contexts: np.ndarray) -> np.ndarray:
    return contexts[:, _COUNT] + contexts[:, _EXTRA]


def train_katz(
    docs: DataFrame,
    model_dir: str,
    order: int = ORDER,
    batch_bytes: int = BATCH_BYTES,
    text_column: str = "text",
) -> KatzModel:
    """Train a model on all n-grams up to ``order`` and write it to a new ``model_dir``.

    Rows are not deduplicated. With empty input, every token is out of vocabulary.
    """
    spark = docs.sparkSession
    texts = docs.select(text_bytes(text_column).alias("text"))
    total_bytes = texts.agg(F.sum(F.length("text") + len(_BOUNDARY))).first()[0] or 1
    num_shards = math.ceil(total_bytes / batch_bytes)
    hot_words = _find_hot_words(texts, num_shards)
    settings = dict(
        order=order, shards=num_shards, busy_words=hot_words, batch_bytes=batch_bytes
    )
    with releasing_shuffles(spark):
        counts = _count_ngrams(
            texts, order, Sharding(num_shards, hot_words), batch_bytes
        )
        counts.write.partitionBy("order").parquet(f"{model_dir}/counts")
        settings |= _estimate_discounts(spark, model_dir, order)
        model = KatzModel(model_dir, **settings)
        for length in range(1, order):
            contexts = _compute_backoff_weights(spark, model, length)
            contexts.drop("order").write.parquet(f"{model_dir}/contexts/order={length}")
    settings_df = spark.range(1, numPartitions=1).select(F.lit(json.dumps(settings)))
    settings_df.write.text(f"{model_dir}/settings")
    return model


def score_texts(
    docs: DataFrame,
    model: KatzModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every row.

    ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under an
    add-one smoothed unigram baseline. ``n_known`` counts the tokens seen in training. Duplicate
    rows and null ids are scored normally, other columns are ignored, and empty input returns
    no rows.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b["owner"], iter_texts(b["text"])))
        for doc_keys, text in _token_batches(rows, model.order, model.batch_bytes):
            doc_key_array = pa.ListArray.from_arrays(
                [0, len(doc_keys)], pa.array(doc_keys)
            )
            tokens = pa.RecordBatch.from_pylist([Grams.of_words(text).pack()])
            yield tokens.append_column("owners", doc_key_array)

    def get_lookup_keys(batch: dict) -> dict[int, Grams]:
        return _extract_ngrams(Grams.unpack(batch), model.order)

    def score_batch(
        batch: dict, ngrams: dict[int, Grams], values: dict[int, np.ndarray]
    ) -> pa.Table:
        is_boundary = ngrams[1].ids[1:, 0] == ngrams[1].words.position(_BOUNDARY)
        counts = values[1][1:, _COUNT]
        per_token = {
            "n_tokens": np.ones(len(counts)),
            "n_known": counts > 0,
            "base_score": np.log10(
                (counts + 1) / (model.tokens + model.vocabulary + 1)
            ),
            "score": model.log10_probabilities(
                model.order, values, np.arange(len(counts)) + 1
            ),
        }
        chunk_ids = np.cumsum(is_boundary) - is_boundary
        size = batch["parts"]
        sums = {
            name: np.bincount(chunk_ids, v, size).astype(float)
            for name, v in per_token.items()
        }
        return pa.table(
            {"asker": np.full(size, batch["asker"]), "place": np.arange(size), **sums}
        )

    doc_key = F.struct(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id")
    )
    batches = docs.select(
        doc_key.alias("owner"), text_bytes(text_column).alias("text")
    ).mapInArrow(
        tokenize_partition,
        f"words binary, size long, numbers binary, owners array<struct<row: long, id: {id_type}>>",
    )
    batches = materialize(
        batches.withColumn("asker", F.monotonically_increasing_id()), "token-batches"
    )
    tables = {
        order: model.table(spark, "contexts", order) for order in range(1, model.order)
    }
    chunk_scores = lookup_ngrams(
        tables | {model.order: model.table(spark, "counts", model.order)},
        model.sharding,
        batches.withColumn("parts", F.size("owners")).drop("owners"),
        get_lookup_keys,
        score_batch,
        "asker long, place long, n_tokens double, n_known double, base_score double, score double",
        len(_COLUMNS),
    )
    doc_keys = batches.select("asker", F.posexplode("owners").alias("place", "owner"))
    return (
        chunk_scores.join(doc_keys, ["asker", "place"])
        .groupBy("owner.row", F.col("owner.id").alias(id_column))
        .agg(
            *(F.sum(name).cast("long").alias(name) for name in ("n_tokens", "n_known")),
            *(F.sum(name).alias(name) for name in ("base_score", "score")),
        )
        .drop("row")
    )


def _token_batches(
    rows: Iterable[tuple], order: int, batch_bytes: int
) -> Iterator[tuple[list, bytes]]:
    """Pack ``(doc_key, text)`` rows into batches of about ``batch_bytes``, splitting between words.

    Yields the document key of each chunk along with the batch. Each batch is prefixed with the
    previous ``order`` tokens, as context only, so splitting a text does not change its score.
    """
    doc_keys = []
    chunks = [_BOUNDARY] * order
    remaining = batch_bytes
    for doc_key, raw in rows:
        text = raw.translate(_NORMALIZATION_TABLE) + b" " + _BOUNDARY
        start = 0
        while start < len(text):
            stop = text.find(b" ", start + remaining) + 1 or len(text)
            doc_keys.append(doc_key)
            chunks.append(text[start:stop])
            remaining = remaining - (stop - start)
            start = stop
            if remaining <= 0:
                batch = b" ".join([*chunks, b""])
                yield doc_keys, batch
                doc_keys = []
                chunks = batch.rsplit(None, order)[-order:]
                remaining = batch_bytes
    if doc_keys:
        yield doc_keys, b" ".join([*chunks, b""])


def _extract_ngrams(tokens: Grams, order: int) -> dict[int, Grams]:
    """Return the n-grams ending at or after a batch's last context token, keyed by length."""
    return {
        length: Grams(
            tokens.words, sliding_window_view(tokens.ids[order - length :, 0], length)
        )
        for length in range(1, order + 1)
    }


def _find_hot_words(texts: DataFrame, num_shards: int) -> list[str]:
    """Return the hot words (at most a few per shard) whose n-grams are spread across all shards.

    They are only used to reduce skew; no count or score depends on them.
    """
    if num_shards == 1:
        return []
    fraction = max(_SAMPLE_SHARE, min(1, _MIN_SAMPLE_TEXTS / texts.count()))
    words = F.regexp_extract_all(
        ascii_lower(F.col("text").cast("string")), F.lit(WORD_PATTERN), 0
    )
    counts = (
        texts.sample(float(fraction), seed=0)
        .select(F.explode(words))
        .groupBy("col")
        .count()
    )
    threshold = counts.agg(F.sum("count") * _HOT_WORD_SHARE / num_shards).scalar()
    hot_word_rows = counts.filter(F.col("count") > threshold).collect()
    return [_BOUNDARY.decode(), *sorted(row.col for row in hot_word_rows)]


def _count_ngrams(
    texts: DataFrame, order: int, sharding: Sharding, batch_bytes: int
) -> DataFrame:
    """Return one block of counts per order and shard, with partial corpus statistics."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((None, text) for batch in batches for text in iter_texts(batch["text"]))
        for _, text in _token_batches(rows, order, batch_bytes):
            for ngrams in _extract_ngrams(Grams.of_words(text), order).values():
                boundary_id = ngrams.words.position(_BOUNDARY)
                within_doc_ngrams = ngrams[1:][
                    (ngrams.ids[1:, 1:-1] != boundary_id).all(axis=1)
                ]
                if size := len(within_doc_ngrams.ids):
                    blocks = aggregate_to_shards(
                        within_doc_ngrams, np.ones((size, 1)), sharding
                    )
                    yield pa.RecordBatch.from_pylist(blocks)

    def merge_counts(group: pa.Table) -> pa.Table:
        blocks = group.to_pylist()
        ngrams, counts = sum_by_ngram(
            Grams.of_blocks(blocks), np.vstack(list(map(numbers_of, blocks)))
        )
        (block,) = to_blocks(
            ngrams, counts, {blocks[0]["shard"]: np.arange(len(counts))}
        )
        low_counts = counts[counts <= MAX_DISCOUNTED_COUNT + 1].astype(int)
        block["tokens"] = int(counts.sum())
        block["counts_of_counts"] = np.bincount(
            low_counts, minlength=MAX_DISCOUNTED_COUNT + 2
        )
        return pa.Table.from_pylist([block])

    return (
        texts.mapInArrow(count_partition, BLOCK_SCHEMA)
        .groupBy("order", "shard")
        .applyInArrow(
            merge_counts, f"{BLOCK_SCHEMA}, tokens long, counts_of_counts array<long>"
        )
    )


def _estimate_discounts(spark: SparkSession, model_dir: str, order: int) -> dict:
    schema = "order long, size long, tokens long, counts_of_counts array<long>"
    histogram = F.array(
        *(F.sum(F.col("counts_of_counts")[r]) for r in range(MAX_DISCOUNTED_COUNT + 2))
    )
    blocks = spark.read.schema(schema).parquet(f"{model_dir}/counts")
    rows = (
        blocks.groupBy("order").agg(F.sum("tokens"), F.sum("size"), histogram).collect()
    )
    stats_by_order = {length: (0, 0, [0, 0]) for length in range(1, order + 1)}
    stats_by_order |= {row[0]: row[1:] for row in rows}
    discounted = [
        good_turing(counts_of_counts)
        for _, _, counts_of_counts in stats_by_order.values()
    ]
    num_tokens, vocab_size, unigram_histogram = stats_by_order[1]
    reserved_mass = sum(
        unigram_histogram[count] * (count - value)
        for count, value in enumerate(discounted[0])
    )
    return {
        "tokens": num_tokens,
        "vocabulary": vocab_size,
        "discounted": discounted,
        "unseen_mass": reserved_mass or 1.0,
        "total": float(num_tokens if reserved_mass else num_tokens + 1),
    }


def _compute_backoff_weights(
    spark: SparkSession, model: KatzModel, length: int
) -> DataFrame:
    """Compute totals and backoff weights for contexts of ``length``; shorter ones must exist.

    The weight is the fraction of a context's total reserved by discounting, divided by the
    lower-order probability of the words never observed after that context.
    """

    def get_lookup_keys(block: dict) -> dict[int, Grams]:
        ngrams = Grams.of_blocks([block])
        return {length + 1: ngrams, length: ngrams[:, 1:], length - 1: ngrams[:, 1:-1]}

    def sum_by_context(block: dict, ngrams: dict, values: dict) -> pa.Table:
        counts = numbers_of(block)[:, _COUNT]
        reserved_mass = counts - model.discount(length + 1, counts)
        lower_order_totals = (
            _context_totals(values[length - 1]) if length > 1 else model.total
        )
        seen_prob = (
            model.discount(length, values[length][:, _COUNT]) / lower_order_totals
        )
        contexts = ngrams[length + 1][:, :-1]
        sums = aggregate_to_shards(
            contexts, np.column_stack([reserved_mass, seen_prob]), model.sharding
        )
        return pa.Table.from_pylist(sums)

    def compute_shard_weights(
        shard_counts: pa.Table, partial_sums: pa.Table
    ) -> pa.Table:
        count_block, *sum_blocks = blocks = [
            *shard_counts.to_pylist(),
            *partial_sums.to_pylist(),
        ]
        padded = [np.pad(numbers_of(count_block), [(0, 0), (0, 2)])]
        padded += [np.pad(numbers_of(block), [(0, 0), (1, 0)]) for block in sum_blocks]
        ngrams, sums = sum_by_ngram(Grams.of_blocks(blocks), np.vstack(padded))
        counts, reserved_mass, seen_prob = sums.T
        pseudocount = reserved_mass == 0
        weights = (
            (reserved_mass + pseudocount) / (counts + pseudocount) / (1 - seen_prob)
        )
        context_values = (
            np.column_stack([pseudocount, np.log10(weights)]) * (seen_prob > 0)[:, None]
        )
        values = np.column_stack([counts, context_values])
        rows_by_shard = {count_block["shard"]: np.arange(len(counts))}
        return pa.Table.from_pylist(list(to_blocks(ngrams, values, rows_by_shard)))

    tables = {length: model.table(spark, "counts", length)}
    if length > 1:
        tables[length - 1] = model.table(spark, "contexts", length - 1)
    requesters = model.table(spark, "counts", length + 1).withColumn(
        "asker", F.col("shard")
    )
    sums = lookup_ngrams(
        tables,
        model.sharding,
        requesters,
        get_lookup_keys,
        sum_by_context,
        BLOCK_SCHEMA,
        len(_COLUMNS),
    )
    counts_by_shard = model.table(spark, "counts", length).groupBy("shard")
    return counts_by_shard.cogroup(sums.groupBy("shard")).applyInArrow(
        compute_shard_weights, BLOCK_SCHEMA
    )
