"""Tests that the sharded Katz backoff model matches a reference whose probabilities sum to one."""

import math
from collections import Counter, defaultdict
from functools import cache

import pytest

from footfall.llm.katz import KatzModel, good_turing, score_texts, train_katz
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

START, END = "start", "end"
TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 150) for seed in range(60)),
    *["stock phrase"] * 30,
]


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, token in self.tokens(text):
                for offset in range(len(context) + 1):
                    self.followers[context[offset:]][token] += 1
        self.discounted = []
        for length in range(order):
            ngram_counts = (
                counts
                for context, counts in self.followers.items()
                if len(context) == length
            )
            counts_of_counts = Counter(
                n for counts in ngram_counts for n in counts.values()
            )
            self.discounted.append(good_turing([counts_of_counts[n] for n in range(7)]))
        self.seen = cache(self.seen)

    def tokens(self, text):
        tokens = [START, *(text or "").encode().lower().split(), END]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(0, i - self.order + 1) : i]), tokens[i]

    def seen(self, context):
        """Return the probabilities of tokens observed after ``context``, and their denominator."""
        counts = self.followers[context]
        discounted = self.discounted[len(context)]
        total = counts.total() + all(n >= len(discounted) for n in counts.values())
        return {
            w: (discounted[n] if n < len(discounted) else n) / total
            for w, n in counts.items()
        }, total

    def probability(self, context, token):
        seen_probs, total = self.seen(context)
        if token in seen_probs:
            return seen_probs[token]
        leftover_mass = 1 - math.fsum(seen_probs.values())
        if not context:
            return min(leftover_mass, self.discounted[0][1] / total)
        lower_order_mass = math.fsum(
            self.probability(context[1:], word) for word in seen_probs
        )
        return (
            leftover_mass
            / (1 - lower_order_mass)
            * self.probability(context[1:], token)
        )

    def row(self, doc_id, text):
        ngrams = list(self.tokens(text))
        unigrams = self.followers[()]
        smoothed_total = unigrams.total() + len(unigrams) + 1
        base_score = sum(
            math.log10((unigrams[token] + 1) / smoothed_total) for _, token in ngrams
        )
        score = sum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        return (
            doc_id,
            len(ngrams),
            sum(token in unigrams for _, token in ngrams),
            base_score,
            score,
        )


def test_total_discount_equals_singleton_count():
    counts_of_counts = [0, 1000, 300, 130, 70, 42, 28]
    discounted = good_turing(counts_of_counts)
    assert len(discounted) == 6 and discounted[1] == pytest.approx(
        (0.6 - 0.168) / (1 - 0.168)
    )
    assert sum(
        counts_of_counts[n] * (n - v) for n, v in enumerate(discounted)
    ) == pytest.approx(1000)


def test_irregular_counts_lower_discount_cutoff():
    assert len(good_turing([0, 1000, 300, 130, 70, 900, 28])) == 4
    assert good_turing([0, 5, 0, 0, 0, 0, 0]) == good_turing([0] * 7) == [0, 0.5]


@pytest.mark.parametrize(("order", "batch_bytes"), [(1, 10**6), (2, 9000), (4, 20_000)])
def test_scores_match_reference_model(spark, tmp_path, order, batch_bytes):
    model_dir = str(tmp_path / "model")
    train_katz(
        documents(spark, enumerate(TRAINING_TEXTS)), model_dir, order, batch_bytes
    )
    unseen = [
        generate_text(100, 25_000),
        "stock market",
        "stock phrase book",
        "x" * 30_000 + " " * 30_000,
    ]
    rows = [
        *enumerate([*TRAINING_TEXTS, *unseen]),
        (None, "ka lo"),
        (None, "ka lo"),
        (0, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    reference = ReferenceKatzModel(TRAINING_TEXTS, order)
    scored = score_texts(docs, KatzModel.load(spark, model_dir))
    assert_same_rows(scored, [reference.row(*row) for row in rows])


def test_probabilities_sum_to_one_per_context():
    reference = ReferenceKatzModel(TRAINING_TEXTS, 3)
    vocabulary = reference.followers[()]
    num_oov_words = (1 - sum(reference.seen(())[0].values())) / reference.probability(
        (), b"unknown"
    )
    for context in [
        (START,),
        (b"ka", b"ka"),
        (START, b"stock"),
        (b"new", b"lo"),
        (b"ka", b"new"),
    ]:
        known_mass = math.fsum(
            reference.probability(context, word) for word in vocabulary
        )
        assert known_mass + num_oov_words * reference.probability(
            context, b"unknown"
        ) == pytest.approx(1)


@pytest.mark.parametrize("training", [[], [None], ["same words"] * 9])
def test_degenerate_corpora_give_finite_scores(spark, tmp_path, training):
    model = train_katz(
        documents(spark, enumerate(training)), str(tmp_path / "model"), order=3
    )
    rows = list(enumerate([None, "same words", "words same other"]))
    reference = ReferenceKatzModel(training, 3)
    assert_same_rows(
        score_texts(documents(spark, rows), model),
        [reference.row(*row) for row in rows],
    )


def test_frequent_word_does_not_skew_shards(spark, tmp_path):
    texts = [" ".join(f"the w{doc}x{n}" for n in range(200)) for doc in range(40)]
    model = train_katz(
        documents(spark, enumerate(texts)), str(tmp_path / "m"), batch_bytes=10_000
    )
    bigram_blocks = spark.read.parquet(f"{model.folder}/counts").filter("order = 2")
    sizes = [size for (size,) in to_tuples(bigram_blocks.select("size"))]
    assert len(sizes) == model.shards > 5 and max(sizes) < 1.3 * min(sizes)
