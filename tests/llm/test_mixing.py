"""Tests for source mixing: target sizes, sampling and sharding."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.llm.mixing import plan_mix, assign_cyclic_weights
from footfall.llm.splitting_tree import (
    assign_blocks_to_shards,
    hypergeometric,
    multivariate_hypergeometric,
)
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpus import documents, with_conflicting_columns

DOCUMENT_COUNTS = {"B": 3, "a": 600, "b": 40, "c": 60, "é": 200, None: 100}
WEIGHTS = {"B": 5, "a": 2, "b": 1, "c": 5, "é": 2, None: 1}


def long_lit(value: int):
    return F.lit(value).cast("long")


def compute_expected_targets(sizes: dict, weights: dict, budget: float) -> dict:
    per_weight = budget / sum(weights.values())
    capped = {
        s: 3.0 * sizes[s] for s in weights if weights[s] * per_weight > 3 * sizes[s]
    }
    if not capped:
        return {source: weight * per_weight for source, weight in weights.items()}
    remaining_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return capped | compute_expected_targets(
        sizes, remaining_weights, budget - sum(capped.values())
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sources = Counter(DOCUMENT_COUNTS).elements()
    return [
        (n, "w\t" * rng.randint(0, 60), None, source)
        for n, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return with_conflicting_columns(documents(spark, rows))


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), block_words=200, shard_blocks=16
    )


def test_multivariate_hypergeometric_matches_pmf(spark):
    counts = F.array(long_lit(5), long_lit(0), long_lit(3), long_lit(2))
    sample = multivariate_hypergeometric(counts, long_lit(4), F.col("id"))
    frequencies = dict(to_tuples(spark.range(20_000).groupBy(sample).count()))
    for (a, empty_class_count, b, c), frequency in frequencies.items():
        assert empty_class_count == 0 and a + b + c == 4
        probability = (
            math.comb(5, a) * math.comb(3, b) * math.comb(2, c) / math.comb(10, 4)
        )
        assert frequency / 20_000 == pytest.approx(probability, abs=0.012)


def test_large_hypergeometric_samples_have_expected_mean_and_stddev(spark):
    sample = hypergeometric(
        long_lit(30_000), long_lit(100_000), long_lit(50_000), F.col("id")
    )
    mean, stddev = (
        spark.range(400).select(sample.alias("n")).agg(F.avg("n"), F.std("n")).first()
    )
    assert mean == pytest.approx(15_000, abs=15) and stddev == pytest.approx(
        72.5, rel=0.15
    )


def test_block_assignment_meets_quotas_and_fills_shards(spark):
    quotas = {"hot": 700, "rare": 1, "none": 0, None: 302}
    quotas_df = spark.createDataFrame(list(quotas.items()), "source string, quota long")
    assignments = to_tuples(assign_blocks_to_shards(quotas_df, shard_blocks=10, seed=1))
    expected_ranks = [
        (source, rank) for source, quota in quotas.items() for rank in range(quota)
    ]
    assert_same_rows([row[:2] for row in assignments], expected_ranks)
    assert Counter(shard for *_, shard in assignments) == dict.fromkeys(
        range(100), 10
    ) | {100: 3}
    assert (
        310
        < sum(source == "hot" and shard < 50 for source, _, shard in assignments)
        < 390
    )


def test_sampled_source_sizes_approximate_capped_targets(mix, rows):
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(text.split())
    targets = compute_expected_targets(sizes, WEIGHTS, sizes.total())
    assert sum(targets[source] == 3 * sizes[source] for source in sizes) == 3
    for (_, text, _, source), report_row in zip(
        rows, sorted(to_tuples(mix.report())), strict=True
    ):
        size = len(text.split())
        epochs = targets[source] / sizes[source]
        assert report_row[1:4] == (size, sizes[source], pytest.approx(targets[source]))
        assert report_row[4] in (size * math.floor(epochs), size * math.ceil(epochs))
        sampled_sizes[source] += report_row[4]
    assert all(abs(sampled_sizes[source] - targets[source]) <= 5 for source in sizes)


def test_shards_are_balanced_and_interleave_sources(mix, docs):
    mixed_docs = mix.documents(docs, shard_column="part")
    assert mixed_docs.columns == [*docs.columns, "part"]
    sampled_rows = to_tuples(
        mixed_docs.select("part", "doc_id", "source", F.length("text") / 2)
    )
    words_by_shard = Counter()
    words_by_doc = Counter()
    for shard, doc_id, _, size in sampled_rows:
        words_by_shard[shard] += size
        words_by_doc[doc_id] += size
    assert words_by_doc == Counter(
        dict(to_tuples(mix.report().select("doc_id", "taken")))
    )
    assert all(
        2700 < words_by_shard[shard] < 3500 for shard in range(max(words_by_shard))
    )
    sources = [source for shard, _, source, _ in sampled_rows if shard == 0]
    assert sum(a != b for a, b in zip(sources, sources[1:])) > len(sources) / 2


def test_partition_limit_preserves_order_without_splitting_shards(mix, docs):
    expected = to_tuples(mix.documents(docs, "part").select("part", "doc_id"))
    packed_docs = mix.documents(docs, "part", max_partitions=3)
    rows = to_tuples(packed_docs.select("part", "doc_id", F.spark_partition_id()))
    assert [row[:2] for row in rows] == expected
    assignments = {(shard, partition) for shard, _, partition in rows}
    assert len(assignments) == len(dict(assignments)) > 3 and set(
        dict(assignments).values()
    ) == {0, 1, 2}


def test_mix_depends_on_seed_but_not_partitioning(mix, docs):
    def collect_draws(seed: int) -> set:
        weights = assign_cyclic_weights(docs, (5, 2, 1))
        plan = plan_mix(
            docs.repartition(7), weights, block_words=200, shard_blocks=16, seed=seed
        )
        return set(to_tuples(plan.draws))

    assert collect_draws(0) == set(to_tuples(mix.draws)) != collect_draws(1)


def test_handles_duplicates_nulls_and_unweighted_sources(spark):
    rows = [(1, "a b", None, "x")] * 2 + [
        (None, "c", None, "x"),
        (2, None, None, "empty"),
    ]
    docs = documents(spark, [*rows, (3, "d e f g h", None, "unlisted")])
    weights = spark.createDataFrame(
        [("x", 1.0), ("empty", 9.0)], "source string, weight double"
    )
    mix = plan_mix(docs, weights)
    assert_same_rows(
        mix.report(),
        [(1, 2, 5, 10.0, 4)] * 2
        + [(None, 1, 5, 10.0, 2), (2, 0, 0, 0.0, 0), (3, 5, 5, 0.0, 0)],
    )
    assert_same_rows(mix.documents(docs), rows[:3] * 2)
