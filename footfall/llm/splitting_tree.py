"""Assign exact block quotas to shards using recursive multivariate hypergeometric sampling.

Each tree node holds a range of shards and a range of blocks per source. The left child samples
blocks without replacement up to its capacity, and the right child gets the rest. Each shard's
source mix has the same distribution as after a global shuffle, without performing one, and every
quota is met exactly. Sampling is deterministic, based on hashes of the seed and the node.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.binding import let

# Outcomes further from the mean have a total probability below 1e-12.
_DEVIATIONS = 10
_LEVELS_PER_STAGE = 6


def hash_to_uniform(*keys: Column) -> Column:
    """Hash ``keys`` to a uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(2**52)


def hypergeometric(
    successes: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """Sample ``draws`` of ``population`` items without replacement and return the success count.

    Uses the Gumbel-max trick: take the outcome with the largest log probability plus Gumbel noise.
    This only needs the ratios of consecutive probabilities, which avoids overflow.
    """
    failures = population - successes
    mean = draws.cast("double") * successes / F.greatest(population, F.lit(1))
    max_deviation = _DEVIATIONS * (F.sqrt(F.least(mean, draws - mean) + 1))
    low = F.greatest(F.lit(0), draws - failures, F.floor(mean - max_deviation))
    high = F.least(successes, draws, F.ceil(mean + max_deviation))

    def make_state(log_weight: Column, best: Column) -> Column:
        return F.struct(log_weight.alias("log_weight"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return F.struct(score.alias("value"), outcome.alias("outcome"))

    def step(acc: Column, k: Column) -> Column:
        score = acc["log_weight"] - F.log(-F.log(hash_to_uniform(seed, k)))
        ratio = (successes - k) / (k + 1) * (draws - k) / (failures - draws + k + 1)
        return make_state(
            acc["log_weight"] + F.log(ratio),
            F.greatest(acc["best"], make_candidate(score, k)),
        )

    initial_state = make_state(F.lit(0.0), make_candidate(F.lit(float("-inf")), low))
    return F.aggregate(F.sequence(low, high), initial_state, step)["best"]["outcome"]


def multivariate_hypergeometric(counts: Column, draws: Column, seed: Column) -> Column:
    """Sample without replacement from categories sized by ``counts``; return draws per category."""

    def make_state(samples: Column, population: Column, draws_left: Column) -> Column:
        return F.struct(
            samples.alias("taken"),
            population.alias("left"),
            draws_left.alias("to_draw"),
        )

    def step(acc: Column, count: Column) -> Column:
        samples = acc["taken"]
        items_left = acc["left"]
        draws_left = acc["to_draw"]
        sample = hypergeometric(
            count, items_left, draws_left, F.xxhash64(seed, F.size(samples))
        )
        return let(
            sample,
            lambda n: make_state(
                F.array_append(samples, n), items_left - count, draws_left - n
            ),
        )

    population = F.aggregate(
        counts, F.lit(0).cast("long"), lambda total, count: total + count
    )
    initial_state = make_state(
        F.array().cast("array<long>"), population, draws.cast("long")
    )
    return F.aggregate(counts, initial_state, step)["taken"]


def assign_blocks_to_shards(
    quotas: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Return the ``shard`` for each ``source`` and block ``rank``, where ``0 <= rank < quota``.

    Every shard except the last gets exactly ``shard_blocks`` blocks.
    """

    def make_node(first_shard: Column, shards: Column, runs: Column) -> Column:
        non_empty_runs = F.filter(runs, lambda run: run["count"] > 0)
        return F.struct(
            first_shard.alias("shard"),
            shards.alias("shards"),
            non_empty_runs.alias("runs"),
        )

    def split_node(left_counts: Column) -> Column:
        def slice_left(run: Column, n: Column) -> Column:
            return run.withField("count", n)

        def slice_right(run: Column, n: Column) -> Column:
            return run.withField("first", run["first"] + n).withField(
                "count", run["count"] - n
            )

        return F.array(
            make_node(shard, left_shards, F.zip_with("runs", left_counts, slice_left)),
            make_node(
                shard + left_shards,
                shards - left_shards,
                F.zip_with("runs", left_counts, slice_right),
            ),
        )

    shard = F.col("shard")
    shards = F.col("shards")
    left_shards = F.shiftright("shards", 1)
    node_seed = F.xxhash64(F.lit(seed), shard, shards)
    sampled_counts = multivariate_hypergeometric(
        F.col("runs.count"), left_shards * shard_blocks, node_seed
    )
    leaf = F.array(make_node(shard, shards, F.col("runs")))
    children = F.inline(
        F.when(shards > 1, let(sampled_counts, split_node)).otherwise(leaf)
    )

    total_shards = -(-(quotas.agg(F.sum("quota")).first()[0] or 0) // shard_blocks)
    zero = F.lit(0).cast("long")
    runs = F.collect_list(
        F.struct("source", zero.alias("first"), F.col("quota").alias("count"))
    )
    root = make_node(zero, F.lit(total_shards).cast("long"), F.sort_array(runs))
    nodes = quotas.agg(root.alias("root")).select("root.*")
    for level in range(1, max(0, total_shards - 1).bit_length() + 1):
        nodes = nodes.select(children)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                quotas.sparkSession.sparkContext.defaultParallelism, "shard"
            )
    ranks = F.sequence("first", F.col("first") + F.col("count") - 1)
    return nodes.select("shard", F.inline("runs")).select(
        "source", F.explode(ranks).alias("rank"), "shard"
    )
