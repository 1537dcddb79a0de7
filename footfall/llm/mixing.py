"""Mix sources by target weight into shuffled shards of balanced size and composition.

Each source's documents form a stream in a seeded order, reshuffled every epoch and truncated at
the source's target. The stream is split into blocks of words. A splitting tree allocates each
source's blocks across shards, each shard takes its slice of a permutation of those blocks, and
documents are shuffled within the shard. No step sorts or collects an entire source.

Documents are never split, and those without words, including null texts, are never sampled. Null
is treated as a regular source. Rows with the same id and source count as one document and are
sampled together. Other columns are ignored, and empty input returns no rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.splitting_tree import assign_blocks_to_shards, hash_to_uniform
from footfall.llm.texts import WORD_PATTERN, text_or_empty, wrap_in_struct
from footfall.operators.joins import lookup_join
from footfall.session import materialize

MAX_EPOCHS = 3
BLOCK_WORDS = 8192
SHARD_BLOCKS = 128
MAX_PARTITIONS = 200_000

# A prime larger than any block count, so multiplying by it modulo that count is a permutation.
_PRIME = 2**61 - 1


@dataclass(frozen=True)
class Mix:
    """A sampling plan for a data mix.

    ``sizes`` has the ``id``, ``source`` and ``size`` in words of each input row. ``targets`` has
    the ``source_size`` and ``target`` of each source. ``draws`` has one row for each time a
    document is sampled: ``id``, ``source``, ``epoch``, ``shard`` and ``position`` in the shard.
    """

    sizes: DataFrame
    targets: DataFrame
    draws: DataFrame
    id_column: str
    source_column: str

    def report(self) -> DataFrame:
        """Return each input row's id, ``size``, ``source_size``, ``target`` and words ``taken``."""
        draw_counts = self.draws.groupBy("id", "source").agg(
            F.count("*").alias("times")
        )
        doc_stats = lookup_join(
            lookup_join(self.sizes, draw_counts, ["id", "source"], "left"),
            self.targets,
            ["source"],
        )
        return doc_stats.select(
            F.col("id").alias(self.id_column),
            "size",
            "source_size",
            "target",
            (F.col("size") * F.zeroifnull("times")).alias("taken"),
        )

    def documents(
        self,
        docs: DataFrame,
        shard_column: str | None = None,
        max_partitions: int = MAX_PARTITIONS,
    ) -> DataFrame:
        """Return the sampled rows of ``docs``, with repeats, in one shuffled partition per shard.

        The output has the columns of ``docs``, plus the shard number if ``shard_column`` is set.
        A large corpus can exceed the shuffle partition limit, so above ``max_partitions`` adjacent
        shards share a partition. This does not affect row order.
        """
        keyed_docs = wrap_in_struct(
            docs, id=F.col(self.id_column), source=F.col(self.source_column)
        )
        # A shuffle hash join on the narrow draws table avoids sorting the texts and gives the same
        # query plan at any scale.
        sampled = lookup_join(
            keyed_docs, self.draws.hint("shuffle_hash"), ["id", "source"]
        )
        if shard_column:
            sampled = sampled.withColumn(
                "row", F.col("row").withField(shard_column, F.col("shard"))
            )
        num_shards = (self.draws.agg(F.max("shard")).first()[0] or 0) + 1
        num_partitions = min(num_shards, max_partitions)
        partition_id = F.floor(F.col("shard") * num_partitions / num_shards).cast("int")
        partitioned = sampled.repartitionById(num_partitions, partition_id)
        return partitioned.sortWithinPartitions("shard", "position").select("row.*")


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign source weights by cycling through ``pattern``, in code point order with null last."""
    sources = docs.select(F.col(source_column).alias("source")).distinct()
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = F.lit([float(weight) for weight in pattern])
    return sources.withColumn("weight", F.get(weights, source_index % len(pattern)))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mix:
    """Plan a mix of ``fraction`` times the total words from a ``source``/``weight`` table.

    Sources without a positive weight are excluded. Each source is capped at ``max_epochs`` times
    its size, and the excess is redistributed by weight. A source's sampled word count is within
    half a document of its target. The mix is deterministic for a seed, regardless of partitioning.
    """
    word_count = F.regexp_count(text_or_empty(text_column), F.lit(WORD_PATTERN)).cast(
        "long"
    )
    sizes = docs.select(
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
        word_count.alias("size"),
    )
    sizes = materialize(sizes, "mix-sizes")
    targets = materialize(
        _allocate_word_targets(sizes, weights, fraction, max_epochs), "mix-targets"
    )
    sampled = _truncate_to_target(
        materialize(_assign_start_offsets(sizes, targets, seed), "mix-streams")
    )

    quotas = targets.select(
        "source", F.ceil(F.col("target") / block_words).alias("quota")
    )
    permuted_rank = F.col("rank").cast("decimal(38)") * _PRIME + F.xxhash64(
        F.lit(seed), "source"
    )
    blocks = lookup_join(
        assign_blocks_to_shards(quotas, shard_blocks, seed), quotas, ["source"]
    ).select(
        "source",
        F.pmod(permuted_rank, F.col("quota")).cast("long").alias("block"),
        "shard",
    )
    sampled_with_block = sampled.withColumn(
        "block", F.floor(F.col("start") / block_words)
    )
    draw_keys = ("id", "source", "epoch")
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("shard", F.lit(seed), *draw_keys), *draw_keys
    )
    draws = lookup_join(sampled_with_block, blocks, ["source", "block"]).select(
        *draw_keys, "shard", F.row_number().over(shard_window).alias("position")
    )
    return Mix(
        sizes, targets, materialize(draws, "mix-draws"), id_column, source_column
    )


def _allocate_word_targets(
    sizes: DataFrame, weights: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weight, up to each source's cap, returning one row per source.

    Uses water-filling: sources saturate in order of cap per unit weight. Assuming that all earlier
    sources are saturated gives a candidate number of words per unit weight for each source; the
    largest candidate is the solution.
    """
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    positive_weights = weights.filter(F.col("weight") > 0).groupBy("source")
    weighted_sources = lookup_join(
        sources,
        positive_weights.agg(F.sum("weight").alias("weight")),
        ["source"],
        "left",
    )
    weight = F.col("weight").cast("double")
    cap = F.when(weight.isNotNull(), max_epochs * F.col("source_size")).otherwise(0)
    saturation_window = Window.orderBy(cap / weight, "source")
    global_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    saturated_words = F.zeroifnull(
        F.sum(cap).over(saturation_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = F.sum(weight).over(
        Window.orderBy((cap / weight).desc(), F.desc("source"))
    )
    level = (
        fraction * F.sum("source_size").over(global_window) - saturated_words
    ) / remaining_weight
    target = F.least(cap, F.max("level").over(global_window) * weight)
    return weighted_sources.withColumn("level", level).select(
        "source", "source_size", "documents", target.alias("target")
    )


def _assign_start_offsets(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Compute each document's ``start`` word offset in its source's stream, for every epoch.

    An epoch of n documents is split into about sqrt(n) buckets (``stretch``), so each running sum
    covers only about sqrt(n) rows.
    """
    doc_sizes = sizes.groupBy("id", "source").agg(F.sum("size").alias("words"))
    last_epoch = F.ceil(F.col("target") / F.col("source_size")) - 1
    doc_epochs = (
        lookup_join(
            doc_sizes.filter(F.col("words") > 0),
            targets.filter("target > 0"),
            ["source"],
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn(
            "lot",
            hash_to_uniform(F.lit(seed), F.col("id"), F.col("source"), F.col("epoch")),
        )
        .withColumn("stretch", F.floor(F.col("lot") * F.sqrt("documents")))
    )
    bucket_keys = ["source", "epoch", "stretch"]
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    source_window = preceding_rows.partitionBy("source").orderBy("epoch", "stretch")
    bucket_window = preceding_rows.partitionBy(bucket_keys).orderBy("lot", "id")
    bucket_offsets = (
        doc_epochs.groupBy(bucket_keys)
        .agg(F.sum("words").alias("words"))
        .select(
            *bucket_keys,
            F.zeroifnull(F.sum("words").over(source_window)).alias("offset"),
        )
    )
    start = F.col("offset") + F.zeroifnull(F.sum("words").over(bucket_window))
    return lookup_join(doc_epochs, bucket_offsets, bucket_keys).select(
        "id", "source", "epoch", "words", "target", start.alias("start")
    )


def _truncate_to_target(streams: DataFrame) -> DataFrame:
    """Keep documents that end within the target, plus at most one that best fills the gap."""
    within_target = F.col("start") + F.col("words") <= F.col("target")
    overflow = streams.filter(~within_target)
    cutoffs = overflow.groupBy("source").agg(F.min("start").alias("filled"))
    gap = F.col("target") - F.col("filled")
    abs_error = F.abs(F.col("words") - gap)
    best_fit = (
        lookup_join(overflow, cutoffs, ["source"])
        .filter(abs_error < gap)
        .groupBy("source", F.col("filled").alias("start"))
        .agg(
            F.min(F.struct(abs_error.alias("miss"), "start", "id", "epoch")).alias(
                "best"
            )
        )
        .select("best.id", "source", "best.epoch", "start")
    )
    return streams.filter(within_target).select(best_fit.columns).union(best_fit)
