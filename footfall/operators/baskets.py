"""Exact item co-occurrence counts for baskets of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup_join
from footfall.session import checkpointed, materialize

BLOCK_SIZE = 256


def find_cooccurring_pairs(
    basket_items_df: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find item pairs that co-occur in at least two baskets.

    ``basket_items_df`` has the columns ``basket`` and ``item``. The result has ``item_a < item_b``,
    the number of ``baskets`` containing both, and the pair's ``lift`` relative to independence.

    Enumerating all pairs would be quadratic in the size of the largest basket. However, a pair
    that shares two baskets still shares one after each item is removed from its own largest basket
    (prefix filtering; Chaudhuri et al., 2006). Candidates are generated from the remaining rows,
    where the largest basket is empty and every other keeps only its overlap with larger ones. One
    lookup per candidate then adds the excluded basket back to the count.
    """
    basket_items_df = checkpointed(basket_items_df.select("basket", "item").distinct())
    basket_sizes_df = basket_items_df.groupBy("basket").agg(F.count("*").alias("size"))
    with_size_df = lookup_join(basket_items_df, basket_sizes_df, ["basket"])
    largest_basket = F.max(F.struct("size", "basket")).alias("largest")
    item_stats_df = materialize(
        with_size_df.groupBy("item").agg(F.count("*").alias("support"), largest_basket),
        "items",
    )
    prefix_df = lookup_join(
        with_size_df.filter(F.col("size") > 1), item_stats_df, ["item"]
    ).filter(F.col("basket") != F.col("largest.basket"))

    candidates_df = _count_candidates(prefix_df, block_size)
    for side in ("a", "b"):
        side_stats_df = item_stats_df.toDF(
            *(f"{column}_{side}" for column in item_stats_df.columns)
        )
        candidates_df = lookup_join(candidates_df, side_stats_df, [f"item_{side}"])

    total_baskets = basket_sizes_df.agg(F.count("*").cast("double")).scalar()
    lift = (
        F.col("baskets")
        * total_baskets
        / (F.col("support_a").cast("double") * F.col("support_b"))
    )
    return (
        _add_excluded_basket_counts(candidates_df, basket_items_df)
        .filter(F.col("baskets") >= 2)
        .select("item_a", "item_b", "baskets", lift.alias("lift"))
    )


def _count_candidates(basket_items_df: DataFrame, block_size: int) -> DataFrame:
    """Count item pairs by splitting each basket into blocks and self-joining the blocks."""
    blocks_df = (
        basket_items_df.withColumn("blocks", F.ceil(F.col("size") / block_size))
        .groupBy(
            "basket",
            "blocks",
            F.pmod(F.xxhash64("item"), F.col("blocks")).alias("block"),
        )
        .agg(F.collect_list("item").alias("items"))
    )

    join_keys = ["basket", "block_a", "block_b"]
    # Block pairs are small but CPU-intensive, so the partition count must not depend on data size.
    num_partitions = basket_items_df.sparkSession.sparkContext.defaultParallelism

    def replicate_blocks(side: str, other_side: str) -> DataFrame:
        replicated_df = blocks_df.filter(F.col("blocks") > 1).select(
            "basket",
            F.col("block").alias(f"block_{side}"),
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias(
                f"block_{other_side}"
            ),
            F.col("items").alias(f"items_{side}"),
        )
        return replicated_df.repartition(num_partitions, *join_keys)

    def is_greater_than_item_a(item: Column) -> Column:
        return item > F.col("item_a")

    multi_block_df = replicate_blocks("a", "b").join(
        replicate_blocks("b", "a").hint("merge"), join_keys
    )
    single_block_df = blocks_df.filter(F.col("blocks") == 1).select("items", "items")
    return (
        multi_block_df.select("items_a", "items_b")
        .union(single_block_df)
        .select(F.explode("items_a").alias("item_a"), "items_b")
        .select(
            "item_a",
            F.explode(F.filter("items_b", is_greater_than_item_a)).alias("item_b"),
        )
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("baskets"))
    )


def _add_excluded_basket_counts(
    candidates_df: DataFrame, basket_items_df: DataFrame
) -> DataFrame:
    """Add back the one shared basket that prefix filtering may have excluded from a pair's count.

    That basket can only be the smaller of the two items' largest baskets.
    """
    probe_item = F.when(F.col("largest_a") < F.col("largest_b"), F.col("item_b"))
    probes_df = candidates_df.withColumns(
        {
            "basket": F.least("largest_a", "largest_b")["basket"],
            "item": probe_item.otherwise(F.col("item_a")),
        }
    )
    joined_df = lookup_join(
        probes_df,
        basket_items_df.withColumn("found", F.lit(1)),
        ["basket", "item"],
        "left",
    )
    return joined_df.withColumn("baskets", F.col("baskets") + F.zeroifnull("found"))
