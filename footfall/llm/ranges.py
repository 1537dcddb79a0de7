"""Range partitioning of a sort key, so that window functions can process ranges in parallel."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Ranges are hash-partitioned across tasks, so several per partition are needed to avoid skew.
RANGES_PER_PARTITION = 4
SAMPLES_PER_RANGE = 16


@dataclass(frozen=True)
class RangeBounds:
    """Range boundaries: ``cuts`` is an ascending constant array and ``count`` is its length.

    The boundaries only affect load balancing, never results. Unlike those sampled by
    ``repartitionByRange``, they are stable across DataFrames and task retries.
    """

    cuts: Column
    count: int

    def number(self, key: Column) -> Column:
        """Return the range index of ``key`` (the number of boundaries below it) by binary search."""

        def search_step(index: Column, step: Column) -> Column:
            return F.when(
                F.get(self.cuts, index + step - 1) < key, index + step
            ).otherwise(index)

        steps = [1 << bit for bit in reversed(range(max(1, self.count.bit_length())))]
        return F.aggregate(F.lit(steps), F.lit(0), search_step)


def compute_range_bounds(df: DataFrame, key: Column) -> RangeBounds:
    """Sample ``key`` to find boundaries that split ``df`` into ranges of roughly equal size."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = num_partitions * RANGES_PER_PARTITION * SAMPLES_PER_RANGE
    keys = df.select(key.alias("key"))
    sample = keys.sample(min(1.0, sample_size / max(1, keys.count())), seed=0)
    sorted_keys = F.sort_array(F.collect_list("key"))
    bounds = F.array_distinct(
        F.filter(sorted_keys, lambda _, i: i % SAMPLES_PER_RANGE == 0)
    )
    bounds_json, count = sample.agg(F.to_json(bounds), F.size(bounds)).first()
    return RangeBounds(
        F.from_json(F.lit(bounds_json), ArrayType(keys.schema["key"].dataType)), count
    )
