"""Exact deduplication that avoids skew by resolving heavy hitters before the shuffle.

Misra-Gries summaries find all candidate heavy-hitter digests. These are counted exactly and the
ids to keep are broadcast, so each task resolves their duplicates locally. Only the remaining rows
are shuffled, and none of their groups exceeds ``1 / (max_counters + 1)`` of all rows.

Texts are duplicates if they match after ASCII lowercasing; null is treated as empty text. The row
with the largest id is kept, and null ids rank last.
"""

import hashlib
import heapq
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from footfall.llm.texts import iter_texts, text_bytes, wrap_in_struct
from footfall.session import materialize

MAX_COUNTERS = 10_000


@F.arrow_udf(BinaryType())
def _sha256_lowercase(texts: pa.Array) -> pa.Array:
    digests = [hashlib.sha256(text.lower()).digest() for text in iter_texts(texts)]
    return pa.array(digests, pa.binary())


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 digest of the text after ASCII lowercasing."""
    return _sha256_lowercase(text_bytes(text))


def find_exact_duplicates(
    docs: DataFrame,
    max_counters: int = MAX_COUNTERS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``digest`` of every row.

    ``max_counters`` bounds the summary and broadcast sizes without affecting the result. Rows
    with the same id and text are all counted and share the same ``kept`` value. Other columns
    are ignored, and empty input yields an empty result.
    """
    digests = _materialize_digests(docs, id_column, text_column)
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, max_counters))
    digest_window = Window.partitionBy("digest")
    infrequent = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "keep_id": F.max("id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return infrequent.unionByName(digests.join(heavy_hitters, "digest")).select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    max_counters: int = MAX_COUNTERS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per distinct text, with all columns, even if rows tie on the largest id."""
    heavy_hitters = find_heavy_hitters(
        _materialize_digests(docs, id_column, text_column), max_counters
    )
    is_candidate = F.col("group_size").isNull() | F.col("id").eqNullSafe(
        F.col("keep_id")
    )
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy(F.desc("id")))
    return (
        wrap_in_struct(docs, id=F.col(id_column), digest=text_digest(text_column))
        .join(F.broadcast(heavy_hitters), "digest", "left")
        .filter(is_candidate)
        .withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .select("row.*")
    )


def find_heavy_hitters(digests: DataFrame, max_counters: int) -> DataFrame:
    """Return the exact ``keep_id`` and ``group_size`` of up to ``max_counters`` duplicate digests.

    Summing the per-task summaries and keeping the largest counters yields another Misra-Gries
    summary (Agarwal et al., 2012), so no heavy hitter is missed.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = misra_gries(
            (batch["digest"].to_pylist() for batch in batches), max_counters
        )
        if summary:
            yield pa.record_batch(
                {"digest": list(summary), "counter": list(summary.values())}
            )

    candidates = (
        digests.select("digest")
        .mapInArrow(summarize_partition, "digest binary, counter long")
        .groupBy("digest")
        .agg(F.sum("counter").alias("counter"))
        .orderBy(F.desc("counter"), "digest")
        .limit(max_counters)
    )
    exact_counts = (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return materialize(exact_counts.filter(F.col("group_size") > 1), "frequent-texts")


def misra_gries(batches: Iterable[Iterable[bytes]], max_counters: int) -> Counter:
    """Return up to ``max_counters`` counts, each low by at most ``items / (max_counters + 1)``."""
    summary = Counter()
    for batch in batches:
        summary.update(batch)
        if len(summary) > max_counters:
            threshold = heapq.nlargest(max_counters + 1, summary.values())[-1]
            summary = Counter(
                {item: n - threshold for item, n in summary.items() if n > threshold}
            )
    return summary


def _materialize_digests(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    digests = docs.select(
        F.col(id_column).alias("id"), text_digest(text_column).alias("digest")
    )
    return materialize(digests, "text-digests")
