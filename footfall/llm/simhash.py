"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking (Manku et al., 2007).

Two fingerprints within Hamming distance ``d`` differ in at most ``d`` blocks. The bits are split
into ``d + 3`` blocks, and every combination of three is used as a join key. Oversized buckets are
split recursively on their free (non-key) bits, so no pair is missed and no fingerprint is compared
with more than ``bucket_size`` others per bucket. Fingerprints are deduplicated before the search.
"""

import json
from functools import reduce
from itertools import combinations, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.texts import iter_texts, text_bytes, wrap_in_struct
from footfall.operators.components import connected_components
from footfall.operators.joins import lookup_join
from footfall.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_SIZE = 64

_SEED = 42
_SHARED_BLOCKS = 3
_SHINGLE_BATCH_SIZE = 50_000
_ALL_BITS = -1


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash: a bit is set if it is set in over half the XXH64 shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. Text shorter than
    ``shingle_words`` forms a single shingle. Null text or text without words has fingerprint zero.
    """

    def compute_fingerprint(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            num_shingles += len(bits)
        return np.packbits(2 * bit_counts > num_shingles).tobytes()

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(map(compute_fingerprint, iter_texts(texts)))
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return fingerprints(text_bytes(text))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint``, ``component_id`` and ``text_hash`` of every row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest id in the connected component, and is null only if all its ids are null. Duplicate
    rows are preserved, extra columns are ignored, and empty input gives an empty result.
    """
    doc_hashes = docs.select(
        F.col(id_column).alias("id"),
        simhash(text_column, shingle_words).alias("fingerprint"),
        F.xxhash64(text_column).alias("text_hash"),
    )
    doc_hashes = materialize(doc_hashes, "simhashes")
    vertices = doc_hashes.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(
        find_similar_pairs(vertices.select("fingerprint"), max_distance)
    )
    with_roots = lookup_join(
        vertices, roots.toDF("fingerprint", "root"), ["fingerprint"], "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(
        doc_hashes, lookup_join(with_roots, component_ids, ["root"]), ["fingerprint"]
    ).select(F.col("id").alias(id_column), "fingerprint", "component_id", "text_hash")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate component, with all its columns."""
    components = find_near_duplicates(
        docs, shingle_words, max_distance, id_column, text_column
    )
    representatives = components.filter(
        F.col(id_column).eqNullSafe(F.col("component_id"))
    )
    keyed_docs = wrap_in_struct(
        docs, key=_row_key(F.col(id_column), F.xxhash64(text_column))
    )
    keys = representatives.select(
        _row_key(F.col(id_column), F.col("text_hash")).alias("key")
    )
    return (
        keyed_docs.join(keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _row_key(row_id: Column, text_hash: Column) -> Column:
    """Build a non-null key, so that the join and the deduplication share one shuffle."""
    return F.concat_ws(" ", text_hash, row_id)


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Given distinct fingerprints, return each pair ``a < b`` within ``max_distance`` bits once.

    A layout masks out its free bits and uses the rest as the bucket key. To avoid duplicates, a
    pair is emitted only by the first layout that masks out all of its differing bits.
    """
    is_oversized = F.col("size") > max(bucket_size, 2**max_distance)
    pending = fingerprints.select("fingerprint", F.lit(0).alias("layout"))
    parents = {0: _Layout(_ALL_BITS, [])}
    pair_dfs = []
    while parents:
        layouts, child_masks = [], {}
        for parent_id, parent in parents.items():
            masks = _free_masks(parent.free, max_distance)
            child_masks[parent_id] = dict(enumerate(masks, len(layouts)))
            layouts += [
                _Layout(mask, parent.earlier + masks[:i])
                for i, mask in enumerate(masks)
            ]
        bucketed = materialize(
            _assign_candidate_buckets(pending, child_masks), "buckets"
        )
        pair_dfs.append(
            _verify_candidate_pairs(
                bucketed.filter(~is_oversized), layouts, max_distance
            )
        )
        pending = bucketed.filter(is_oversized)
        layouts_to_split = pending.select("layout").distinct().collect()
        parents = {row.layout: layouts[row.layout] for row in layouts_to_split}
    return reduce(DataFrame.union, pair_dfs)


class _Layout(NamedTuple):
    """A mask of non-key bits (``free``) and the masks of higher-priority layouts (``earlier``)."""

    free: int
    earlier: list[int]


def _free_masks(parent_mask: int, max_distance: int) -> list[int]:
    """Split the mask's set bits into blocks and return every union of ``max_distance`` blocks."""
    bits = [bit for bit in np.int64(1) << np.arange(64) if parent_mask & bit]
    blocks = np.array_split(bits, min(len(bits), max_distance + _SHARED_BLOCKS))
    return [
        sum(subset)
        for subset in combinations([int(sum(b)) for b in blocks], max_distance)
    ]


def _assign_candidate_buckets(
    fingerprints: DataFrame, child_masks: dict[int, dict[int, int]]
) -> DataFrame:
    """Bucket each fingerprint under every child of its layout, dropping singleton buckets."""
    masks = F.from_json(
        F.lit(json.dumps(child_masks)), "map<string, map<string, long>>"
    )
    exploded_masks = F.explode(masks[F.col("layout").cast("string")]).alias(
        "layout", "free"
    )
    bucketed = fingerprints.select("fingerprint", exploded_masks).select(
        "fingerprint",
        F.col("layout").cast("int"),
        F.col("fingerprint").bitwiseAND(F.bitwise_not("free")).alias("bucket"),
    )
    bucket_sizes = bucketed.groupBy("layout", "bucket").agg(F.count("*").alias("size"))
    return lookup_join(
        bucketed, bucket_sizes.filter(F.col("size") > 1), ["layout", "bucket"]
    )


def _verify_candidate_pairs(
    bucketed: DataFrame, layouts: list[_Layout], max_distance: int
) -> DataFrame:
    left, right = (bucketed.withColumnRenamed("fingerprint", side) for side in "ab")
    diff_bits = F.col("a").bitwiseXOR(F.col("b"))
    masks_json = F.lit(json.dumps([layout.earlier for layout in layouts]))
    earlier_masks = F.from_json(masks_json, "array<array<long>>")[F.col("layout")]
    is_duplicate = F.exists(
        earlier_masks, lambda mask: diff_bits.bitwiseAND(mask) == diff_bits
    )
    is_new_pair = (
        (F.col("a") < F.col("b"))
        & (F.bit_count(diff_bits) <= max_distance)
        & ~is_duplicate
    )
    return left.join(right, ["layout", "bucket"]).filter(is_new_pair).select("a", "b")
