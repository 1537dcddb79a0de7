"""Homomorphic fingerprints of a document's multiset of paragraphs.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of those vectors modulo
2^32 (Bellare and Micciancio, 1997). It depends on paragraph multiplicity but not order, and can
be updated incrementally by adding or subtracting paragraphs without rehashing the full text.

The first ``DENSE_LANES`` lanes are uniformly distributed and determine equality. Each paragraph
contributes +1 or -1 to the remaining ``SIGN_LANES``, so their inner product estimates how many
paragraphs two documents share (Alon, Matias and Szegedy, 1996).

All functions map columns to a column, so other columns and duplicate rows are unaffected.
"""

import hashlib
import operator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from footfall.functions.binding import let
from footfall.llm.texts import iter_texts, to_int_list_array, text_bytes

DENSE_LANES = 256
SIGN_LANES = 256

_DENSE_BYTES = 4 * DENSE_LANES
_HASH_BYTES = _DENSE_BYTES + SIGN_LANES // 8
_PARAGRAPH_BATCH_SIZE = 4096


def _sum_paragraph_hashes(text: bytes) -> np.ndarray:
    hashes = (
        hashlib.shake_128(line).digest(_HASH_BYTES)
        for line in text.splitlines()
        if line
    )
    lanes = np.zeros(DENSE_LANES + SIGN_LANES, np.int32)
    while hash_batch := b"".join(islice(hashes, _PARAGRAPH_BATCH_SIZE)):
        rows = np.frombuffer(hash_batch, np.uint8).reshape(-1, _HASH_BYTES)
        set_bit_counts = np.unpackbits(rows[:, _DENSE_BYTES:], axis=1).sum(
            axis=0, dtype=np.int32
        )
        lanes[:DENSE_LANES] += (
            rows[:, :_DENSE_BYTES].view("<i4").sum(axis=0, dtype=np.int32)
        )
        lanes[DENSE_LANES:] += 2 * set_bit_counts - len(rows)
    return lanes


@F.arrow_udf(ArrayType(IntegerType()))
def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    return to_int_list_array(
        [_sum_paragraph_hashes(text) for text in iter_texts(texts)]
    )


def fingerprint(text: Column | str) -> Column:
    """Return the fingerprint of the full text, treating each non-empty line as a paragraph.

    Null or empty text has no paragraphs and yields a zero vector.
    """
    return _compute_fingerprints(text_bytes(text))


def insert_paragraphs(lanes: Column | str, text: Column | str) -> Column:
    """Return the fingerprint ``lanes`` with the paragraphs of ``text`` added."""
    return F.zip_with(
        lanes, fingerprint(text), lambda a, b: _wrap_int32(a.cast("long") + b)
    )


def delete_paragraphs(lanes: Column | str, text: Column | str) -> Column:
    """Return the fingerprint ``lanes`` with the paragraphs of ``text`` removed."""
    return F.zip_with(
        lanes, fingerprint(text), lambda a, b: _wrap_int32(a.cast("long") - b)
    )


def checksum(lanes: Column | str) -> Column:
    """Return a fingerprint's SHA-256 hex digest, for storage or as a grouping or join key."""
    return F.sha2(F.to_json(lanes), 256)


def estimate_jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two documents' paragraphs from their fingerprints.

    The estimate is exactly 1 for equal fingerprints, including those of two empty texts, and
    between 0 and about 0.1 for documents with no paragraphs in common.
    """

    def signs(vector: Column) -> Column:
        return F.slice(vector, DENSE_LANES + 1, SIGN_LANES).cast("array<double>")

    def sum_elementwise(func) -> Column:
        return F.aggregate(
            F.zip_with(signs(left), signs(right), func), F.lit(0.0), operator.add
        )

    sq_distance = sum_elementwise(lambda a, b: (a - b) * (a - b))
    overlap = F.greatest(sum_elementwise(operator.mul), F.lit(0.0))
    ratio = let(
        F.array(overlap, sq_distance),
        lambda sums: F.try_divide(sums[0], sums[0] + sums[1]),
    )
    return F.coalesce(ratio, F.lit(1.0))


def _wrap_int32(value: Column) -> Column:
    """Wrap a long to a signed 32-bit integer (modulo 2^32)."""
    return F.shiftright(F.shiftleft(value, 32), 32).cast("int")
