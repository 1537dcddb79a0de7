"""Fuzzy term matching by edit distance, without a cross join.

Candidate pairs are joined on one of two kinds of signature, neither of which has false negatives.
Two short terms within ``d`` edits become equal after deleting up to ``d`` characters from each. A
long term is instead split into ``d + 1`` segments, at least one of which is unchanged by the edits
and shifted by at most ``d`` positions (Li et al., 2011).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT_TERM_LENGTH = 20


def fuzzy_join_terms(
    probes: DataFrame, targets: DataFrame, max_edits: int
) -> DataFrame:
    """Join each ``probe`` to the rows whose ``target`` is within a ``distance`` of ``max_edits``.

    An edit inserts, deletes or replaces one code point. The result may contain duplicate pairs.
    """
    probe, target = F.col("probe"), F.col("target")
    target_signatures = F.when(
        F.length(target) <= SHORT_TERM_LENGTH, _deletion_hashes(target, max_edits)
    ).otherwise(_segment_hashes(target, F.length(target), max_edits, slack=0))
    candidate_lengths = F.sequence(
        F.length(probe) - max_edits, F.length(probe) + max_edits
    )
    long_lengths = F.filter(
        candidate_lengths, lambda length: length > SHORT_TERM_LENGTH
    )
    may_match_short = F.length(probe) <= SHORT_TERM_LENGTH + max_edits
    probe_signatures = F.array_union(
        F.when(may_match_short, _deletion_hashes(probe, max_edits)).otherwise(
            F.array()
        ),
        F.flatten(
            F.transform(
                long_lengths, lambda n: _segment_hashes(probe, n, max_edits, max_edits)
            )
        ),
    )
    return (
        probes.withColumn("signature", F.explode(probe_signatures))
        .join(
            targets.withColumn("signature", F.explode(target_signatures)), "signature"
        )
        .withColumn("distance", F.levenshtein(probe, target, max_edits))
        .filter(F.col("distance") >= 0)
        .drop("signature")
    )


def _deletion_hashes(term: Column, max_edits: int) -> Column:
    """Hash every variant of ``term`` with up to ``max_edits`` characters deleted."""

    def generate_deletions(text: Column) -> Column:
        positions = F.sequence(F.lit(0), F.length(text))
        return F.transform(
            positions, lambda pos: F.concat(F.left(text, pos), F.substr(text, pos + 2))
        )

    variants = F.array(term)
    for _ in range(max_edits):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, generate_deletions))
        )
    return F.transform(variants, lambda variant: F.xxhash64(variant))


def _segment_hashes(term: Column, length: Column, max_edits: int, slack: int) -> Column:
    """Hash the segments of ``term`` for a target ``length``, shifted by up to ``slack`` positions."""

    def hash_shifted_segments(index: Column) -> Column:
        start, stop = (
            F.floor(length * n / (max_edits + 1)).cast("int")
            for n in (index, index + 1)
        )
        starts = F.sequence(F.greatest(start - slack, F.lit(0)), start + slack)
        return F.transform(
            starts,
            lambda pos: F.xxhash64(
                length, index, F.substr(term, pos + 1, stop - start)
            ),
        )

    return F.flatten(
        F.transform(F.sequence(F.lit(0), F.lit(max_edits)), hash_shifted_segments)
    )
