"""Toxicity scoring with a weighted lexicon and Aho-Corasick matching.

Text is normalised to undo obfuscation by homoglyphs, leetspeak and invisible characters. The
weights of matched terms, excluding matches inside an allowlisted phrase, are summed and normalised
by text length. A lexicon can be written by hand or trained on labelled text in any language.
"""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.texts import iter_texts, text_bytes
from footfall.session import stored_temporarily

EXAMPLES_PER_LABEL = 10_000

# Allowlist of common English phrases that use a potentially insulting word harmlessly.
HARMLESS_PHRASES = (
    "class clown",
    "clown fish",
    "dumb luck",
    "garbage collection",
    "garbage truck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
)

# Map Cyrillic, Greek and phonetic homoglyphs to Latin letters, and strip invisible characters and
# combining strikethrough marks.
_HOMOGLYPHS = (
    str.maketrans("авекмнорстухѕіјԁ", "abekmhopctyxsijd")
    | str.maketrans("αβεικνορτυχ", "abeikvoptux")
    | str.maketrans("ɑɡ", "ag")
    | str.maketrans("", "", "\xad\u200b\u200c\u200d\u2060\ufeff")
    | str.maketrans("", "", "\u0334\u0335\u0336\u0337\u0338")
)
# These Greek capitals resemble different Latin letters than their lowercase forms. They are mapped
# only in words containing a Latin letter, so Greek words normalise the same regardless of case.
_GREEK_CAPITALS = str.maketrans("ΖΗΜΝΥ", "ZHMNY")
# Leetspeak substitutions. A 1 can mean i or l, so it maps to a dotless i as a placeholder.
_I_OR_L = "ı"
_SUBSTITUTES = str.maketrans("0134578@$!", f"o{_I_OR_L}eastbasi")

_HOMOGLYPH = re.compile(f"[{''.join(map(chr, _HOMOGLYPHS))}]+")
_GREEK_CAPITAL = re.compile(f"[{''.join(map(chr, _GREEK_CAPITALS))}]")
_LATIN_LETTER = re.compile("[A-Za-z]")
_SUBSTITUTE = re.compile(r"[0134578@$!]+")
_WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")

# Pattern endings for each wildcard suffix: " " requires a word boundary, "" requires a longer word.
_ENDINGS = {"*": (" ", ""), "+": ("",)}
_LABELS = (False, True)
_STEM_LENGTHS = range(3, 9)
# Minimum document frequency in toxic examples, and minimum lift over clean ones, for a learned term.
_MIN_EXAMPLES = 3
_MIN_LIFT = 8
# Raw score at which an example counts as fully covered by the terms selected so far.
_FULL_LOAD = 0.3


def normalise_words(text: str) -> list[str]:
    """Split text into lowercase words, normalising homoglyphs and leetspeak.

    Digits are replaced only next to a letter, and ``!`` only between two. Accents are preserved.
    """
    return _WORD.findall(_deobfuscate(text).replace(_I_OR_L, "i"))


def _deobfuscate(text: str) -> str:
    def decode_leetspeak(match: re.Match) -> str:
        start, end = match.span()
        alpha_before = text[max(0, start - 1) : start].isalpha()
        alpha_after = text[end : end + 1].isalpha()
        if alpha_before and alpha_after:
            return match[0].translate(_SUBSTITUTES)
        return (
            match[0].replace("!", " ").translate(_SUBSTITUTES)
            if alpha_before or alpha_after
            else match[0]
        )

    def replace_greek_capitals(word: regex.Match) -> str:
        return (
            word[0].translate(_GREEK_CAPITALS)
            if _LATIN_LETTER.search(word[0])
            else word[0]
        )

    text = unicodedata.normalize("NFKC", text)
    text = (
        _WORD.sub(replace_greek_capitals, text) if _GREEK_CAPITAL.search(text) else text
    ).lower()
    if not text.isascii():
        text = _HOMOGLYPH.sub(lambda match: match[0].translate(_HOMOGLYPHS), text)
    return _SUBSTITUTE.sub(decode_leetspeak, text)


def _fold_ambiguous_letters(text: str) -> str:
    return text.replace(_I_OR_L, "i").replace("l", "i")


def _matches_pattern(text: str, pattern: str) -> bool:
    return text == pattern or all(
        char in (expected, _I_OR_L) for char, expected in zip(text, pattern)
    )


class _Matcher:
    """Match all terms and exception phrases with a single Aho-Corasick automaton.

    The automaton treats i and l as equal. Matches are then verified so that only a 1 matches both.
    """

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        entries_by_key = defaultdict(list)
        for term_id, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            normalised = " ".join(normalise_words(phrase))
            for ending in _ENDINGS.get(phrase[-1], " ") if normalised else ():
                pattern = f" {normalised}{ending}"
                entries_by_key[_fold_ambiguous_letters(pattern)].append(
                    (term_id, pattern, not ending)
                )
        self._automaton = ahocorasick.Automaton()
        for key, entries in entries_by_key.items():
            self._automaton.add_word(key, entries)
        self._automaton.make_automaton()

    def hits(self, text: bytes) -> tuple[list[tuple[int, int]], int]:
        """Return the ``(position, term_id)`` of each match, and the text's word count."""
        words = _WORD.findall(_deobfuscate(text.decode(errors="replace")))
        padded = f" {' '.join(words)} "
        hits = []
        excluded_positions = set()
        matches = (
            self._automaton.iter(_fold_ambiguous_letters(padded))
            if len(self._automaton)
            else ()
        )
        for end, entries in matches:
            for term_id, pattern, requires_suffix in entries:
                start = end + 1 - len(pattern)
                missing_suffix = requires_suffix and padded[end + 1] == " "
                if missing_suffix or not _matches_pattern(
                    padded[start : end + 1], pattern
                ):
                    continue
                if term_id is None:
                    excluded_positions.update(range(start, end))
                else:
                    hits.append((start, term_id))
        return [hit for hit in hits if hit[0] not in excluded_positions], len(words)


def _length_norm(word_count):
    """Return a smoothed square root, so neither one word in a short text nor padding dominates."""
    return np.sqrt(word_count + 10.0)


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, phrases and stems, plus exception phrases that suppress their matches.

    The stem ``idiot+`` matches only longer words, while ``idiot*`` also matches the word itself.
    A text's raw score is the sum of its match weights divided by the smoothed square root of its
    word count. If several terms start at the same word, only the highest weight counts. The final
    score is 0.5 when the raw score equals ``threshold``.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = HARMLESS_PHRASES
    threshold: float = _FULL_LOAD / 2

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the text's toxicity ``score``, from 0 to 1, and its matched ``terms``.

        Null and empty texts score 0. Other columns and duplicate rows are unaffected.
        """
        terms = list(self.weights)
        weights = list(self.weights.values())

        def score_text(matcher: _Matcher, text: bytes) -> dict:
            hits, word_count = matcher.hits(text)
            top_term_ids = dict(sorted(hits, key=lambda hit: weights[hit[1]])).values()
            raw_score = max(
                0.0, math.fsum(weights[i] for i in top_term_ids)
            ) / _length_norm(word_count)
            return {
                "score": raw_score**2 / (raw_score**2 + self.threshold**2),
                "terms": sorted({terms[i] for i in top_term_ids}),
            }

        @F.arrow_udf("score double, terms array<string>")
        def assess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = _Matcher(terms, self.exceptions)
            result_type = pa.struct(
                {"score": pa.float64(), "terms": pa.list_(pa.string())}
            )
            for texts in batches:
                yield pa.array(
                    [score_text(matcher, text) for text in iter_texts(texts)],
                    result_type,
                )

        return assess(text_bytes(text))


def train_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = EXAMPLES_PER_LABEL,
    exceptions: Sequence[str] = HARMLESS_PHRASES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Lexicon:
    """Fit a lexicon's terms, weights and threshold using the ``toxic`` column of ``labels``.

    Training uses a hash-based sample of at most ``examples_per_label`` ids per label (1 and 0).
    Duplicate texts count once, and rows with a null label or id are ignored. Without toxic
    examples the lexicon is empty, and every text scores 0.
    """
    id_labels = labels.select(
        F.col(id_column).alias("id"), (F.col("toxic") == 1).alias("toxic")
    )
    label_counts = dict(id_labels.dropna().groupBy("toxic").count().collect())
    hash_ordered = id_labels.dropna().orderBy(F.xxhash64("id"))
    label_samples = [
        hash_ordered.filter(F.col("toxic") == label).limit(examples_per_label)
        for label in _LABELS
    ]
    texts = docs.select(
        F.col(id_column).alias("id"), text_bytes(text_column).alias("text")
    )
    sample = (
        texts.join(F.broadcast(DataFrame.union(*label_samples)), "id")
        .drop("id")
        .distinct()
    )
    with stored_temporarily(sample) as examples:
        candidates = _candidate_terms(examples)
        hits = _hits_by_example(examples, candidates, exceptions)

    term_ids = pc.list_flatten(hits["terms"]).to_numpy()
    if not len(term_ids):
        return Lexicon({}, exceptions)
    is_toxic = hits["toxic"].to_numpy()
    example_ids = pc.list_parent_indices(hits["terms"]).to_numpy()
    position_keys = example_ids << 32 | pc.list_flatten(hits["positions"]).to_numpy()
    # Weight examples by their label's inverse sampling rate to account for the unsampled rows.
    class_weights = {
        label: max(1, count / examples_per_label)
        for label, count in label_counts.items()
    }
    sample_weights = np.where(
        is_toxic, 1.0, class_weights.get(False, 1) / class_weights[True]
    )
    term_weights = np.bincount(term_ids, is_toxic[example_ids]) / (
        np.bincount(term_ids, sample_weights[example_ids]) + 1
    )
    hit_scores = (
        term_weights[term_ids] / _length_norm(hits["words"].to_numpy())[example_ids]
    )
    selected_ids, raw_scores = _greedy_select_terms(
        example_ids,
        position_keys,
        term_ids,
        hit_scores,
        np.where(is_toxic, sample_weights, -sample_weights),
    )
    return Lexicon(
        {candidates[term_id]: float(term_weights[term_id]) for term_id in selected_ids},
        exceptions,
        _best_threshold(raw_scores, is_toxic, sample_weights),
    )


def _candidate_terms(examples: DataFrame) -> list[str]:
    """Return the words and stems that are far more common in toxic examples than in clean ones."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {label: Counter() for label in _LABELS}
            for text, is_toxic in zip(
                iter_texts(batch["text"]), batch["toxic"].to_pylist()
            ):
                words = set(normalise_words(text.decode(errors="replace")))
                stems = {
                    word[:n] for n in _STEM_LENGTHS for word in words if len(word) > n
                }
                counts[is_toxic].update([*words, *(f"{stem}+" for stem in stems)])
            for is_toxic, doc_freqs in counts.items():
                if doc_freqs:
                    columns = [
                        list(doc_freqs),
                        [is_toxic] * len(doc_freqs),
                        list(doc_freqs.values()),
                    ]
                    yield pa.record_batch(columns, ["term", "toxic", "examples"])

    label_counts = dict(examples.groupBy("toxic").count().collect())
    toxic_count = F.sum(F.when(F.col("toxic"), F.col("examples")).otherwise(0))
    counts = (
        examples.mapInArrow(count_terms, "term string, toxic boolean, examples long")
        .groupBy("term")
        .agg(
            toxic_count.alias("in_toxic"),
            (F.sum("examples") - toxic_count).alias("in_clean"),
        )
    )
    toxic_rate = F.col("in_toxic") / label_counts.get(True, 1)
    clean_rate = F.col("in_clean") / label_counts.get(False, 1)
    has_min_support = F.col("in_toxic") >= min(_MIN_EXAMPLES, label_counts.get(True, 1))
    candidates = counts.filter(has_min_support & (toxic_rate >= _MIN_LIFT * clean_rate))
    terms = candidates.select("term").toArrow()["term"].to_pylist()
    # Greedy selection breaks ties by order, so put the most specific terms first.
    return sorted(terms, key=lambda term: (term.endswith("+"), -len(term), term))


def _hits_by_example(
    examples: DataFrame, terms: list[str], exceptions: Sequence[str]
) -> pa.Table:
    """Return each example's label, word count, and the ``positions`` and ``terms`` of its matches."""
    int_list_type = pa.list_(pa.int32())
    result_type = pa.struct(
        {"words": pa.int64(), "positions": int_list_type, "terms": int_list_type}
    )

    @F.arrow_udf("words long, positions array<int>, terms array<int>")
    def match_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _Matcher(terms, exceptions)
        for texts in batches:
            results = map(matcher.hits, iter_texts(texts))
            rows = [
                (word_count, *np.array(hits, np.int32).reshape(-1, 2).T)
                for hits, word_count in results
            ]
            yield pa.array(rows, result_type)

    matched = examples.select(
        "toxic", F.xxhash64("text").alias("key"), match_terms("text").alias("hits")
    )
    table = matched.select("toxic", "key", "hits.*").toArrow()
    return table.sort_by(
        [("key", "ascending"), ("toxic", "ascending")]
    ).combine_chunks()


def _greedy_select_terms(
    example_ids: np.ndarray,
    position_keys: np.ndarray,
    term_ids: np.ndarray,
    hit_scores: np.ndarray,
    signed_weights: np.ndarray,
) -> tuple[list[int], np.ndarray]:
    """Greedily select terms that cover toxic examples, penalising matches in clean ones.

    The first four arrays have one entry per hit, and ``signed_weights`` has one per example. A
    fully covered example adds no further gain, which excludes words that only co-occur with insults.
    Returns the selected term ids and each example's resulting raw score.
    """
    pairs, pair_ids = np.unique(example_ids << 32 | term_ids, return_inverse=True)
    pair_examples, pair_terms = np.divmod(pairs, 2**32)
    raw_scores = np.zeros(len(signed_weights))
    selected_ids = []
    while True:
        score_caps = np.where(
            signed_weights > 0, np.maximum(0, _FULL_LOAD - raw_scores), _FULL_LOAD
        )
        pair_scores = np.bincount(pair_ids, hit_scores, len(pairs))
        gains = np.bincount(
            pair_terms,
            signed_weights[pair_examples]
            * np.minimum(pair_scores, score_caps[pair_examples]),
        )
        best_id = int(gains.round(9).argmax())
        if gains[best_id] < _FULL_LOAD / 2:
            return selected_ids, raw_scores
        selected_ids.append(best_id)
        raw_scores += np.bincount(
            example_ids, hit_scores * (term_ids == best_id), len(signed_weights)
        )
        hit_scores = np.where(
            np.isin(position_keys, position_keys[term_ids == best_id]), 0, hit_scores
        )


def _best_threshold(
    raw_scores: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> float:
    """Return the threshold with the lowest weighted classification error, the middle one if tied."""
    thresholds = np.linspace(_FULL_LOAD / 10, _FULL_LOAD, 46)
    errors = np.array(
        [sample_weights[(raw_scores >= t) != is_toxic].sum() for t in thresholds]
    )
    best_thresholds = thresholds[np.isclose(errors, errors.min())]
    return float(best_thresholds[len(best_thresholds) // 2])
