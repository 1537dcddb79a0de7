"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A suffix automaton built from a language's training text accepts exactly that text's substrings.
It is used to greedily parse a document into longest-match phrases. Each phrase costs the bits of
a pointer into the training text, and the language with the lowest total cost is predicted.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.texts import iter_texts, text_bytes

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 500
EXCERPT_CHARS = 256
MAX_LANGUAGES = 256

# Texts are split into segments and parsed in vectorized batches. Each segment starts a new
# phrase, which penalizes all languages equally.
SEGMENT_BYTES = 512
_SEGMENT_BATCH_SIZE = 16_384

_LETTER = regex.compile(r"\p{L}")
_LITERALS = 256
_PADDING = b"\0"
_ASCII_LETTERS_ONLY = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)


def normalise(text: str) -> bytes:
    """Lowercase a text and collapse ASCII digits, symbols and whitespace to single spaces."""
    return b" ".join(text.lower().encode().translate(_ASCII_LETTERS_ONLY).split())


def build_suffix_automaton(text: bytes) -> np.ndarray:
    """Return a text's suffix automaton as ``state, byte, next state`` rows, with start state 0."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    last = 0

    def add_state(outgoing: dict[int, int], link: int, length: int) -> int:
        transitions.append(outgoing)
        links.append(link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in text:
        state, last = last, add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = links[state]
        if state < 0:
            continue
        links[last] = target = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), links[target], lengths[state] + 1
            )
            links[last] = links[target] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = links[state]
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3)


def count_phrases(edges: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """Count the longest-match phrases in each column of bytes; zero bytes are padding.

    The automaton is compiled to a transition table in which a mismatch leads to a copy of the
    state reached from the start by the same byte. The copies are numbered first, so a low state
    index marks a new phrase.
    """
    alphabet = np.unique(edges[:, 1])
    width = len(alphabet) + 2
    symbols = np.full(256, width - 2, np.uint8)
    symbols[alphabet], symbols[_PADDING[0]] = np.arange(len(alphabet)), width - 1
    start = width - 1
    table = np.tile(
        np.arange(width, dtype=np.int32), (start + edges[:, 2].max(initial=0) + 1, 1)
    )
    table[edges[:, 0] + start, symbols[edges[:, 1]]] = edges[:, 2] + start
    table[: len(alphabet)] = table[table[start, : len(alphabet)]]
    table *= width

    states = np.full(segments.shape[1], (width - 2) * width, np.int32)
    phrase_counts = np.zeros(segments.shape[1], np.int32)
    for row in segments:
        states = table.take(states + symbols.take(row))
        phrase_counts += states < start * width
    return phrase_counts


@dataclass(frozen=True)
class LanguageModel:
    """The suffix automaton and training text length, in bytes, for each language."""

    languages: tuple[str, ...]
    automata: tuple[np.ndarray, ...] = field(repr=False)
    lengths: tuple[int, ...]

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``lang``, ``score`` and ``bits_per_byte`` for a text.

        The score, from 0 to 1, is the fraction of bits saved over the second-best language or
        raw bytes, whichever is cheaper. Ties go to the first language in code point order. Null
        texts and texts without letters return ``und`` with score 0, as do all texts if the
        model has no languages.
        """

        @F.arrow_udf("lang string, score double, bits_per_byte double")
        def identify(texts: pa.Array) -> pa.Array:
            entropies = self._cross_entropies(texts)
            min_entropy = entropies.min(axis=0)
            is_determined = np.isfinite(min_entropy)
            lang_indices = np.where(
                is_determined, entropies.argmin(axis=0), len(self.languages)
            )
            entropies[lang_indices, np.arange(len(texts))] = np.inf
            baseline_entropy = np.minimum(entropies.min(axis=0), math.log2(_LITERALS))
            columns = {
                "lang": pa.array([*self.languages, UNDETERMINED]).take(lang_indices),
                "score": pa.array(np.maximum(0, 1 - min_entropy / baseline_entropy)),
                "bits_per_byte": pa.array(min_entropy, mask=~is_determined),
            }
            return pa.StructArray.from_arrays(columns.values(), columns)

        return identify(text_bytes(text))

    def _cross_entropies(self, texts: pa.Array) -> np.ndarray:
        """Return bits per byte by language and text, with a final row of infinity for ``und``."""
        bits = np.zeros((len(self.languages) + 1, len(texts)))
        sizes = np.zeros(len(texts))
        bits[-1] = np.inf
        segment_iter = _iter_segments(texts)
        while batch := list(islice(segment_iter, _SEGMENT_BATCH_SIZE)):
            text_indices, segments = zip(*batch)
            padded = b"".join(
                segment.ljust(SEGMENT_BYTES, _PADDING) for segment in segments
            )
            columns = (
                np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT_BYTES).T.copy()
            )
            sizes += np.bincount(text_indices, list(map(len, segments)), len(texts))
            for lang_bits, edges, length in zip(bits, self.automata, self.lengths):
                phrase_counts = np.bincount(
                    text_indices, count_phrases(edges, columns), len(texts)
                )
                lang_bits += phrase_counts * math.log2(length + _LITERALS)
        return np.divide(bits, sizes, out=np.full_like(bits, np.inf), where=sizes > 0)


def _iter_segments(texts: pa.Array) -> Iterator[tuple[int, bytes]]:
    for text_index, raw in enumerate(iter_texts(texts)):
        text = raw.decode(errors="replace")
        normalised = normalise(text) if _LETTER.search(text) else b""
        for start in range(0, len(normalised), SEGMENT_BYTES):
            yield text_index, normalised[start : start + SEGMENT_BYTES]


def train_language_model(
    labelled_docs: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    excerpt_chars: int = EXCERPT_CHARS,
    max_languages: int = MAX_LANGUAGES,
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageModel:
    """Build an automaton per language from a bounded sample of the labelled rows.

    Each text contributes one excerpt of ``excerpt_chars``. Excerpts are hashed into
    ``sample_documents`` buckets per language, and the one with the lowest hash in each bucket is
    kept. This deduplicates excerpts and allows map-side aggregation. Rows without a label or a
    letter are ignored. To bound the model size, more than ``max_languages`` distinct labels
    raise ``ValueError``.
    """
    text = F.col(text_column)
    offset = F.pmod(
        F.xxhash64(text), F.greatest(F.length(text) - excerpt_chars + 1, F.lit(1))
    )
    excerpts = labelled_docs.select(
        F.col(lang_column).cast("string").alias("lang"),
        F.substring(text, offset.cast("int") + 1, excerpt_chars).alias("excerpt"),
    ).filter(F.col("lang").isNotNull() & F.col("excerpt").rlike(_LETTER.pattern))
    excerpt_hash = F.xxhash64("excerpt")
    min_hash_excerpt = F.min(
        F.struct(excerpt_hash, text_bytes("excerpt").alias("excerpt"))
    )["excerpt"]
    buckets = excerpts.groupBy(
        "lang", F.pmod(excerpt_hash, F.lit(sample_documents)).alias("slot")
    )
    sample = buckets.agg(min_hash_excerpt.alias("excerpt"))

    def build_language_automaton(group: pa.Table) -> pa.Table:
        joined = b" ".join(iter_texts(group.sort_by("slot")["excerpt"]))
        corpus = normalise(joined.decode(errors="replace"))
        edges = build_suffix_automaton(corpus).tobytes()
        return pa.table(
            {"lang": group["lang"][:1], "edges": [edges], "length": [len(corpus)]}
        )

    automata = sample.groupBy("lang").applyInArrow(
        build_language_automaton, "lang string, edges binary, length long"
    )
    rows = automata.orderBy("lang").take(max_languages + 1)
    if len(rows) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")
    return LanguageModel(
        tuple(row.lang for row in rows),
        tuple(np.frombuffer(row.edges, np.int32).reshape(-1, 3) for row in rows),
        tuple(row.length for row in rows),
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.0,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with at least ``min_score``."""
    prediction = model.identify(text_column)
    return docs.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
