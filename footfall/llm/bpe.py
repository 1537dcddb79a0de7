"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.llm.texts import iter_texts, split_batches, to_int_list_array, text_bytes

# Pre-tokenization pattern: splits into contractions, letters, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 32_768

# No pre-token extends from non-whitespace into whitespace, and SPLIT_PATTERN has no lookbehind,
# so text can be safely chunked at the start of any whitespace run.
_CHUNK_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]")
_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE codec without special tokens, serialized with tasks so executors need no rank file.

    Long texts are encoded in chunks of about ``chunk_chars``, which never changes the ids. All
    methods map a column to a column, so other columns and duplicate rows are unaffected.
    """

    rank_lines: bytes = field(repr=False)
    chunk_chars: int = CHUNK_CHARS

    @classmethod
    def load(
        cls, rank_file: str | Path, chunk_chars: int = CHUNK_CHARS
    ) -> "BytePairCodec":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        return cls(Path(rank_file).read_bytes(), chunk_chars)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text yields an empty array."""

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(_Tokenizer(self).encode, split_batches(batches))

        return encode(text_bytes(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to raw bytes, which may begin or end inside a multi-byte character.

        Returns null if the array is null or contains a null or unknown id.
        """

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(_Tokenizer(self).decode, split_batches(batches))

        return decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a text's token ``ids`` and their ``decoded`` bytes, computed in a single UDF."""

        @F.arrow_udf("ids array<int>, decoded binary")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = _Tokenizer(self)
            for ids in map(tokenizer.encode, split_batches(batches)):
                yield pa.StructArray.from_arrays(
                    [ids, tokenizer.decode(ids)], ["ids", "decoded"]
                )

        return round_trip(text_bytes(text))


class _Tokenizer:
    """A per-task tokenizer that caches its tiktoken encodings."""

    def __init__(self, codec: BytePairCodec):
        lines = filter(None, map(bytes.split, codec.rank_lines.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._chunk_chars = codec.chunk_chars
        self._encodings = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        parts = (self._ids(text.decode(errors="replace")) for text in iter_texts(texts))
        return to_int_list_array(
            [np.concatenate([np.empty(0, np.int32), *ids]) for ids in parts]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        return pa.array([self._bytes(ids.values) for ids in id_lists], pa.binary())

    def _encoding(self, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
        return self._encodings[pattern]

    def _ids(self, text: str) -> Iterator[np.ndarray]:
        start = 0
        while start < len(text):
            boundary = _CHUNK_BOUNDARY.search(text, start + self._chunk_chars)
            chunk = text[start : boundary.start() if boundary else len(text)]
            start += len(chunk)
            if len(chunk) <= 2 * self._chunk_chars:
                encoding, parts = self._encoding(), [chunk]
            else:
                # Pre-tokenize in Python: very long runs overflow tiktoken's regex stack.
                encoding = self._encoding("(?s).+")
                parts = _SPLIT_REGEX.findall(chunk)
            for part in parts:
                yield encoding.encode_to_numpy(part, disallowed_special=()).view(
                    np.int32
                )

    def _bytes(self, ids: pa.Array | None) -> bytes | None:
        if ids is None or ids.null_count:
            return None
        ids, step = ids.to_numpy(), self._chunk_chars
        chunks = (
            ids[start : start + step].tolist() for start in range(0, len(ids), step)
        )
        try:
            return b"".join(map(self._encoding().decode_bytes, chunks))
        except (KeyError, OverflowError):
            return None
