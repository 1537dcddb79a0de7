"""Sharded tables of numeric values keyed by n-gram.

A corpus has about as many distinct n-grams as tokens, so one Spark row per n-gram would take many
times the space of the text. Instead, each row is a compressed block of one task's n-grams for one
``order`` and ``shard``. To avoid skew from frequent words or passages, n-grams are deduplicated
before the shuffle, and those starting with a hot word are spread across all shards.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import releasing_shuffles, materialize

BLOCK_SCHEMA = "order long, shard long, size long, grams binary, numbers binary"
_RESPONSE_SCHEMA = "asker long, order long, shard long, size long, numbers binary"


class Words:
    """An array of words, each with a trailing space so the data buffer can be read as text."""

    def __init__(self, spaced: pa.LargeBinaryArray):
        self.spaced, self._hashes = spaced, None

    @classmethod
    def of_text(cls, text: bytes) -> "Words":
        """Split a text after every space, without copying it."""
        ends = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" ")) + 1
        buffers = [None, pa.py_buffer(np.concatenate([[0], ends])), pa.py_buffer(text)]
        return cls(pa.Array.from_buffers(pa.large_binary(), len(ends), buffers))

    def __len__(self) -> int:
        return len(self.spaced)

    def text(self, start: int, stop: int) -> pa.Buffer:
        """Return a zero-copy view of the bytes of words ``start:stop``."""
        _, offsets, data = self.spaced.buffers()
        bounds = memoryview(offsets).cast("q")[self.spaced.offset :]
        return data[bounds[start] : bounds[stop]]

    def position(self, word: bytes) -> int:
        """Return the index of a word, or -1 if it is not found."""
        return self.spaced.index(word + b" ").as_py()

    def coded(self) -> tuple["Words", np.ndarray, np.ndarray]:
        """Dictionary-encode non-empty words; return the dictionary, indices and non-empty mask."""
        is_word = pc.greater(pc.binary_length(self.spaced), 1)
        encoded = self.spaced.filter(is_word).dictionary_encode()
        return (
            Words(encoded.dictionary),
            encoded.indices.to_numpy(),
            np.asarray(is_word),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        if self._hashes is None:
            words = self.spaced.to_numpy(zero_copy_only=False)
            self._hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
            )
        return self._hashes


@dataclass(frozen=True)
class Grams:
    """Dictionary-encoded n-grams of one order: each row of ``ids`` holds indices into ``words``."""

    words: Words
    ids: np.ndarray

    @classmethod
    def of_words(cls, text: bytes) -> "Grams":
        """Parse a text into unigrams. Every word must be followed by at least one space."""
        words, ids, _ = Words.of_text(text).coded()
        return cls(words, ids.reshape(-1, 1))

    @classmethod
    def unpack(cls, packed: dict) -> "Grams":
        """Deserialize the unigrams produced by ``pack``."""
        words = Words.of_text(zstandard.decompress(packed["words"]))
        return cls(words, numbers_of(packed, np.int32))

    def pack(self) -> dict:
        """Compress a unigram sequence, keeping its encoding to avoid tokenizing it again."""
        words = _text_compressor().compress(self.words.text(0, len(self.words)))
        return {
            "words": words,
            "size": len(self.ids),
            "numbers": pack_numbers(self.ids),
        }

    @classmethod
    def of_blocks(cls, blocks: list[dict]) -> "Grams":
        """Decode and concatenate the n-grams from blocks of the same order."""
        text = b"".join(zstandard.decompress(block["grams"]) for block in blocks)
        words, ids, is_word = Words.of_text(text).coded()
        flat_ids = ids.take(np.cumsum(is_word, dtype=np.int32) - 1)
        order = blocks[0]["order"]
        parts = np.split(
            flat_ids, np.cumsum([order * block["size"] for block in blocks[:-1]])
        )
        return cls(words, np.concatenate([part.reshape(order, -1).T for part in parts]))

    @property
    def order(self) -> int:
        return self.ids.shape[1]

    def __getitem__(self, index) -> "Grams":
        return Grams(self.words, self.ids[index])

    def distinct(self) -> tuple["Grams", np.ndarray]:
        """Return the distinct n-grams and the inverse indices mapping each row to them."""
        is_used = np.zeros(len(self.words), bool)
        is_used[self.ids[:, 0]] = True
        inverse = (np.cumsum(is_used) - 1)[self.ids[:, 0]]
        for column in self.ids.T[1:]:
            inverse = np.unique(
                inverse * len(self.words) + column, return_inverse=True
            )[1]
        unique_indices = np.empty(inverse.max(initial=-1) + 1, np.int64)
        unique_indices[inverse] = np.arange(len(inverse))
        return Grams(self.words, self.ids.take(unique_indices, axis=0)), inverse


class Sharding:
    """Hash-partition n-grams by first word, or by all words if the first is in ``busy_words``."""

    def __init__(self, shards: int, busy_words: Iterable[str]):
        self.shards = shards
        self._busy = Words.of_text(
            "".join(f"{word} " for word in busy_words).encode()
        ).hashes()

    def rows(self, ngrams: Grams) -> dict[int, np.ndarray]:
        """Return the row indices for each non-empty shard."""
        word_hashes, (first, *rest) = ngrams.words.hashes(), ngrams.ids.T
        hashes = word_hashes.take(first)
        is_hot = np.isin(word_hashes, self._busy).take(first)
        for column in rest:
            hashes[is_hot] = hashes[is_hot] * np.uint64(31) + word_hashes.take(
                column[is_hot]
            )
        shard_ids = (hashes % np.uint64(self.shards)).astype(
            np.min_scalar_type(self.shards)
        )
        rows = np.argsort(shard_ids, kind="stable")
        groups = np.split(rows, np.flatnonzero(np.diff(shard_ids.take(rows))) + 1)
        return {int(shard_ids[group[0]]): group for group in groups if len(group)}


def pack_numbers(values: np.ndarray) -> bytes:
    """Compress a matrix by byte plane, after downcasting it losslessly where possible."""
    if values.min() >= 0:
        downcast = values.astype(np.min_scalar_type(int(values.max())))
        values = downcast if np.array_equal(downcast, values) else values
    planes = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).T)
    return values.dtype.str.encode() + zstandard.compress(planes.ravel(), 1)


def numbers_of(block: dict, dtype: type = float) -> np.ndarray:
    """Decode a block's values into a matrix with one row per n-gram."""
    stored_dtype = block["numbers"][:3].decode()
    payload = block["numbers"][3:]
    planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        -1, block["size"]
    )
    return np.column_stack(planes).view(stored_dtype).astype(dtype, copy=False)


def _text_compressor() -> zstandard.ZstdCompressor:
    """Return a fast zstd compressor with a minimum match length short enough for single words."""
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=5)
    return zstandard.ZstdCompressor(compression_params=params)


def to_blocks(
    ngrams: Grams, values: np.ndarray | None, rows_by_shard: dict[int, np.ndarray]
) -> Iterator[dict]:
    """Pack the given rows of ``ngrams`` and ``values`` into one block per shard.

    Words are stored in column-major order: all first words, then all second words, and so on. An
    empty word encodes a repeat of the previous word.
    """
    ids_by_shard = [
        ngrams.ids.take(rows, axis=0).T.ravel() for rows in rows_by_shard.values()
    ]
    flat_ids = np.concatenate(ids_by_shard)
    bounds = np.cumsum([0, *map(len, ids_by_shard)])
    is_repeat = np.diff(flat_ids, prepend=flat_ids[:1]) == 0
    is_repeat[bounds[:-1]] = False
    dictionary = pa.concat_arrays([ngrams.words.spaced, Words.of_text(b" ").spaced])
    words = Words(dictionary.take(np.where(is_repeat, len(ngrams.words), flat_ids)))
    compressor = _text_compressor()
    for (shard, rows), (start, stop) in zip(rows_by_shard.items(), pairwise(bounds)):
        yield {
            "order": ngrams.order,
            "shard": shard,
            "size": len(rows),
            "grams": compressor.compress(words.text(start, stop)),
            "numbers": (
                b"" if values is None else pack_numbers(values.take(rows, axis=0))
            ),
        }


def sum_by_ngram(ngrams: Grams, values: np.ndarray) -> tuple[Grams, np.ndarray]:
    """Sum the rows of ``values``, grouped by n-gram."""
    distinct, inverse = ngrams.distinct()
    return distinct, np.column_stack(
        [np.bincount(inverse, column) for column in values.T]
    )


def aggregate_to_shards(
    ngrams: Grams, values: np.ndarray, sharding: Sharding
) -> list[dict]:
    """Sum ``values`` by n-gram and partition the sums into one block per shard."""
    distinct, sums = sum_by_ngram(ngrams, values)
    return list(to_blocks(distinct, sums, sharding.rows(distinct)))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Convert rows to Python dicts one at a time, since each can be large."""
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def lookup_ngrams(
    tables: Mapping[int, DataFrame],
    sharding: Sharding,
    requesters: DataFrame,
    get_lookup_keys: Callable[[dict], dict[int, Grams]],
    build_result: Callable[[dict, dict[int, Grams], dict[int, np.ndarray]], pa.Table],
    schema: str,
    num_values: int,
) -> DataFrame:
    """Look up n-grams in the per-order ``tables`` for each row of ``requesters``.

    ``requesters`` must be materialized and keyed by ``asker``. ``get_lookup_keys(row)`` returns
    n-grams by order. ``build_result(row, ngrams, values)`` receives ``num_values`` values per
    n-gram, zero-filled where missing, and returns rows matching ``schema``.

    Orders are processed sequentially, so only one order's requests are on disk at a time.
    Responses omit the n-grams and hold only values, in request order. If requesters outnumber
    shards, requests are salted (``team``) and shards are replicated to bound the load per task.
    """

    def build_requests(
        order: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            distinct, _ = get_lookup_keys(row)[order].distinct()
            blocks = to_blocks(distinct, None, sharding.rows(distinct))
            yield pa.RecordBatch.from_pylist(
                [{**block, "asker": row["asker"]} for block in blocks]
            )

    def lookup_in_shard(shard_table: pa.Table, requests: pa.Table) -> pa.Table:
        responses = requests.select(["asker", "order", "shard", "size"])
        if not (len(shard_table) and len(requests)):
            return responses[:0].append_column("numbers", pa.array([], pa.binary()))
        blocks = [*shard_table.to_pylist(), *requests.to_pylist()]
        distinct, inverse = Grams.of_blocks(blocks).distinct()
        stored_indices, *request_indices = np.split(
            inverse, np.cumsum([block["size"] for block in blocks[:-1]])
        )
        stored_values = numbers_of(blocks[0])
        values = np.zeros((len(distinct.ids), stored_values.shape[1]))
        values[stored_indices] = stored_values
        return responses.append_column(
            "numbers", [[pack_numbers(values[idx]) for idx in request_indices]]
        )

    def merge_responses(requester: pa.Table, responses: pa.Table) -> pa.Table:
        (row,) = requester.to_pylist()
        blocks = {
            (block["order"], block["shard"]): block for block in responses.to_pylist()
        }

        def gather_values(ngrams: Grams) -> np.ndarray:
            distinct, inverse = ngrams.distinct()
            values = np.zeros((len(distinct.ids), num_values))
            for shard, rows in sharding.rows(distinct).items():
                if block := blocks.get((ngrams.order, shard)):
                    shard_values = numbers_of(block)
                    values[rows, : shard_values.shape[1]] = shard_values
            return values.take(inverse, axis=0)

        keys = get_lookup_keys(row)
        return build_result(
            row, keys, {order: gather_values(keys[order]) for order in orders}
        )

    def fetch_responses(order: int) -> DataFrame:
        requests = requesters.mapInArrow(
            partial(build_requests, order), f"{BLOCK_SCHEMA}, asker long"
        )
        requests = requests.withColumn(
            "team", F.pmod(F.hash("asker"), F.lit(num_salts))
        )
        replicas = tables[order].withColumn(
            "team", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        cogrouped = replicas.groupBy("shard", "team").cogroup(
            requests.groupBy("shard", "team")
        )
        with releasing_shuffles(requesters.sparkSession):
            return materialize(
                cogrouped.applyInArrow(lookup_in_shard, _RESPONSE_SCHEMA),
                "ngram-replies",
            )

    orders = sorted(tables, reverse=True)
    num_salts = max(1, round(requesters.count() / sharding.shards))
    responses = reduce(DataFrame.union, map(fetch_responses, orders))
    return (
        requesters.groupBy("asker")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(merge_responses, schema)
    )
