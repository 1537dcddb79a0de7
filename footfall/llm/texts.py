"""Helpers for passing text to Arrow UDFs and avoiding column name collisions."""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace. ``bytes.split()`` splits on the same six characters, and
# ``bytes.lower()`` lowercases ASCII letters only.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SLICE_BYTES = 2**20


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty. Malformed bytes are preserved."""
    return text_or_empty(text).cast("binary")


def iter_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield the texts in an Arrow batch as Python bytes, copying one at a time."""
    return (text.as_py() for text in texts)


def split_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Recursively halve oversized batches, for operations whose output exceeds their input."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > _SLICE_BYTES:
            yield from split_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
        else:
            yield batch


def to_int_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    """Combine int32 NumPy arrays into a single Arrow list array."""
    offsets = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate([np.empty(0, np.int32), *arrays])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def wrap_in_struct(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the existing columns in a ``row`` struct and add ``columns``, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )
