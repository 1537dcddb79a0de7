"""Read WARC records from ZIP packages, such as WACZ files, without extracting them.

The first pass reads only each package's directory and indexes, and produces a filterable
DataFrame of byte ranges. The second pass distributes the ranges across tasks, which fetch only
those bytes, so a package of any size is read in parallel. Any path that PyArrow can open is
supported. A corrupt package raises ``ValueError`` with its path instead of dropping records.
"""

import gzip
import io
import json
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.zip_directory import DEFLATED, STORED, ZipMember, iter_zip_members
from footfall.operators.joins import lookup_join
from footfall.session import materialize
from footfall.storage import task_file_system

SPAN_BYTES = 4 * 2**20

_ARCHIVE_ENDINGS = (".warc", ".warc.gz")
_INDEX_ENDINGS = (".cdxj", ".cdxj.gz", ".cdx", ".cdx.gz")
_GZIP_MAGIC = b"\x1f\x8b"
_ROWS_AT_ONCE = 256
_PAYLOAD_BYTES_AT_ONCE = 8 * 2**20

_END_OF_HEAD = re.compile(rb"\n\r?\n|\Z")
_CHUNKED = re.compile(rb"\ntransfer-encoding:[^\n]*chunked", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")

_LOCATIONS = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
    }
)
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "warc-page-id",
    "refers_to": "warc-refers-to",
}
_RECORDS = pa.schema(
    {
        "path": pa.string(),
        **dict.fromkeys(_HEADER_COLUMNS, pa.string()),
        "payload": pa.binary(),
    }
)


def locate_records(packages_df: DataFrame) -> DataFrame:
    """Return the ``path``, ``offset``, ``length`` and ``url`` of each indexed record.

    ``packages_df`` has one ``path`` per package; null and duplicate paths are skipped. An archive
    that is not referenced by any CDXJ index is returned as a single range with a null ``url``.
    """

    def locate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        yield from _to_record_batches(
            (row for path in paths for row in _iter_record_locations(path)), _LOCATIONS
        )

    paths_df = (
        packages_df.select("path")
        .dropna()
        .repartition(_num_tasks(packages_df), "path")
        .distinct()
    )
    return paths_df.mapInArrow(locate_partition, from_arrow_schema(_LOCATIONS))


def read_records(locations_df: DataFrame, span_bytes: int = SPAN_BYTES) -> DataFrame:
    """Read the records in the given byte ranges, partitioning each package by ``span_bytes``.

    The output columns are ``path``, the header columns ``record_id``, ``record_type``, ``url``,
    ``date``, ``page_id`` and ``refers_to`` (null if the header is missing), and ``payload``. The
    payload is the record content without HTTP headers or chunk framing, and is empty for revisits.
    """

    def fetch_records(ranges: Iterable[dict]) -> Iterator[dict]:
        for path, package_ranges in groupby(ranges, itemgetter("path")):
            with _open_package(path) as file:
                for offset, length in _merge_adjacent_ranges(package_ranges):
                    for record in _parse_records(
                        _decompress_if_gzipped(_open_byte_range(file, offset, length))
                    ):
                        yield {"path": path, **record}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = (row for batch in batches for row in batch.to_pylist())
        yield from _to_record_batches(fetch_records(ranges), _RECORDS)

    return (
        locations_df.select("path", "offset", "length")
        .repartition(
            _num_tasks(locations_df), "path", F.floor(F.col("offset") / span_bytes)
        )
        .sortWithinPartitions("path", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORDS))
    )


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Fill each revisit's ``columns`` from its original record and add ``original_page_id``.

    Pass ``payload``, or columns derived from it to shuffle less data. The columns are null for a
    revisit whose original is not in ``records``. The input is read only once.
    """
    records = materialize(records, "warc-records")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits_df = records.where(~is_revisit)
    originals_df = non_revisits_df.dropna(subset="record_id").select(
        F.col("record_id").alias("refers_to"),
        F.col("page_id").alias("original_page_id"),
        *columns,
    )
    revisits_df = records.where(is_revisit).drop(*columns)
    resolved_df = lookup_join(
        revisits_df, originals_df.dropDuplicates(["refers_to"]), ["refers_to"], "left"
    )
    return non_revisits_df.unionByName(resolved_df, allowMissingColumns=True)


def _num_tasks(rows: DataFrame) -> int:
    """Return an explicit partition count, as the rows are far smaller than the data they locate."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Batch rows by both count and payload size, since large videos may follow small pages."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("payload", b""))
        if len(batch) == _ROWS_AT_ONCE or batch_bytes >= _PAYLOAD_BYTES_AT_ONCE:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)


@contextmanager
def _open_package(path: str) -> Iterator[pa.NativeFile]:
    file_system, fs_path = task_file_system(path)
    with file_system.open_input_file(fs_path) as file:
        try:
            yield file
        except (ValueError, KeyError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"Cannot read the package {path}: {error}") from error


def _open_byte_range(file: pa.NativeFile, offset: int, length: int) -> BinaryIO:
    return io.BufferedReader(
        file.get_stream(offset, length), max(1, min(length, 2**20))
    )


def _decompress_if_gzipped(stream: BinaryIO) -> BinaryIO:
    return (
        gzip.GzipFile(fileobj=stream)
        if stream.peek(2).startswith(_GZIP_MAGIC)
        else stream
    )


def _iter_record_locations(path: str) -> Iterator[dict]:
    with _open_package(path) as file:
        members = list(iter_zip_members(file))
        archives = [
            member for member in members if member.name.endswith(_ARCHIVE_ENDINGS)
        ]
        if any(member.method != STORED for member in archives):
            raise ValueError("Archives must be stored as they are to be read by range")
        archives_by_name = {
            member.name.removeprefix("archive/"): member for member in archives
        }
        unindexed = set(archives)
        for index in (
            member for member in members if member.name.endswith(_INDEX_ENDINGS)
        ):
            for entry in _iter_index_entries(file, index):
                archive = archives_by_name[entry["filename"].removeprefix("archive/")]
                offset, length = int(entry["offset"]), int(entry["length"])
                if not 0 <= offset < offset + length <= archive.size:
                    raise ValueError(f"{index.name} points outside {archive.name}")
                unindexed.discard(archive)
                file_offset = archive.offset + offset
                yield {
                    "path": path,
                    "offset": file_offset,
                    "length": length,
                    "url": entry.get("url"),
                }
        for archive in sorted(unindexed):
            yield {
                "path": path,
                "offset": archive.offset,
                "length": archive.size,
                "url": None,
            }


def _iter_index_entries(file: pa.NativeFile, index: ZipMember) -> Iterator[dict]:
    """Yield the JSON object from each ``<key> <timestamp> <json>`` line of a CDXJ index."""
    stream = _open_byte_range(file, index.offset, index.size)
    if index.method == DEFLATED:
        stream = zipfile.ZipFile(file).open(index.name)
    elif index.method != STORED:
        raise ValueError(f"{index.name} is packed by an unknown method")
    for line in _decompress_if_gzipped(stream):
        entry = line.split(b" ", 2)[-1]
        if entry.startswith(b"{") and not line.startswith(b"!"):
            yield json.loads(entry)


def _merge_adjacent_ranges(ranges: Iterable[dict]) -> Iterator[tuple[int, int]]:
    """Merge contiguous byte ranges so they are fetched in one read. The input must be sorted."""
    offset = length = 0
    for byte_range in ranges:
        if byte_range["offset"] != offset + length:
            if length:
                yield offset, length
            offset, length = byte_range["offset"], 0
        length += byte_range["length"]
    if length:
        yield offset, length


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("Expected the start of a WARC record")
        fields = _parse_header_fields(stream)
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) != length:
            raise ValueError("A WARC record is cut short")
        if fields.get("content-type", "").startswith("application/http"):
            block = _extract_http_body(block)
        headers = {column: fields.get(name) for column, name in _HEADER_COLUMNS.items()}
        yield {**headers, "payload": block}


def _extract_http_body(message: bytes) -> bytes:
    """Return the HTTP message body, decoding chunked transfer encoding if present.

    Some crawlers dechunk the body but keep the header, so invalid chunked data is returned as is.
    """
    body_start = _END_OF_HEAD.search(message).end()
    if _CHUNKED.search(message, 0, body_start):
        chunks, pos = [], body_start
        while size_match := _CHUNK_SIZE.match(message, pos):
            chunk_size = int(size_match[1], 16)
            if not chunk_size:
                return b"".join(chunks)
            pos = size_match.end() + chunk_size
            chunks.append(message[size_match.end() : pos])
    return message[body_start:]


def _parse_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields
