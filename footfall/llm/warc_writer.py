"""Write web pages as WARC 1.1 records in ZIP packages with a CDXJ index (the WACZ layout)."""

import base64
import gzip
import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.texts import text_bytes
from footfall.operators.joins import lookup_join
from footfall.session import materialize
from footfall.storage import task_file_system

REVISIT_MIN_BYTES = 1000
PACKAGE_BYTES = 256 * 2**20
# Each package's index is sorted in memory, so cap the record count as well as the size.
PACKAGE_RECORDS = 100_000
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_MANIFEST_SCHEMA = "path string, records long"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def write_packages(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime = UNKNOWN_TIME,
    revisit_min_bytes: int = REVISIT_MIN_BYTES,
    package_bytes: int = PACKAGE_BYTES,
    package_records: int = PACKAGE_RECORDS,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return the package manifest.

    Identical payloads of at least ``revisit_min_bytes`` are deduplicated: the highest page ID is
    stored as a response and the rest as revisits of it. Null HTML becomes an empty payload, a null
    URL becomes ``about:blank`` and a null ID sorts lowest. Duplicate rows produce duplicate
    records, extra columns are ignored, and empty input produces no packages.

    ``output_dir`` must be a new path or URI that PyArrow can open. Each task attempt writes its
    own files, and the manifest lists only the files from attempts that Spark commits.
    """
    payload = text_bytes("html")
    content_hash = F.when(
        F.length(payload) >= revisit_min_bytes, F.unhex(F.sha2(payload, 256))
    )
    hashed_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), content_hash.alias("content")
    )
    originals_df = (
        hashed_df.dropna(subset="content")
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    # Small payloads are not deduplicated; give them synthetic join keys to avoid null-key skew.
    join_key = F.coalesce("content", F.unhex(F.hex(F.xxhash64("page_id", "url"))))
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    records_df = lookup_join(
        hashed_df.withColumn("content", join_key),
        materialize(originals_df, "originals"),
        ["content"],
        "left",
    ).select(
        "page_id",
        "url",
        "payload",
        F.when(is_revisit, F.col("original")).alias("original"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remaining_pages = (page for batch in batches for page in batch.to_pylist())
        for first_page in remaining_pages:
            path = f"{output_dir}/packages/{uuid.uuid4().hex}.wacz"
            package_pages = islice(
                chain([first_page], remaining_pages), package_records
            )
            record_count = _write_package(
                path, package_pages, captured_at, package_bytes
            )
            yield pa.record_batch({"path": [path], "records": [record_count]})

    records_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )
    return list_committed_packages(pages_df.sparkSession, output_dir)


def list_committed_packages(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the ``path`` and number of ``records`` of each package committed to ``output_dir``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{output_dir}/manifest")


def _write_package(
    path: str, pages: Iterator[dict], captured_at: datetime, target_bytes: int
) -> int:
    """Stream pages into one package until it reaches ``target_bytes``; return the record count."""
    captured_at = captured_at.astimezone(UTC)
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    cdx_timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    file_system, fs_path = task_file_system(path)
    file_system.create_dir(fs_path.rpartition("/")[0])
    index_lines = []
    size = 0
    archive_hash = hashlib.sha256()
    with (
        file_system.open_output_stream(
            fs_path, compression=None, buffer_size=2**20
        ) as stream,
        zipfile.ZipFile(stream, "w") as package,
    ):
        with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
            for page in pages:
                entry, record = _build_record(page, warc_date)
                compressed = gzip.compress(record, compresslevel=3, mtime=0)
                entry |= {
                    "filename": _ARCHIVE.split("/")[1],
                    "offset": size,
                    "length": len(compressed),
                }
                index_lines.append(
                    f"{_surt_key(entry['url'])} {cdx_timestamp} {json.dumps(entry)}\n"
                )
                size += archive.write(compressed)
                archive_hash.update(compressed)
                if size >= target_bytes:
                    break
        index = "".join(sorted(index_lines)).encode()
        resources = [
            _build_resource_entry(_ARCHIVE, archive_hash.hexdigest(), size),
            _build_resource_entry(
                _INDEX, hashlib.sha256(index).hexdigest(), len(index)
            ),
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr(zipfile.ZipInfo(_INDEX), index)
        package.writestr(zipfile.ZipInfo("datapackage.json"), json.dumps(descriptor))
    return len(index_lines)


def _build_resource_entry(path: str, sha256: str, size: int) -> dict:
    return {
        "name": path.split("/")[1],
        "path": path,
        "hash": f"sha256:{sha256}",
        "bytes": size,
    }


def _build_record(page: dict, warc_date: str) -> tuple[dict, bytes]:
    """Return a page's index entry and its WARC record."""
    payload = page["payload"]
    original = page["original"]
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    uri, record_id = _build_uri_and_record_id(page, digest)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": warc_date,
        "WARC-Target-URI": uri,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Refers-To-Target-URI"], fields["WARC-Refers-To"] = (
            _build_uri_and_record_id(original, digest)
        )
        fields |= {"WARC-Refers-To-Date": warc_date, "WARC-Profile": _REVISIT_PROFILE}
    mime = "warc/revisit" if original else "text/html"
    entry = {"url": uri, "mime": mime, "status": "200", "digest": digest}
    return entry, _format_headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def _build_uri_and_record_id(page: dict, digest: str) -> tuple[str, str]:
    """Return the URI, escaped to prevent header injection, and a deterministic record ID."""
    uri = quote(page["url"] or "about:blank", safe=_URI_SAFE_CHARS)
    record_key = f"{page['page_id']} {uri} {digest}"
    return uri, f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _surt_key(uri: str) -> str:
    """Return the SURT sort key used by web archive indexes, such as ``org,example)/page``."""
    host, _, path = uri.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"
