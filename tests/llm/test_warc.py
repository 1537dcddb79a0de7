"""Tests for WACZ round trips and reading third-party packages. Corrupt files are synthetic."""

import gzip
import io
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from footfall.llm import warc_reader
from footfall.llm.warc_reader import locate_records, read_records, resolve_revisits
from footfall.llm.warc_writer import write_packages, list_committed_packages
from footfall.llm.zip_directory import iter_zip_members
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpus import (
    PAGE_SCHEMA,
    create_df,
    generate_text,
    with_conflicting_columns,
)


def make_zip(members: dict[str, bytes], deflated=(), comment=b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, content in members.items():
            package.writestr(
                name, content, zipfile.ZIP_DEFLATED if name in deflated else None
            )
    return buffer.getvalue()


def make_warc_record(
    url: str, content: bytes, content_type: str = "text/plain"
) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n {url}\r\n"
    header += f"Content-Type: {content_type}\r\n"
    return (
        f"{header}Content-Length: {len(content)}\r\n\r\n".encode()
        + content
        + b"\r\n\r\n"
    )


def make_index_line(filename: str, offset: int, length: int) -> bytes:
    entry = {
        "url": "x",
        "filename": filename,
        "offset": str(offset),
        "length": str(length),
    }
    return f"key 2024 {json.dumps(entry)}\n".encode()


def read_package(spark, path: Path, content: bytes):
    path.write_bytes(content)
    paths_df = spark.createDataFrame(
        [(str(path),), (str(path),), (None,)], "path string"
    )
    return read_records(locate_records(paths_df)).select("url", "payload")


@pytest.mark.parametrize("zip64", [False, True])
def test_lists_zip_and_zip64_members(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    members = {
        "empty": b"",
        "dossier/é.txt": b"PK\x05\x06" * 20,
        "tiny": b"abc",
        "last": b"z" * 99,
    }
    data = make_zip(members, comment=b"PK\x05\x06" + b"-" * 40)
    assert (b"PK\x06\x06" in data) == zip64
    actual_members = iter_zip_members(pa.BufferReader(data))
    assert {
        m.name: data[m.offset : m.offset + m.size] for m in actual_members
    } == members


@pytest.mark.parametrize(
    "data", [b"", b"PK", make_zip({"a": b"b"})[:-3], make_zip({"a": b"b"})[4:]]
)
def test_rejects_corrupt_central_directory(data):
    with pytest.raises(ValueError):
        list(iter_zip_members(pa.BufferReader(data)))


def test_empty_zip_file_has_no_members():
    assert not list(iter_zip_members(pa.BufferReader(make_zip({}))))


def test_pages_round_trip_with_revisits(spark, tmp_path):
    at_limit = "é" * 500
    below_limit = "x" * 999
    embedded_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    pages = [
        *((n, f"http://a.example/{n}", at_limit) for n in (None, 1, 2, 9)),
        *((n, "http://a.example/", below_limit) for n in (10, 11)),
        (12, None, None),
        (13, "http://a.example/é \r\nWARC-Type: revisit", embedded_header),
        *[(14, "", generate_text(1, 200_000))] * 2,
        *((n, "http://b.example/", generate_text(n, 300)) for n in range(20, 60)),
    ]
    output_dir = str(tmp_path / "web archive")
    write_packages(
        with_conflicting_columns(create_df(spark, PAGE_SCHEMA, pages)),
        output_dir,
        package_bytes=9000,
    )
    (tmp_path / "web archive/packages/lost-attempt.wacz").write_bytes(b"half a file")
    packages_df = list_committed_packages(spark, output_dir)
    records_df = resolve_revisits(
        read_records(locate_records(packages_df), span_bytes=2000), ["payload"]
    )

    def expected_row(page_id, _, html):
        is_revisit = html == at_limit and page_id != 9
        type_and_original_id = ("revisit", "9") if is_revisit else ("response", None)
        return page_id and str(page_id), (html or "").encode(), *type_and_original_id

    actual_df = records_df.select(
        "page_id", "payload", "record_type", "original_page_id"
    )
    assert_same_rows(actual_df, [expected_row(*page) for page in pages])
    assert packages_df.count() > 3
    for (path,) in to_tuples(packages_df.select("path")):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
    single_url_df = locate_records(packages_df).filter("url = 'http://a.example/9'")
    assert to_tuples(read_records(single_url_df).select("payload")) == [
        (at_limit.encode(),)
    ]


def test_reads_only_indexed_ranges_and_unindexed_archives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    plain = make_warc_record("a", b"plain")
    compressed = gzip.compress(make_warc_record("b", b"packed"))
    members = {
        "archive/a.warc": b"never read" + plain,
        "archive/b.warc.gz": compressed + b"never read",
        "archive/c.warc.gz": gzip.compress(
            make_warc_record("c", b"") + make_warc_record("d", b"\0")
        ),
        "archive/empty.warc": b"",
        "indexes/a.cdxj": b'!meta 0 {"format": "cdxj"}\n'
        + make_index_line("a.warc", 10, len(plain)),
        "indexes/b.cdx.gz": gzip.compress(
            make_index_line("b.warc.gz", 0, len(compressed))
        ),
    }
    actual_df = read_package(
        spark, tmp_path / "p.wacz", make_zip(members, deflated=["indexes/a.cdxj"])
    )
    assert_same_rows(
        actual_df, [("a", b"plain"), ("b", b"packed"), ("c", b""), ("d", b"\0")]
    )


def test_extracts_payloads_from_raw_http_responses(spark, tmp_path):
    chunked_header = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
    chunked_body = b"1\r\na\r\n0\r\n"
    payloads = {
        chunked_header
        + b"3;x=y\r\n0\r\n\r\nA\r\n0123456789\r\n0\r\nEnd: 1\r\n\r\n": b"0\r\n0123456789",
        chunked_header + b"<p>joined already</p>": b"<p>joined already</p>",
        chunked_header + b"ff\r\ncut short": b"ff\r\ncut short",
        b"HTTP/1.1 200 OK\r\n\r\n" + chunked_body: chunked_body,
        b"HTTP/1.0 200 OK\nServer: old\n\nbare\r\n\r\nline ends": b"bare\r\n\r\nline ends",
        b"HTTP/1.1 304 Not Modified\r\n": b"",
    }
    records = (
        make_warc_record(str(n), response, "application/http")
        for n, response in enumerate(payloads)
    )
    actual_df = read_package(
        spark, tmp_path / "p.wacz", make_zip({"archive/a.warc": b"".join(records)})
    )
    assert_same_rows(
        actual_df, [(str(n), payload) for n, payload in enumerate(payloads.values())]
    )


def test_splits_packages_at_record_limit(spark, tmp_path):
    pages_df = create_df(spark, PAGE_SCHEMA, [(n,) for n in range(10)], partitions=1)
    packages_df = write_packages(pages_df, str(tmp_path), package_records=4)
    assert_same_rows(packages_df.select("records"), [(4,), (4,), (2,)])
    actual_df = read_records(locate_records(packages_df)).select("page_id")
    assert_same_rows(actual_df, [(str(n),) for n in range(10)])


def test_flushes_batch_at_payload_size_limit(monkeypatch):
    monkeypatch.setattr(warc_reader, "_PAYLOAD_BYTES_AT_ONCE", 10)
    rows = ({"payload": b"x" * size} for size in (1, 2, 30, 10, 0, 4))
    batches = warc_reader._to_record_batches(rows, pa.schema({"payload": pa.binary()}))
    assert list(map(len, batches)) == [3, 1, 2]


def test_truncated_record_error_includes_package_name(spark, tmp_path):
    content = make_zip({"archive/a.warc": make_warc_record("a", b"0123456789")[:-9]})
    with pytest.raises(PythonException, match="cut.wacz: A WARC record is cut short"):
        read_package(spark, tmp_path / "cut.wacz", content).collect()
