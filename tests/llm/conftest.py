"""Fixtures that provide corpus data directories."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    PAGE_SCHEMA,
    generate_text,
)

LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


def _write_tables(data_dir, **tables) -> str:
    for name, schema in {
        "documents": DOCUMENT_SCHEMA,
        "pages": PAGE_SCHEMA,
        "labels": LABEL_SCHEMA,
    }.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        table = pa.Table.from_pylist(rows, schema)
        for extra_column in (
            *CONFLICTING_COLUMN_NAMES,
            *(["toxic"] if name == "documents" else []),
        ):
            table = table.append_column(
                extra_column, pa.array(["own"] * len(rows), pa.string())
            )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def corpus_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    """Edge cases: nulls in all non-ID columns, unusual and very long texts, duplicates and column conflicts."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000),
        generate_text(1, 300),
        generate_text(1, 300).upper(),
    ] * 2
    urls = [
        None,
        "",
        "example.org/es/",
        "HTTP://A.Example.ORG/es/x#y",
        "ftp://x.com/de/?a=://b",
    ]
    return _write_tables(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[
            (7 * n - 20, text, ("en", None, "fr")[n % 3], ("b", "a", None, "É")[n % 4])
            for n, text in enumerate(texts)
        ],
        pages=[(n, urls[n % len(urls)], text) for n, text in enumerate(texts)],
        labels=[(7 * n - 20, None, (0, 1, None)[n % 3]) for n in range(40)],
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return _write_tables(tmp_path_factory.mktemp("empty-corpus"))
