"""Builders for test events, files and tables."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from footfall.schema import EVENT_FIELDS

START = datetime(2024, 1, 5)

_TEXT = pa.string()
_NUMBER = pa.int64()
_INSTANT = pa.timestamp("us", "UTC")
_LOCATION = pa.struct(
    {
        "bucket": pa.struct({"name": _TEXT}),
        "object": pa.struct({"key": _TEXT, "size": _NUMBER}),
    }
)
SCHEMAS = {
    "event_log": dict.fromkeys(EVENT_FIELDS, _TEXT),
    "event_feed": {
        "receipt_id": _NUMBER,
        "received_at": _INSTANT,
        **dict.fromkeys(("event_type", "user_id", "session_id", "timestamp"), _TEXT),
    },
    "landing_files": {
        "object_key": _TEXT,
        "bucket": _TEXT,
        "size": _NUMBER,
        "arrived_at": _INSTANT,
        "content": pa.binary(),
    },
    "arrival_notices": {
        "delivery_id": _NUMBER,
        "received_at": _INSTANT,
        "records": pa.list_(pa.struct({"s3": _LOCATION})),
    },
    "shoppers": {"user_id": _TEXT, "country": _TEXT},
    "product_catalog": {
        "product_id": _TEXT,
        "product_name": _TEXT,
        "category": _TEXT,
        "price": pa.float64(),
    },
    "purchases": {
        "transaction_id": _TEXT,
        "user_id": _TEXT,
        "product_id": _TEXT,
        "timestamp": _INSTANT,
        "status": _TEXT,
    },
}

_DEFAULTS = {
    "page_view": {
        "page_url": "/home",
        "page_type": "home",
        "time_on_page_seconds": 10,
        "device_type": "mobile",
        "country": "Velmark",
    },
    "click": {
        "element_id": "buy",
        "element_type": "button",
        "page_url": "/home",
        "x_position": 5,
        "y_position": 7,
    },
    "search": {"query": "tent", "results_count": 3},
    "product_view": {
        "product_id": "p1",
        "category": "camping",
        "price": 12.5,
        "time_on_page_seconds": 20,
    },
    "cart_event": {"product_id": "p1", "action": "add"},
}


def time_at(seconds: float) -> datetime:
    """Return the naive UTC timestamp ``seconds`` after :data:`START`."""
    return START + timedelta(seconds=seconds)


def event(kind: str, seconds: float = 0, **overrides) -> dict:
    """Build a valid event of the given type, with optional field overrides."""
    common = {
        "user_id": "ada",
        "session_id": "s1",
        "timestamp": time_at(seconds).isoformat(),
    }
    return {"event_type": kind, **common, **_DEFAULTS[kind], **overrides}


def session_page_views(
    session_id: str | None, urls: Iterable[str], start: float = 0, step: float = 1
) -> list[dict]:
    """Build one page view per URL, using the first URL segment as the page type."""
    return [
        event(
            "page_view",
            start + index * step,
            session_id=session_id,
            page_url=url,
            page_type=url.partition("/")[0],
        )
        for index, url in enumerate(urls)
    ]


def feed_event(
    session_id: str | None, delay: float, received: float = 100, **overrides
) -> dict:
    """Build an event that the collector received ``delay`` seconds after its event time."""
    click = event("click", received - delay, session_id=session_id, **overrides)
    return click | {"received_at": time_at(received)}


def jsonl(*lines: dict | str) -> bytes:
    return "".join(
        f"{json.dumps(x) if isinstance(x, dict) else x}\n" for x in lines
    ).encode()


def landed(key: str, content: bytes, seconds: float = 0) -> dict:
    payload = {"size": len(content), "content": content}
    return {
        "object_key": key,
        "bucket": "landing",
        "arrived_at": time_at(seconds),
        **payload,
    }


def record(
    key: str | None, size: int | None = None, bucket: str | None = "landing"
) -> dict:
    return {"s3": {"bucket": {"name": bucket}, "object": {"key": key, "size": size}}}


def notice(delivery_id: int, *records: dict | None, seconds: float = 0) -> dict:
    return {
        "delivery_id": delivery_id,
        "received_at": time_at(seconds),
        "records": list(records),
    }


def table(name: str, rows: Iterable[dict]) -> pa.Table:
    if name == "event_log":
        rows = ({k: str(v) for k, v in row.items() if v is not None} for row in rows)
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name]))


def raw_events(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(table("event_log", events))


def landed_files(spark: SparkSession, files: Mapping[str, bytes]) -> DataFrame:
    return spark.createDataFrame(
        table("landing_files", (landed(*file) for file in files.items()))
    )


def write_tables(data_dir: Path, **rows: Iterable[dict]) -> str:
    """Write all seven tables as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, rows.get(name, ())), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_files(root_dir: Path, files: Mapping[str, bytes]) -> str:
    for key, content in files.items():
        (root_dir / key).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / key).write_bytes(content)
    return str(root_dir)
