"""Smoke tests that each CLI subcommand runs and produces output."""

import logging

import pyarrow.parquet as pq
import pytest

from footfall import cli
from tests.builders import (
    event,
    jsonl,
    landed,
    notice,
    feed_event,
    record,
    table,
    write_files,
    write_tables,
)

EVENTS = jsonl(
    *(
        event(event_type, time_on_page_seconds=5)
        for event_type in ("page_view", "product_view")
    )
)


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    files = {"good.json": EVENTS, "bad.json": b"made-up garbage"}
    landing_dir = write_files(input_dir / "landing", files)
    tables_dir = write_tables(
        input_dir,
        event_log=[event("page_view")],
        landing_files=[landed(*file) for file in files.items()],
        arrival_notices=[notice(1, record("good.json"))],
    )
    cli.main(
        [
            "sweep",
            f"{tables_dir}/landing_files.parquet",
            f"{input_dir}/swept",
            "--packed",
        ]
    )
    message = jsonl({"Records": [record("bad.json")]})
    pq.write_to_dataset(table("event_feed", [feed_event("s", 1)]), input_dir / "feed")
    return {
        "feed": f"{input_dir}/feed",
        "events": write_files(input_dir / "events", {"events.json": EVENTS}),
        "landing": landing_dir,
        "notices": f"{tables_dir}/arrival_notices.parquet",
        "messages": write_files(input_dir / "messages", {"today.json": message}),
        "buckets": str(input_dir),
        "shoppers": f"{tables_dir}/shoppers.parquet",
        "quarantine": f"{input_dir}/swept/quarantine",
        "stream": "product-gap",
        "target": "traffic",
        "pattern": "user-segments",
        "cutoff": "2024-01-05",
        "tables": tables_dir,
    }


@pytest.mark.parametrize("command", [c for c in cli.COMMANDS if c is not cli.query])
def test_job_command_writes_output(inputs, tmp_path, caplog, command):
    values = inputs | {
        "output": f"{tmp_path}/output",
        "progress": f"{tmp_path}/progress",
    }
    arguments = [
        values[name] for name in cli.COMMANDS[command] if not name.startswith("--")
    ]
    with caplog.at_level(logging.INFO, "footfall"):
        cli.main([command.__name__.replace("_", "-"), *arguments])
    assert any(
        file.suffix in (".parquet", ".json") for file in tmp_path.glob("output/**/*")
    )
    assert "Wrote" in caplog.text or "Unpacked 1 files" in caplog.text


def test_query_command_prints_result(inputs, capsys):
    cli.main(["query", "top_pages", inputs["tables"]])
    assert "|   /home|    10.0|" in capsys.readouterr().out
