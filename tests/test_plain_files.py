"""Tests that jobs on plain-file directories lose no files or lines. Invalid lines are synthetic."""

import json
import random
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from footfall.jobs import ingest, metrics
from footfall.jobs.arrivals import run_notice_fetch
from footfall.operators.validation import validate_files
from footfall.sinks.batches import BatchStore
from footfall.sinks.lake import sink_raw_lines
from footfall.sinks.tables import read_written_tables
from footfall.sources.events import read_jsonl, read_lines
from footfall.sources.json_documents import scan_json_documents
from footfall.sources.lake import read_lake_lines, scan_raw_lake
from footfall.sources.landing import LandingArea
from footfall.sources.tables import landing_area
from footfall.streaming import ingest as stream
from footfall.streaming.runner import StreamTarget
from tests import builders
from tests.builders import (
    time_at,
    event,
    jsonl,
    landed_files,
    notice,
    record,
    write_files,
)
from tests.comparison import assert_same_rows, to_tuples

GOOD = jsonl(event("page_view"))
BAD = b'{"event_type": "cli\n'
REJECTION_REASON = "Line 1: Invalid JSON"
FILES = {
    "a.json": GOOD,
    "empty.json": b"",
    "_b.json": GOOD,
    ".c.json": BAD,
    "_up/d.json": GOOD,
    "1/2/3/4/5/6/é +%20[x].json": GOOD,
}
MARKER_FILES = {"_SUCCESS": b"", "_temporary/0/part-0": BAD, "1/x.json._COPYING_": BAD}
EXPECTED_VERDICTS = [(key, content != BAD) for key, content in FILES.items()]
EXPECTED_COUNTERS = [
    ("InvalidFiles", 1),
    ("FilesProcessed", 5),
    ("BytesProcessed", 4 * len(GOOD)),
]


@pytest.fixture(scope="module", params=["folder", "packed"])
def landing(request, tmp_path_factory) -> LandingArea:
    root = tmp_path_factory.mktemp(request.param)
    if request.param == "folder":
        return LandingArea(write_files(root / "landing", FILES | MARKER_FILES))
    rows = [builders.landed(*file) for file in FILES.items()]
    return landing_area(builders.write_tables(root, landing_files=rows))


def assert_all_files_validated(results_df, counters_df):
    assert_same_rows(results_df.select("object_key", "valid"), EXPECTED_VERDICTS)
    assert_same_rows(counters_df.drop("unit"), EXPECTED_COUNTERS)


def test_arrival_validation_covers_every_file_in_notice(spark, landing, tmp_path):
    sizes_by_key = {
        key.replace("%", "%25").replace("+", "%2B"): len(body)
        for key, body in FILES.items()
    }
    notices = builders.table(
        "arrival_notices",
        [notice(1, *map(record, sizes_by_key, sizes_by_key.values()))],
    )
    written = ingest.run_arrival_validation(
        spark.createDataFrame(notices), landing, str(tmp_path)
    )
    assert_all_files_validated(
        written["manifest"].read(spark), written["counters"].read(spark)
    )
    assert (written["events"].rows, written["failed_records"].rows) == (4, 0)


def test_quarantine_sweep_routes_every_file(spark, landing, tmp_path):
    written = ingest.run_quarantine_sweep(spark, landing, str(tmp_path))
    accepted_df = written["accepted"].read(spark).select("object_key", "content")
    assert (
        dict(to_tuples(accepted_df)) | {".c.json": BAD} == FILES
        and written["quarantine"].rows == 1
    )


def test_streaming_ingest_validates_every_file(spark, landing, tmp_path):
    target = StreamTarget(f"{tmp_path}/output", f"{tmp_path}/progress")
    stream.start_ingest(spark, landing, target, files_per_batch=4).awaitTermination()
    store = BatchStore(spark, target.output_path)
    assert_all_files_validated(
        stream.read_file_outcomes(store), stream.read_counter_totals(store)
    )


def test_pipeline_validates_every_file_and_recovers_from_failure_in_each_stage(
    spark, tmp_path
):
    landing = LandingArea(write_files(tmp_path / "landing", FILES))
    output_path = f"{tmp_path}/out"

    def inject_failure(df, *_, **__):
        return df.select(F.raise_error("lost executor").cast("string"))

    def read_output(name):
        return spark.read.parquet(f"{output_path}/{name}")

    def run_and_collect():
        tables = read_written_tables(
            spark, metrics.run_landing_to_metrics(spark, landing, output_path)
        )
        tables |= {name: read_output(name) for name in ("events", "quarantine")}
        return {name: sorted(to_tuples(df), key=repr) for name, df in tables.items()}

    baseline = run_and_collect()
    for stage in (
        "jobs.ingest.validate_files",
        "operators.ingest.quarantine_files",
        "jobs.metrics.fill_events",
        "analytics.paths.top_paths",
    ):
        with patch(f"footfall.{stage}", inject_failure), pytest.raises(
            Exception, match="lost exec"
        ):
            metrics.run_landing_to_metrics(spark, landing, output_path)
    assert run_and_collect() == baseline and baseline["top_pages"] == [("/home", 10.0)]
    assert_all_files_validated(read_output("verdicts"), read_output("counters"))


def test_fetch_skips_files_between_requested_arrival_times(spark, tmp_path):
    rows = [builders.landed(f"{n}.json", GOOD, n * 1000) for n in range(40_000)]
    packed_landing = landing_area(builders.write_tables(tmp_path, landing_files=rows))
    files = {f"{n}.json": GOOD for n in (7, 8, 39_000)}
    folder_landing = LandingArea(write_files(tmp_path / "landing", files))
    locations = [("landing", "7.json"), ("landing", "39000.json"), ("other", "8.json")]
    requested_df = spark.createDataFrame(locations * 2, ["bucket", "object_key"])
    for landing in (packed_landing, folder_landing):
        assert_same_rows(
            landing.fetch(requested_df).select("bucket", "object_key"), locations[:2]
        )
    plan = (
        packed_landing.fetch(requested_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        plan.count("GreaterThanOrEqual(arrived_at") == 2 and "Exchange hash" not in plan
    )


def test_notice_fetch_reads_files_from_multiple_buckets(spark, tmp_path):
    files = {
        "one/_a é.json": GOOD,
        "one/x.json": BAD,
        "two/x.json": b"",
        "secret.json": GOOD,
    }
    buckets_root = write_files(tmp_path / "buckets", files)
    locations = [
        ("_a+%C3%A9.json", "one"),
        ("x.json", "one"),
        ("x.json", "two"),
        ("x.json", "gone"),
    ]
    locations += [
        ("../secret.json", "one"),
        ("y" * 300, "one"),
        ("quarantine/x", "one"),
        (5, "one"),
    ]
    payloads = [
        json.dumps({"Records": [record("x.json", "big", "one"), "no record"]}),
        json.dumps({"Records": [record(key, 7, bucket) for key, bucket in locations]}),
        *('{"Records": null}', "{}", '{"Records": [', '{"Records": 1}', None),
    ]
    rows = [(n, time_at(-n), payload) for n, payload in enumerate(payloads)]
    messages_df = spark.createDataFrame(rows, ["delivery_id", "received_at", "message"])
    tables = read_written_tables(
        spark, run_notice_fetch(messages_df, buckets_root, f"{tmp_path}/out")
    )

    assert [row[4:] for row in sorted(to_tuples(tables["outcomes"]))] == [
        ("already_quarantined", None, None),
        ("malformed", None, None),
        ("accepted", None, None),
        ("quarantined", REJECTION_REASON, len(BAD)),
        ("accepted", None, None),
        *[("missing", None, None)] * 3,
        ("skipped", None, None),
        ("malformed", None, None),
    ]
    expected_counters = [
        ("InvalidFiles", 1),
        ("FilesProcessed", 2),
        ("BytesProcessed", 14),
    ]
    assert_same_rows(tables["counters"].drop("unit"), expected_counters)
    assert_same_rows(
        tables["unreadable_messages"].select("delivery_id"), [(4,), (5,), (6,)]
    )
    assert (tmp_path / "out/files/one/quarantine/x.json").read_bytes() == BAD
    reason = json.loads(
        (tmp_path / "out/files/one/quarantine-reasons/x.json").read_bytes()
    )
    assert reason == {"validation_error": REJECTION_REASON, "original_key": "x.json"}
    assert all(
        Path(buckets_root, key).read_bytes() == content
        for key, content in files.items()
    )


def test_lake_sink_preserves_lines_and_output_passes_validation(spark, tmp_path):
    valid_lines = [
        json.dumps(event("page_view", extra={"a": None})),
        json.dumps(event("product_view")),
    ]
    input_path = write_files(
        tmp_path / "in",
        {"a.json": jsonl(valid_lines[0]) + BAD, "_b/c": jsonl(valid_lines[1])},
    )
    assert read_jsonl(spark, input_path).count() == 2
    sink_raw_lines(read_lines(spark, input_path), f"{tmp_path}/lake")

    assert (
        sorted(
            line
            for _, line in to_tuples(read_lake_lines(spark, f"{tmp_path}/lake/raw"))
        )
        == valid_lines
    )
    assert to_tuples(read_lines(spark, f"{tmp_path}/lake/unroutable")) == [
        (BAD.decode().strip(),)
    ]
    files_df = (
        LandingArea(f"{tmp_path}/lake").read(spark).filter("object_key LIKE 'raw/%'")
    )
    assert to_tuples(validate_files(files_df).select("valid")) == [(True,)] * 2
    assert scan_raw_lake(files_df, date(2024, 1, 5), date(2024, 1, 5)).count() == 2


def test_lake_repartition_is_idempotent(spark, tmp_path):
    non_utc_line = (
        json.dumps(event("search", timestamp="2023-12-31T23:00:00-05:00"))[:-1]
        + ".0e0}"
    )
    bad_timestamp_line = json.dumps(event("click", timestamp="n/a"))
    files = {
        "raw/year=2020/May/01/click/a.json": jsonl(
            f" {non_utc_line}\t", bad_timestamp_line, non_utc_line
        )
        + BAD
    }
    landing = LandingArea(write_files(tmp_path / "in", files))
    rejected_df = ingest.run_lake_repartition(spark, landing, f"{tmp_path}/first").read(
        spark
    )
    assert_same_rows(
        rejected_df.select("line", "reason"),
        [
            (bad_timestamp_line, "Unreadable timestamp"),
            (BAD.decode().strip(), "Invalid JSON"),
        ],
    )
    rerun_rejects = ingest.run_lake_repartition(
        spark, LandingArea(f"{tmp_path}/first/raw"), f"{tmp_path}/second"
    )
    assert rerun_rejects.rows == 0
    for lake in ("first", "second"):
        lake_lines = to_tuples(read_lake_lines(spark, f"{tmp_path}/{lake}/raw"))
        assert lake_lines == [("year=2023/December/31/search", non_utc_line)] * 2
    with pytest.raises(FileExistsError):
        ingest.run_lake_repartition(spark, landing, f"{tmp_path}/first")


@pytest.mark.parametrize("job", [metrics.run_wide_metrics, metrics.run_typed_metrics])
def test_metric_jobs_report_and_exclude_corrupt_lines(spark, tmp_path, caplog, job):
    input_path = write_files(tmp_path / "in", {"a.json": GOOD + BAD + b"\n[1]\n"})
    funnel_df = job(spark, input_path, f"{tmp_path}/out")["funnel"].read(spark)
    assert (
        None not in dict(to_tuples(funnel_df))
        and "2 different lines are corrupt" in caplog.text
    )
    corrupt_df = spark.read.parquet(f"{tmp_path}/out/events/corrupt_lines")
    assert_same_rows(corrupt_df, [(BAD.decode().strip(),), ("[1]",)])


def test_chunked_json_scan_matches_whole_file_scan(spark):
    rng = random.Random(5)
    elements = ['{"query": "a,]}\\"[", "price": 1.50}', '{"query": [{"x": "\\\\"}, 2]}']
    elements += ["7", "[{}]"]
    documents = [f" [{' , '.join(rng.choices(elements, k=5))}]\n" for _ in range(150)]
    mutation_offsets = [rng.randrange(len(doc)) for doc in documents[10:]]
    documents[10:] = [
        doc[:n] + rng.choice(["", *',]{"']) + doc[n + 1 :]
        for doc, n in zip(documents[10:], mutation_offsets)
    ]
    documents += [
        "",
        "[]",
        "[{},]",
        "[,{}]",
        "[{}, ,{}]",
        "{},{}",
        "{}\n{}",
        "[{}]]",
        "[{}}",
    ]
    documents += [elements[0], '[{}, {"a": 1, "a": 2}]']
    files_df = landed_files(
        spark, {str(n): doc.encode() for n, doc in enumerate(documents)}
    )
    expected = to_tuples(scan_json_documents(files_df))
    unknown_size_df = files_df.withColumn("size", F.lit(None).cast("long"))
    assert len(expected) > 50
    assert_same_rows(scan_json_documents(unknown_size_df, part_bytes=1), expected)


def test_json_array_over_128_mib_is_fully_read_across_partitions(spark, tmp_path):
    element = json.dumps({"query": "q", "padding": "x" * 100_000}).encode()
    input_path = write_files(
        tmp_path, {"export.json": b"[" + b",".join([element] * 1350) + b"]"}
    )
    df = scan_json_documents(LandingArea(input_path).read(spark))
    rows = to_tuples(df.select("element_no", "query", F.spark_partition_id()))
    assert sorted(row[:2] for row in rows) == [(n, "q") for n in range(1, 1351)]
    assert len({row[2] for row in rows}) > 1
