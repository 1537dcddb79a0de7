"""CLI with one subcommand per job. Run ``python -m footfall --help`` for the list."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import queries
from footfall.functions.times import HOUR, utc_midnight
from footfall.jobs import (
    arrivals,
    entity_model,
    incremental,
    ingest,
    metrics,
    summaries,
)
from footfall.models.cart_propensity import run_cart_propensity
from footfall.models.dwell_imputation import run_dwell_imputation
from footfall.models.forecast import run_traffic_forecast
from footfall.models.recommendations import run_recommendations
from footfall.models.segments import run_user_segments
from footfall.models.unusual_sessions import run_unusual_sessions
from footfall.session import build_session
from footfall.sinks import files
from footfall.sinks.batches import BatchStore
from footfall.sinks.lake import sink_raw_lines
from footfall.sinks.tables import write_table
from footfall.sources.events import (
    corrupt_lines,
    read_lines,
    read_jsonl_permissive,
    drop_corrupt_lines,
    stream_events,
    stream_feed,
)
from footfall.sources.landing import LandingArea
from footfall.sources.tables import read_table
from footfall.streaming import live_tables
from footfall.streaming.ingest import start_dwell_alerts, start_ingest
from footfall.streaming.runner import StreamTarget, await_termination
from footfall.streaming.timeouts import start_feed_sessions, start_session_timeouts

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]

EVENT_STREAMS = {
    "dedup": live_tables.start_dedup,
    "hourly-traffic": live_tables.start_hourly_traffic,
    "session-state": live_tables.start_session_state,
    "product-gap": live_tables.start_product_gap,
    "view-to-cart": live_tables.start_view_to_cart,
    "trending-products": live_tables.start_trending_products,
    "session-timeouts": start_session_timeouts,
}

# Models trained on the events before a cutoff and evaluated on those after it.
FORECASTING_MODELS = {
    "recommendations": run_recommendations,
    "dwell": run_dwell_imputation,
    "traffic": run_traffic_forecast,
}
DESCRIPTIVE_MODELS = {
    "user-segments": run_user_segments,
    "unusual-sessions": run_unusual_sessions,
}

ARGUMENTS = {
    "events": {"help": "folder of JSON-lines event files"},
    "feed": {"help": "folder of Parquet files with the receipts of a collector"},
    "landing": {"help": "folder in which files land"},
    "notices": {"help": "Parquet table of arrival notices"},
    "messages": {"help": "folder of files with one JSON arrival message per line"},
    "buckets": {"help": "folder that holds a folder per bucket, or s3://"},
    "shoppers": {"help": "Parquet table of users to start from"},
    "quarantine": {"help": "quarantine table that an ingest job wrote"},
    "output": {"help": "folder to write to"},
    "progress": {"help": "folder in which the stream records how far it got"},
    "stream": {"choices": EVENT_STREAMS},
    "target": {"choices": FORECASTING_MODELS},
    "pattern": {"choices": DESCRIPTIVE_MODELS},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "first UTC date that is not learned from",
    },
    "name": {
        "choices": sorted(queries.catalog()),
        "metavar": "name",
        "help": "%(choices)s",
    },
    "tables": {"help": "folder that holds event_log.parquet and the other tables"},
    "--packed": {
        "action": "store_true",
        "help": "landed files are rows of a Parquet table",
    },
    "--run-date": {
        "type": date.fromisoformat,
        "help": "publish aggregates under this date",
    },
    "--dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "publish only these dates",
    },
    "--share": {"type": float, "default": 0.1, "help": "share of sessions to keep"},
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--files-per-batch": {"type": int, "default": 1000, "help": "default: %(default)s"},
    "--late-hours": {
        "type": float,
        "help": "stop waiting for events that are this much behind",
    },
    "--output": {
        "help": "write the result below this folder instead of showing its first rows"
    },
}

COMMANDS: dict[Command, Sequence[str]] = {}


def command(*arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand named after it, with the given :data:`ARGUMENTS`."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = arguments
        return handler

    return register


def _lateness_kwargs(args: Namespace) -> dict[str, timedelta]:
    return {} if args.late_hours is None else {"lateness": args.late_hours * HOUR}


def _load_events(spark: SparkSession, args: Namespace) -> DataFrame:
    records = read_jsonl_permissive(spark, args.events)
    if corrupt_count := corrupt_lines(records).count():
        log.warning(
            "Leaving out %d different corrupt lines of %s", corrupt_count, args.events
        )
    return drop_corrupt_lines(records)


def _build_landing_area(args: Namespace) -> LandingArea:
    return LandingArea(args.landing, args.packed)


def _build_stream_target(args: Namespace) -> StreamTarget:
    return StreamTarget(args.output, args.progress, args.every)


@command("events", "output", "--run-date")
def wide_metrics(spark: SparkSession, args: Namespace) -> None:
    """Clean events as one wide table and publish seven metric tables."""
    metrics.run_wide_metrics(spark, args.events, args.output, args.run_date)


@command("events", "output", "--run-date")
def typed_metrics(spark: SparkSession, args: Namespace) -> None:
    """Clean events type by type and publish six metric tables."""
    metrics.run_typed_metrics(spark, args.events, args.output, args.run_date)


@command("events", "output", "--dates")
def daily_metrics(spark: SparkSession, args: Namespace) -> None:
    """Publish the aggregate metrics per event date."""
    metrics.run_daily_metrics(spark, args.events, args.output, args.dates)


@command("landing", "output", "--packed")
def landing_to_metrics(spark: SparkSession, args: Namespace) -> None:
    """Validate landed files, clean the accepted events and publish seven metric tables."""
    metrics.run_landing_to_metrics(spark, _build_landing_area(args), args.output)


@command("notices", "landing", "output", "--packed")
def validate_arrivals(spark: SparkSession, args: Namespace) -> None:
    """Validate the files in arrival notices, quarantine invalid ones and write a manifest."""
    ingest.run_arrival_validation(
        spark.read.parquet(args.notices), _build_landing_area(args), args.output
    )


@command("messages", "buckets", "output")
def fetch_notices(spark: SparkSession, args: Namespace) -> None:
    """Fetch and validate the files in raw arrival messages; copy invalid ones to quarantine."""
    messages = read_lines(spark, args.messages).select(
        F.monotonically_increasing_id().alias("delivery_id"),
        F.current_timestamp().alias("received_at"),
        F.col("line").alias("message"),
    )
    arrivals.run_notice_fetch(messages, args.buckets, args.output)


@command("landing", "output", "--packed")
def refile_lake(spark: SparkSession, args: Namespace) -> None:
    """Build a new lake from the valid landed lines, partitioned by event date and type."""
    ingest.run_lake_repartition(spark, _build_landing_area(args), args.output)


@command("events", "tables", "output")
def publish_model(spark: SparkSession, args: Namespace) -> None:
    """Publish users, products, sessions, transactions and events, with all references resolved."""
    table_names = ("shoppers", "product_catalog", "purchases")
    master_tables = (read_table(spark, args.tables, name) for name in table_names)
    entity_model.run_entity_model(
        _load_events(spark, args), *master_tables, args.output
    )


@command("landing", "output", "--packed")
def sweep(spark: SparkSession, args: Namespace) -> None:
    """Copy every landed file to the accepted or the quarantine table."""
    ingest.run_quarantine_sweep(spark, _build_landing_area(args), args.output)


@command("landing", "output", "--packed")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the events of valid files as one typed, partitioned table."""
    ingest.run_compaction(spark, _build_landing_area(args), args.output)


@command("landing", "output", "--packed")
def salvage(spark: SparkSession, args: Namespace) -> None:
    """Recover the valid lines from rejected files."""
    ingest.run_quarantine_recovery(spark, _build_landing_area(args), args.output)


@command("quarantine", "output")
def unpack_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Export the quarantine table as plain files, each with its rejection reason."""
    counts = files.unpack_quarantine(spark.read.parquet(args.quarantine), args.output)
    log.info(
        "Unpacked %(written)d files and skipped %(skipped)d with unsafe keys", counts
    )


@command("events", "output")
def write_lake(spark: SparkSession, args: Namespace) -> None:
    """Append JSON lines to the lake unchanged, partitioned by event date and type."""
    sink_raw_lines(read_lines(spark, args.events), args.output)


@command("shoppers", "events", "output")
def upsert_users(spark: SparkSession, args: Namespace) -> None:
    """Merge the users seen in events into the stored user table."""
    store = BatchStore(spark, args.output)
    incremental.seed_users(store, spark.read.parquet(args.shoppers))
    incremental.upsert_users(store, _load_events(spark, args))


@command("landing", "output", "--packed")
def merge_sessions(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the stored sessions table from unprocessed files."""
    incremental.merge_sessions(
        BatchStore(spark, args.output), _build_landing_area(args).read(spark)
    )


@command("events", "output")
def refresh_traffic(spark: SparkSession, args: Namespace) -> None:
    """Add a batch of events to the daily traffic table."""
    store = BatchStore(spark, args.output)
    incremental.refresh_daily_traffic(store, _load_events(spark, args))


@command("events", "output")
def sketch_users(spark: SparkSession, args: Namespace) -> None:
    """Add daily sketches for approximate distinct user counts."""
    summaries.run_user_sketches(_load_events(spark, args), args.output)


@command("events", "output", "--share")
def sample(spark: SparkSession, args: Namespace) -> None:
    """Write a deterministic sample of complete sessions."""
    summaries.run_session_sample(_load_events(spark, args), args.output, args.share)


@command(
    "stream",
    "events",
    "output",
    "progress",
    "--every",
    "--files-per-batch",
    "--late-hours",
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from a stream of event files."""
    events = stream_events(spark, args.events, files_per_batch=args.files_per_batch)
    await_termination(
        EVENT_STREAMS[args.stream](
            events, _build_stream_target(args), **_lateness_kwargs(args)
        )
    )


@command("feed", "output", "progress", "--every", "--files-per-batch", "--late-hours")
def stream_feed_sessions(spark: SparkSession, args: Namespace) -> None:
    """Time out inactive sessions by collector time, and separate out late and misdated events."""
    feed = stream_feed(spark, args.feed, args.files_per_batch)
    await_termination(
        start_feed_sessions(feed, _build_stream_target(args), **_lateness_kwargs(args))
    )


@command("landing", "output", "progress", "--packed", "--every", "--files-per-batch")
def stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Accept or quarantine files as they land."""
    await_termination(
        start_ingest(
            spark,
            _build_landing_area(args),
            _build_stream_target(args),
            args.files_per_batch,
        )
    )


@command(
    "landing",
    "events",
    "output",
    "progress",
    "--packed",
    "--every",
    "--files-per-batch",
)
def stream_dwell_alerts(spark: SparkSession, args: Namespace) -> None:
    """Alert on landed page views whose dwell time is anomalous relative to historical events."""
    history = _load_events(spark, args)
    await_termination(
        start_dwell_alerts(
            history,
            _build_landing_area(args),
            _build_stream_target(args),
            args.files_per_batch,
        )
    )


@command("events", "cutoff", "output")
def cart_propensity(spark: SparkSession, args: Namespace) -> None:
    """Train and save the cart propensity model, and score sessions from the cutoff onward."""
    raw_events = _load_events(spark, args)
    cutoff = utc_midnight(args.cutoff)
    write_table(
        run_cart_propensity(raw_events, cutoff, args.output), f"{args.output}/scores"
    )


@command("target", "events", "cutoff", "output")
def predict(spark: SparkSession, args: Namespace) -> None:
    """Train on the events before the cutoff and write predictions for the period after it."""
    raw_events = _load_events(spark, args)
    cutoff = utc_midnight(args.cutoff)
    write_table(
        FORECASTING_MODELS[args.target](raw_events, cutoff),
        f"{args.output}/{args.target}",
    )


@command("pattern", "events", "output")
def find(spark: SparkSession, args: Namespace) -> None:
    """Find user segments or unusual sessions in the events."""
    result = DESCRIPTIVE_MODELS[args.pattern](_load_events(spark, args))
    write_table(result, f"{args.output}/{args.pattern}")


@command("name", "tables", "--output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on the stored tables."""
    result = queries.catalog()[args.name](spark, args.tables)
    if args.output:
        write_table(result, f"{args.output}/{args.name}")
    else:
        result.show(truncate=80)


def build_parser() -> ArgumentParser:
    """Return the parser for all subcommands."""
    parser = ArgumentParser(
        prog="footfall", description="Clickstream analytics on Apache Spark."
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="command"
    )
    for handler, arguments in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        subcommand = subcommands.add_parser(name, help=summary, description=summary)
        subcommand.set_defaults(run=handler)
        for argument in arguments:
            subcommand.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments, configure logging and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    args.run(build_session(f"footfall {args.command}"), args)
