"""Jobs that write sketches and samples of the event log for fast queries and notebook work."""

from pyspark.sql import DataFrame

from footfall.analytics.estimates import daily_user_sketches, sample_sessions
from footfall.sinks.tables import WrittenTable, write_table


def run_user_sketches(raw: DataFrame, output_path: str) -> WrittenTable:
    """Append one user sketch per date and event type in ``raw``, for ``estimate_users``.

    Merging sketches never double-counts users, so late events and reloads are safe to append.
    """
    return write_table(
        daily_user_sketches(raw), f"{output_path}/user_sketches", mode="append"
    )


def run_session_sample(
    raw: DataFrame, output_path: str, fraction: float = 0.1, seed: int = 0
) -> WrittenTable:
    """Sample about ``fraction`` of the sessions and write all their raw events to ``sample``."""
    return write_table(sample_sessions(raw, fraction, seed), f"{output_path}/sample")
