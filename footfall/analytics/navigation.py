"""Analytics on the site's navigation graph, built from observed page transitions."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import lower_label
from footfall.operators.cleaning import dedup_events, filter_by_type, timed
from footfall.operators.graphs import shortest_distances, solve_linear
from footfall.operators.joins import lookup_join
from footfall.operators.ordered import with_previous
from footfall.operators.sequences import frequent_sequences
from footfall.schema import PAGE_VIEW
from footfall.session import stored_temporarily


def get_navigable_views(raw: DataFrame) -> DataFrame:
    """Return deduplicated page views that have a session id, a URL and a valid timestamp."""
    return timed(dedup_events(filter_by_type(raw, PAGE_VIEW)), "session_id", "page_url")


def with_previous_url(views: DataFrame) -> DataFrame:
    """Add the session's previous URL to each navigable view as ``from_url``; null on entry."""
    steps = views.select("session_id", "timestamp", F.col("page_url").alias("to_url"))
    return with_previous(steps, "from_url", "to_url", ["session_id"], ties=["to_url"])


def _transition_counts(views: DataFrame) -> DataFrame:
    transitions = with_previous_url(views).dropna(subset="from_url")
    return transitions.groupBy("from_url", "to_url").agg(
        F.count("*").alias("transitions")
    )


def _with_transition_share(transitions: DataFrame) -> DataFrame:
    outbound_counts = transitions.groupBy("from_url").agg(
        F.sum("transitions").alias("departures")
    )
    share = F.col("transitions") / F.col("departures")
    return lookup_join(transitions, outbound_counts, ["from_url"]).select(
        *transitions.columns, share.alias("share")
    )


def page_transitions(views: DataFrame) -> DataFrame:
    """Count page-to-page transitions and their ``share`` of the source page's outbound total."""
    return _with_transition_share(_transition_counts(views))


def entry_exit_pages(views: DataFrame) -> DataFrame:
    """Count views, entries, exits and bounces per page."""
    view = F.struct("timestamp", "page_url")
    sessions = views.groupBy("session_id").agg(
        F.min(view)["page_url"].alias("entries"),
        F.max(view)["page_url"].alias("exits"),
        F.when(F.count("*") == 1, F.min(view)["page_url"]).alias("bounces"),
    )
    metrics = ("entries", "exits", "bounces")
    return (
        sessions.unpivot([], list(metrics), "role", "page_url")
        .dropna()
        .unionByName(views.select(F.lit("views").alias("role"), "page_url"))
        .groupBy("page_url")
        .agg(
            *(
                F.count_if(F.col("role") == metric).alias(metric)
                for metric in ("views", *metrics)
            )
        )
        .withColumn("exit_rate", F.col("exits") / F.col("views"))
    )


def frequent_page_sequences(
    views: DataFrame,
    min_support: float = 0.01,
    min_sessions: int = 5,
    max_pages: int = 5,
) -> DataFrame:
    """Return frequent sequences of two or more pages across sessions, allowing gaps."""
    steps = views.select("session_id", "timestamp", F.col("page_url").alias("item"))
    return (
        frequent_sequences(steps, min_support, min_sessions, max_pages)
        .select(
            F.array_join("sequence", " > ").alias("pages"),
            F.size("sequence").alias("page_count"),
            "sessions",
        )
        .filter(F.col("page_count") >= 2)
    )


@contextmanager
def _materialized_page_graph(views: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Temporarily materialize pages and transitions for algorithms that read them repeatedly."""
    page_type = lower_label("page_type")
    pages = views.groupBy(F.col("page_url").alias("node")).agg(
        F.count("*").alias("views"),
        F.bool_or(page_type.eqNullSafe("home")).alias("is_home"),
        F.bool_or(page_type.eqNullSafe("checkout")).alias("is_checkout"),
    )
    # Union nodes and edges so that a single job computes both and evaluates the views only once.
    nodes_and_edges = pages.unionByName(
        _transition_counts(views), allowMissingColumns=True
    )
    with stored_temporarily(nodes_and_edges) as graph:
        yield (
            graph.filter(F.col("node").isNotNull()).select(*pages.columns),
            graph.filter(F.col("node").isNull()).drop(*pages.columns),
        )


def page_rank(
    views: DataFrame, damping: float = 0.85, tolerance: float = 5e-7
) -> DataFrame:
    """Return each page's PageRank ``score``, with edges weighted by transition frequency.

    Dangling nodes redistribute their rank uniformly, just like teleportation. This scales all
    scores by the same factor, so the final normalization accounts for it.
    """
    with _materialized_page_graph(views) as (pages, transitions):
        edges = _with_transition_share(transitions).select(
            F.col("from_url").alias("source"),
            F.col("to_url").alias("node"),
            (damping * F.col("share")).alias("weight"),
        )
        teleport_vector = pages.select("node", F.lit(1.0).alias("value"))
        ranks = solve_linear(teleport_vector, edges, tolerance)
    score = F.col("value") / ranks.agg(F.sum("value")).scalar()
    return ranks.select(F.col("node").alias("page_url"), score.alias("score"))


def checkout_reach_probability(views: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Return the probability of reaching checkout from each page.

    Navigation is modelled as a Markov chain with the observed transition and exit rates. Reloads
    (self-loops) do not affect the outcome, so they are excluded.
    """
    with _materialized_page_graph(views) as (pages, transitions):
        is_reload = F.col("from_url") == F.col("to_url")
        reloads = transitions.filter(is_reload).select(
            F.col("to_url").alias("node"), "transitions"
        )
        outbound_counts = (
            pages.filter(~F.col("is_checkout"))
            .join(reloads, "node", "left")
            .select(
                F.col("node").alias("from_url"),
                (F.col("views") - F.zeroifnull("transitions")).alias("departures"),
            )
        )
        edges = lookup_join(
            transitions.filter(~is_reload), outbound_counts, ["from_url"]
        ).select(
            F.col("to_url").alias("source"),
            F.col("from_url").alias("node"),
            (F.col("transitions") / F.col("departures")).alias("weight"),
        )
        checkout_flags = pages.select(
            "node", F.col("is_checkout").cast("double").alias("value")
        )
        probabilities = solve_linear(checkout_flags, edges, tolerance)
    probability = F.least(F.greatest("value", F.lit(0.0)), F.lit(1.0))
    return probabilities.select(
        F.col("node").alias("page_url"), probability.alias("probability")
    )


def page_depth_from_home(views: DataFrame) -> DataFrame:
    """Return each page's shortest-path distance from a home page, or null if unreachable."""
    with _materialized_page_graph(views) as (pages, transitions):
        initial_distances = pages.selectExpr(
            "node", "if(is_home, 0L, NULL) AS distance"
        )
        edges = transitions.filter(F.col("from_url") != F.col("to_url")).select(
            F.col("from_url").alias("source"),
            F.col("to_url").alias("node"),
            F.lit(1).cast("long").alias("weight"),
        )
        distances = shortest_distances(initial_distances, edges)
    return distances.select(
        F.col("node").alias("page_url"), F.col("distance").cast("int").alias("depth")
    )
