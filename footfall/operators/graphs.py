"""Iterative graph algorithms that run until convergence, with no limit on the number of passes.

State is checkpointed to shared storage after each pass, so losing an executor costs at most one
pass. An edge table has the columns ``source``, ``node`` and ``weight``, and values propagate from
``source`` to ``node``.
"""

import math
from collections.abc import Callable
from contextlib import ExitStack
from itertools import count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from footfall.operators.joins import lookup_join
from footfall.session import (
    checkpointed,
    fixed_plan_session,
    materialize,
    stored_temporarily,
)

# Checkpoints a DataFrame for as long as the algorithm needs it.
CheckpointFn = Callable[[DataFrame], DataFrame]

SOLVER_STEPS_PER_PASS = 12
SEARCH_STEPS_PER_PASS = 6
EDGES_PER_COPY = 1_000_000
EDGES_PER_TASK = 100_000

# Slow convergence suggests long chains of nodes, so each further pass halves their length. The
# solver does this when a pass leaves this fraction of the error, the search after this many passes.
SLOW_SOLVER_RATIO = 0.1
SLOW_SEARCH_PASSES = 3

# Chain shortcutting may add this many edges per pass, or two per node, whichever is greater.
SHORTCUT_BUDGET = 500_000

# Solver columns holding the residual after 0, 1, 2, ... propagation steps.
_STEPS = ("residual", *(f"step_{i + 1}" for i in range(SOLVER_STEPS_PER_PASS)))


def solve_linear(constants: DataFrame, edges: DataFrame, tolerance: float) -> DataFrame:
    """Solve ``x[node] = value[node] + sum(weight * x[source])`` and return ``node, value``.

    ``constants`` must have a ``value`` for every node, and fixed-point iteration must converge.
    Each pass propagates the residual for several steps, then applies the linear combination of
    those steps that minimises the residual (restarted GMRES; Saad and Schultz, 1986). This also
    handles nearly closed cycles, where fixed-point iteration would take millions of steps. The
    solver stops when the residual's Euclidean norm is at most ``tolerance``.

    Only inner nodes, which have both incoming and outgoing edges, are solved iteratively. The rest
    are computed in one final step. All intermediate tables are cleaned up.
    """
    with ExitStack() as temp_tables:

        def checkpoint(df: DataFrame) -> DataFrame:
            return temp_tables.enter_context(stored_temporarily(df))

        edges = checkpoint(edges)
        inner = checkpoint(_inner_nodes(constants, edges))
        initial_state = inner.selectExpr("node", "0D AS value", "inflow AS residual")
        deltas = _iterate(
            initial_state, checkpoint(_inner_edges(inner, edges)), tolerance, checkpoint
        )
        deltas_by_id = deltas.join(inner.filter("copy = 0"), "node").select(
            "id", "value"
        )
        source_values = constants.select("node", "value").union(deltas_by_id)
        inflows = _join_source_state(source_values, edges).selectExpr(
            "node", "weight * value"
        )
        totals = constants.select("node", "value").union(inflows).groupBy("node")
        return materialize(totals.agg(F.sum("value").alias("value")), "solution")


def _inner_nodes(constants: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each inner ``id`` a numeric ``node`` and compute its ``inflow`` from the constants.

    Nodes with a high out-degree are split into ``copies`` consecutively numbered replicas. The
    replicas receive the same inflow and divide the outgoing edges, so no task processes them all.
    """
    in_degree, out_degree = (
        F.count_if(F.col("end") == end) for end in ("node", "source")
    )
    return (
        _join_source_state(constants, edges)
        .unpivot(["weight", "value"], ["source", "node"], "end", "id")
        .groupBy("id")
        .agg(
            F.ceil(out_degree / EDGES_PER_COPY).alias("copies"),
            F.expr("sum(if(end = 'node', weight * value, 0)) AS inflow"),
            in_degree.alias("ways_in"),
        )
        .filter("copies > 0 AND ways_in > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _inner_edges(inner: DataFrame, edges: DataFrame) -> DataFrame:
    """Remap each edge between inner nodes to link one source replica to every target replica."""
    sources = inner.filter("copy = 0").selectExpr(
        "id AS source", "node AS first", "copies"
    )
    out_edges = lookup_join(edges, sources, ["source"]).selectExpr(
        "first + pmod(xxhash64(node), copies) AS source", "node AS id", "weight"
    )
    return lookup_join(out_edges, inner, ["id"]).select("source", "node", "weight")


def _iterate(
    state: DataFrame, edges: DataFrame, tolerance: float, checkpoint: CheckpointFn
) -> DataFrame:
    """Run solver passes until convergence, releasing each checkpoint once the next is written.

    High-degree nodes are already split, so all steps of a pass are planned once and run as one job.
    """
    nodes, best_error = state, math.inf
    writer = fixed_plan_session(
        edges.sparkSession, math.ceil(edges.count() / EDGES_PER_TASK)
    )
    with ExitStack() as last_pass:
        while True:
            with last_pass.pop_all():
                steps = _propagate_residual(state, _with_self_loops(edges, nodes))
                propagated = last_pass.enter_context(
                    stored_temporarily(steps, writer=writer)
                )
            coeffs, error = _fit_step_coefficients(
                _inner_products(propagated), best_error
            )
            terms = [
                (f"{coeff!r}D", *pair) for coeff, pair in zip(coeffs, pairwise(_STEPS))
            ]
            update_sql = " + ".join(f"{coeff} * {step}" for coeff, step, _ in terms)
            reduction_sql = " + ".join(
                f"{coeff} * ({step} - {next_step})" for coeff, step, next_step in terms
            )
            state = propagated.selectExpr(
                "node",
                f"value + ({update_sql}) AS value",
                f"residual - ({reduction_sql}) AS residual",
            )
            if error <= tolerance:
                return checkpoint(state.drop("residual"))
            if error > SLOW_SOLVER_RATIO * best_error:
                state, edges = _substitute_chains(state, edges, checkpoint)
            best_error = min(best_error, error)


def _propagate_residual(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate the residual along the edges, adding one column per step.

    Each step reads the previous one once, so the plan grows linearly. A step's output is
    co-partitioned with the edges for the next join, so each step costs one shuffle.
    """
    carried_columns = [_self_value("value")]
    for step, next_step in pairwise(_STEPS):
        carried_columns.append(_self_value(step))
        messages = edges.join(
            state.withColumnRenamed("node", "source").hint("shuffle_hash"), "source"
        )
        state = messages.groupBy("node").agg(
            *carried_columns, _weighted_sum(step, next_step)
        )
    return state


def _self_value(column: str) -> Column:
    return F.expr(f"max(if(is_own, {column}, null)) AS {column}")


def _weighted_sum(column: str, name: str) -> Column:
    return F.expr(f"sum(weight * {column}) AS {name}")


def _inner_products(propagated: DataFrame) -> np.ndarray:
    """Collect the small Gram matrix of the residual and its per-step differences."""
    vectors = [
        "residual",
        *(f"({next_step} - {step})" for step, next_step in pairwise(_STEPS)),
    ]
    upper = np.triu_indices(len(vectors))
    sum_exprs = (
        f"coalesce(sum({vectors[i]} * {vectors[j]}), 0D)" for i, j in zip(*upper)
    )
    products = np.zeros((len(vectors), len(vectors)))
    products[upper] = products.T[upper] = propagated.selectExpr(*sum_exprs).first()
    return products


def _fit_step_coefficients(
    products: np.ndarray, best_error: float
) -> tuple[list[float], float]:
    """Return the coefficient of each step and an upper bound on the resulting residual norm.

    Falls back to fixed-point iteration unless the least-squares fit clearly improves on earlier
    passes, since the solver could otherwise stall indefinitely.
    """

    def estimate_error(coeffs: np.ndarray) -> float:
        weights = np.append(1.0, coeffs)
        roundoff = np.finfo(float).eps * (
            np.abs(weights) @ np.abs(products) @ np.abs(weights)
        )
        return math.sqrt(abs(weights @ products @ weights) + roundoff)

    norms = np.sqrt(products.diagonal()[1:])
    norms[norms == 0] = 1.0
    cosines = products[1:, 1:] / np.outer(norms, norms)
    fitted = np.linalg.lstsq(cosines, -products[0, 1:] / norms)[0] / norms
    fallback = np.ones_like(fitted)
    coeffs = (
        fitted
        if estimate_error(fitted) < min(estimate_error(fallback), 0.99 * best_error)
        else fallback
    )
    return coeffs.tolist(), estimate_error(coeffs)


def _substitute_chains(
    state: DataFrame, edges: DataFrame, checkpoint: CheckpointFn = checkpointed
) -> tuple[DataFrame, DataFrame]:
    """Substitute low-degree nodes' equations into their dependents (parallel cyclic reduction).

    Any resulting self-loop is eliminated by dividing the node's equation by ``1 - loop``.
    """
    low_degree = checkpoint(_low_degree_nodes(edges, state.select("node", "residual")))
    propagated = _join_source_state(low_degree, edges).selectExpr(
        "node", "weight * residual AS residual"
    )
    composed = _shortcut_edges(edges, low_degree).agg(
        F.expr("sum(weight * coalesce(skipped, 1)) AS weight")
    )
    composed = checkpoint(composed)
    self_loops = composed.filter("source = node").selectExpr("node", "weight AS loop")

    diagonal = 1 - F.zeroifnull(F.sum("loop"))
    state = checkpoint(
        state.unionByName(propagated, allowMissingColumns=True)
        .unionByName(self_loops, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.sum("value").alias("value"),
            (F.sum("residual") / diagonal).alias("residual"),
            diagonal.alias("kept"),
        )
    )
    non_loop_edges = lookup_join(composed.filter("source <> node"), state, ["node"])
    edges = non_loop_edges.selectExpr("source", "node", "weight / kept AS weight")
    return state.drop("kept"), checkpoint(edges)


def shortest_distances(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its weighted shortest-path ``distance`` from any start node.

    ``nodes`` must list every node, with distance 0 for start nodes and null otherwise.
    Unreachable nodes keep a null distance.
    """
    state = nodes.withColumn("improved", F.col("distance").isNotNull())
    min_distance = F.min(F.col("distance") + F.col("weight"))
    improved = ~min_distance.eqNullSafe(
        F.min(F.when(F.col("is_own"), F.col("distance")))
    )
    for pass_number in count(1):
        edges_with_loops = _with_self_loops(edges, nodes)
        for _ in range(SEARCH_STEPS_PER_PASS):
            messages = _join_source_state(state, edges_with_loops).filter(
                "is_own OR improved"
            )
            state = messages.groupBy("node").agg(
                min_distance.alias("distance"), improved.alias("improved")
            )
        state = checkpointed(state)
        if state.filter("improved").isEmpty():
            return state.drop("improved")
        if pass_number >= SLOW_SEARCH_PASSES:
            edges = _bypass_chains(edges, nodes.filter(F.col("distance").isNull()))
            state = state.withColumn("improved", F.col("distance").isNotNull())


def _bypass_chains(edges: DataFrame, candidates: DataFrame) -> DataFrame:
    """Replace edges leaving low-degree ``candidates`` with shortcuts from their predecessors."""
    composed = _shortcut_edges(
        edges, materialize(_low_degree_nodes(edges, candidates), "nodes")
    )
    shortest = composed.agg(F.expr("min(weight + coalesce(skipped, 0)) AS weight"))
    return materialize(shortest.filter("source <> node"), "edges")


def _low_degree_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the ``nodes`` that have an incoming edge and can be bypassed within budget."""
    budget_per_node = max(2, SHORTCUT_BUDGET // max(nodes.count(), 1))
    in_degree, out_degree = (
        F.count_if(F.col("end") == end) for end in ("node", "source")
    )
    eligible_nodes = (
        edges.unpivot([], ["source", "node"], "end", "id")
        .groupBy(F.col("id").alias("node"))
        .agg((out_degree * (in_degree - 1)).alias("added_edges"))
        .filter(F.col("added_edges").between(0, budget_per_node))
    )
    return nodes.join(eligible_nodes, "node", "left_semi")


def _shortcut_edges(edges: DataFrame, nodes: DataFrame) -> GroupedData:
    """Reroute edges leaving ``nodes`` to start at their predecessors, and group by endpoints.

    ``skipped`` holds the weight of the bypassed incoming edge, or null for unchanged edges.
    """
    in_edges = lookup_join(edges, nodes, ["node"], "left_semi").selectExpr(
        "node AS source", "source AS origin", "weight AS skipped"
    )
    extended = lookup_join(edges, in_edges, ["source"], "left")
    return extended.groupBy(F.coalesce("origin", "source").alias("source"), "node")


def _with_self_loops(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add a zero-weight self-loop to each node to carry its state through a step."""
    self_loops = nodes.select(
        F.col("node").alias("source"), "node", F.lit(0).alias("weight")
    )
    return edges.withColumn("is_own", F.lit(False)).unionByName(
        self_loops.withColumn("is_own", F.lit(True))
    )


def _join_source_state(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Join each edge to the state of its source node."""
    return lookup_join(edges, state.withColumnRenamed("node", "source"), ["source"])
