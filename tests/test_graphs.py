"""Tests for graph algorithms against dense linear algebra, on sample data and edge-case graphs."""

import random

import numpy as np
import pytest

from footfall import storage
from footfall.operators import graphs
from footfall.operators.components import connected_components
from footfall.queries import navigation
from footfall.session import fixed_plan_session, get_shared_dir, stored_temporarily
from tests.builders import session_page_views, write_tables
from tests.comparison import (
    assert_same_rows,
    run_checks_in_parallel,
    to_tuples,
    run_sql,
)


def build_dense_graph(data_dir):
    """Return the URLs, view counts, checkout page mask and transition count matrix."""
    sql = f"SELECT page_url, next_url, page_type FROM {navigation.PLACED_VIEWS}"
    rows = to_tuples(run_sql(sql, data_dir))
    index = {url: i for i, url in enumerate({url for url, _, _ in rows})}
    views = np.zeros(len(index))
    is_checkout = np.zeros(len(index), bool)
    transitions = np.zeros((len(index), len(index)))
    for url, next_url, page_type in rows:
        views[index[url]] += 1
        is_checkout[index[url]] |= page_type == "checkout"
        if next_url is not None:
            transitions[index[url], index[next_url]] += 1
    return list(index), views, is_checkout, transitions


@pytest.fixture(scope="module")
def slow_dir(tmp_path_factory):
    """Write slow-converging graphs: directed and bidirectional chains and a nearly closed cycle."""
    events = session_page_views(
        "chain", ["home", *(f"chain/{n}" for n in range(150)), "checkout"]
    )
    events += session_page_views(
        "loop", [*["loop/a", "loop/b"] * 2000, "loop/a", "checkout"]
    )
    listing = [f"listing/{n}" for n in range(200)]
    events += session_page_views(
        "pager", ["home", *listing, *reversed(listing), "checkout"]
    )
    events += session_page_views("quitter", listing[-1:])
    events += session_page_views("leaver", ["loop/b"])
    events += session_page_views(
        "reloader", ["island/a"] * 50 + ["island/b", "island/c", "island/a"]
    )
    return write_tables(tmp_path_factory.mktemp("slow"), event_log=events)


def test_page_rank_matches_stationary_distribution(
    spark, sample_dir, odd_dir, slow_dir
):
    def check(data_dir):
        urls, _, _, transitions = build_dense_graph(data_dir)
        transitions[transitions.sum(axis=1) == 0] = 1
        damped_transitions = 0.85 * transitions / transitions.sum(
            axis=1, keepdims=True
        ) + 0.15 / len(urls)
        expected = dict(zip(urls, np.linalg.matrix_power(damped_transitions, 512)[0]))
        scores = dict(to_tuples(navigation.page_rank(spark, data_dir)))
        assert scores == pytest.approx(expected, rel=1e-6)

    run_checks_in_parallel(check, sample_dir, odd_dir, slow_dir)


def test_checkout_reach_probability_matches_exact_solution(
    spark, sample_dir, odd_dir, slow_dir
):
    def check(data_dir):
        urls, views, is_checkout, transitions = build_dense_graph(data_dir)
        transitions[is_checkout] = 0
        exact = np.linalg.solve(
            np.eye(len(urls)) - transitions / views[:, None], is_checkout
        )
        probabilities = dict(
            to_tuples(navigation.checkout_reach_probability(spark, data_dir))
        )
        assert probabilities == pytest.approx(dict(zip(urls, exact)), abs=1e-7)
        assert all(
            probabilities[url] == 1
            for url, is_target in zip(urls, is_checkout)
            if is_target
        )
        assert all(probabilities[url] == 0 for url in urls if url.startswith("island"))

    run_checks_in_parallel(check, sample_dir, odd_dir, slow_dir)


def test_chain_substitution_preserves_solution(spark):
    rng = np.random.default_rng(2)
    weights = rng.random((30, 30)) * (rng.random((30, 30)) < 0.06) / 3
    residuals = rng.random(30)
    edges = [(int(j), int(i), float(weights[i, j])) for i, j in zip(*weights.nonzero())]
    nodes = [(node, 0.0, residual) for node, residual in enumerate(residuals.tolist())]
    expected = np.linalg.solve(np.eye(30) - weights, residuals)

    state_df, edges_df = graphs._substitute_chains(
        spark.createDataFrame(nodes, ["node", "value", "residual"]),
        spark.createDataFrame(edges, ["source", "node", "weight"]),
    )
    coefficients = np.eye(30)
    for source, node, weight in to_tuples(edges_df):
        coefficients[node, source] -= weight
    constants = [residual for _, _, residual in sorted(to_tuples(state_df))]
    assert np.linalg.solve(coefficients, constants) == pytest.approx(expected)


def test_page_depth_has_no_limit(spark, slow_dir):
    depths = dict(to_tuples(navigation.page_depth_from_home(spark, slow_dir)))
    chain = {f"chain/{n}": n + 1 for n in range(150)}
    unreachable = dict.fromkeys(
        ["loop/a", "loop/b", "island/a", "island/b", "island/c"]
    )
    listing = {f"listing/{n}": n + 1 for n in range(200)}
    assert depths == {"home": 0, **chain, **listing, "checkout": 2, **unreachable}


@pytest.mark.parametrize(
    "query", [navigation.page_rank, navigation.checkout_reach_probability]
)
def test_empty_input_returns_no_pages(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_connected_components_on_shuffled_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (5000, 5000),
    ]
    expected = [(node, 0) for node in range(1, 300)]
    expected += [(node, 1000) for node in (*range(1001, 1200), 2000)]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, ["a", "b"])), expected
    )


def test_page_rank_cleans_up_temp_tables_and_is_unchanged_by_hub_splitting(
    spark, odd_dir, monkeypatch
):
    def list_temp_tables():
        return set(storage.glob_paths(spark, f"{get_shared_dir(spark)}/*"))

    tables_before = list_temp_tables()
    baseline_df = navigation.page_rank(spark, odd_dir)
    assert len(list_temp_tables() - tables_before) == 1
    monkeypatch.setattr(graphs, "EDGES_PER_COPY", 2)
    assert_same_rows(navigation.page_rank(spark, odd_dir), baseline_df, 1e-6)


def test_fixed_plan_runs_one_job_and_preserves_caller_config(spark):
    caller_session = spark.newSession()
    sc = spark.sparkContext
    caller_session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    original_conf = caller_session.conf.getAll
    df = caller_session.range(100)
    for divisor in (50, 10, 2):
        df = df.selectExpr(
            f"id % {divisor} AS id", "current_timezone() AS zone"
        ).distinct()

    sc.addJobTag("fixed-plan")
    with stored_temporarily(
        df, writer=fixed_plan_session(caller_session, 3)
    ) as materialized_df:
        sc.removeJobTag("fixed-plan")
        assert_same_rows(
            materialized_df, [(0, "Asia/Kathmandu"), (1, "Asia/Kathmandu")]
        )
    assert len(sc._jsc.sc().statusTracker().getJobIdsForTag("fixed-plan")) == 1
    assert (
        materialized_df.sparkSession is caller_session
        and caller_session.conf.getAll == original_conf
    )
