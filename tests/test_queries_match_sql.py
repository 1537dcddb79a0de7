"""Tests that each query with reference SQL matches the DuckDB result, including data types."""

import pytest

from footfall.queries import catalog, get_reference_sql
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    run_checks_in_parallel,
)

QUERIES_WITH_SQL = {
    name: query for name, query in catalog().items() if get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, odd_dir, sample_dir, empty_dir, name):
    query = QUERIES_WITH_SQL[name]

    def check(data_dir):
        assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)

    run_checks_in_parallel(check, odd_dir, sample_dir, empty_dir)


@pytest.mark.parametrize(
    "other", [[], [("a", 1.0)] * 2, [("a", 1.00001)], [("a", None)], [("", 1.0)]]
)
def test_assert_same_rows_raises_on_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("a", 1.0)], other)
