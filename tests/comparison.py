"""Helpers for comparing Spark results with DuckDB or pure-Python reference results."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.schema import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, with timestamps as naive UTC and lists as tuples."""

    def normalize(value):
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        return tuple(value) if isinstance(value, list) else value

    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(map(normalize, column.to_pylist()) for column in table.columns)))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two multisets of rows are equal, comparing floats within ``tolerance``."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or _is_close(
            row, expected_row, tolerance
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual, expected)


def run_checks_in_parallel(check: Callable[[str], None], *data_dirs: str) -> None:
    """Run a check on each data directory concurrently; one small query leaves most cores idle."""

    def run_check(data_dir: str) -> None:
        try:
            check(data_dir)
        except Exception as error:
            error.add_note(f"Tables: {data_dir}")
            raise

    with ThreadPoolExecutor() as pool:
        list(pool.map(run_check, data_dirs))


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sorted_rows(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[str, list[float]]:
        masked = [0.0 if isinstance(value, float) else value for value in row]
        return repr(masked), [
            float(f"{value:.7g}") for value in row if isinstance(value, float)
        ]

    return sorted(
        to_tuples(rows) if isinstance(rows, DataFrame | pa.Table) else rows,
        key=sort_key,
    )


def _is_close(actual: tuple, expected: tuple, tolerance: float) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(actual, expected, strict=True)
    )
