"""Helpers for comparing a query's result with its reference SQL, run in DuckDB."""

import datetime as dt
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Register the tables in `data_dir` as DuckDB views and return the result of `sql`."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(conn.sql(sql))


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, dt.datetime) else value


def _sorted_rows(table: pa.Table) -> list[tuple]:
    float_mask = [pa.types.is_floating(dtype) for dtype in table.schema.types]

    def sort_key(row: tuple) -> tuple:
        non_floats = [
            repr(cell) for cell, is_float in zip(row, float_mask) if not is_float
        ]
        floats = [cell for cell, is_float in zip(row, float_mask) if is_float]
        return non_floats, [
            -math.inf if cell is None or cell != cell else cell for cell in floats
        ]

    rows = zip(*(map(_strip_timezone, column.to_pylist()) for column in table.columns))
    return sorted(rows, key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and order match, and that rows match in any order."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert len(actual) == len(
        expected
    ), f"{data_dir}: {len(actual)} rows, not {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{data_dir}: {actual_row} != {expected_row}"
