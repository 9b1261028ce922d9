"""Helpers for comparing Spark results against DuckDB."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame

from playhead.schemas import LANDED_SCHEMAS

SQL_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp": "TIMESTAMP",
    "timestamp_ntz": "TIMESTAMP",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with the landed tables registered as views."""
    connection = duckdb.connect()
    for name in LANDED_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, converting timezone-aware timestamps to naive UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(
        zip(
            *[map(_normalize_value, values.to_pylist()) for values in table.columns],
            strict=True,
        )
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    cursor = connect_duckdb(data_dir).execute(sql)
    expected_columns = [(name, str(dtype)) for name, dtype, *_ in cursor.description]
    actual_columns = [(name, SQL_TYPES[dtype]) for name, dtype in df.dtypes]
    assert (
        actual_columns == expected_columns
    ), f"got {actual_columns}, expected {expected_columns}"
    assert_same_rows(collect_rows(df), cursor.fetchall())


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]
