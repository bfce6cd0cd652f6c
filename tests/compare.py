"""Helpers for comparing Spark results with DuckDB query results."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def fetch_expected_rows(data_dir: str, query: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order. Floats are compared last, as their final digits may differ."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, query: str, ordered: bool = False
) -> None:
    """Assert that column names, types and values match the DuckDB result, with a 1e-9 tolerance for doubles."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(query)
        duckdb_types = [str(dtype).lower() for dtype in relation.types]
        expected_dtypes = [
            (name, SPARK_TYPE_NAMES.get(dtype, dtype))
            for name, dtype in zip(relation.columns, duckdb_types, strict=True)
        ]
        expected = relation.fetchall()
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} != {expected_dtypes}"
    actual = [tuple(row) for row in result_df.collect()]
    if not ordered:
        actual = sort_rows(actual)
        expected = sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert row == expected_row or all(
            map(_close, row, expected_row)
        ), f"{row} != {expected_row}"


def _close(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted
