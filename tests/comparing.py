"""Helpers for comparing results regardless of row order."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "blob": "binary",
}


def collect_sorted_rows(result) -> list[tuple]:
    """Collect a DataFrame or iterable of rows into tuples, sorted by their non-float values."""
    rows = [
        tuple(row)
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_same_rows(actual, expected) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
    assert len(actual) == len(expected)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(query)
    types = [
        _SPARK_TYPES.get(name, name)
        for name in (str(sql_type).lower() for sql_type in expected.types)
    ]
    assert result.dtypes == list(zip(expected.columns, types))
    assert_same_rows(result, expected.fetchall())
