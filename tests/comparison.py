"""Order-insensitive assertions for comparing DataFrames with each other and with DuckDB results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from hazledger.sources.schemas import DECLARED_COLUMNS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each extract."""
    connection = duckdb.connect()
    for name in DECLARED_COLUMNS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value: object) -> tuple:
    if isinstance(value, tuple):
        return 3, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, value)
    return (0, 0) if value is None else (2, value)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets. Floats use a tolerance because summation order can vary."""
    actual_rows, expected_rows = (
        sorted(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the result of running `sql` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    expected_dtypes = [
        (
            field.name,
            from_arrow_type(field.type, prefer_timestamp_ntz=True).simpleString(),
        )
        for field in expected.schema
    ]
    assert (
        actual.dtypes == expected_dtypes
    ), f"found {actual.dtypes}, expected {expected_dtypes}"
    assert_rows_equal(actual, expected.to_pylist())
