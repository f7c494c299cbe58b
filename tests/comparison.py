"""Compare Spark results with independently computed expected rows."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

INPUT_TABLES = (
    "metric_requests",
    "metric_payloads",
    "payload_corrections",
    "stored_points",
    "store_tables",
    "trace_spans",
    "span_rules",
    "sensor_readings",
    "reading_lookups",
)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in the directory."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, with timestamps in UTC regardless of the local time zone."""
    columns = (
        column.to_pylist(maps_as_pydicts="strict") for column in df.toArrow().columns
    )
    return [tuple(map(_normalize_value, row)) for row in zip(*columns, strict=True)]


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates and comparing doubles approximately."""
    actual_rows = _sort_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for row, other in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"{row} is not {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        assert df.columns == expected.columns
        assert_rows_equal(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return dict(sorted(value.items())) if isinstance(value, dict) else value


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        (tuple(map(_normalize_value, row)) for row in rows), key=_row_sort_key
    )


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    doubles = [value for value in row if isinstance(value, float)]
    return exact_values, [
        (True, 0.0) if math.isnan(value) else (False, value) for value in doubles
    ]


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other
