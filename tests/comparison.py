"""Helpers for comparing Spark results with DuckDB results or expected rows, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from txwatch.schemas import ARCHIVE_SCHEMAS, PROCESSING_TIME_COLUMNS


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Load the archive tables in `data_dir` into an in-process DuckDB database."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in ARCHIVE_SCHEMAS:
        connection.from_arrow(pq.read_table(f"{data_dir}/{table_name}.parquet")).create(
            table_name
        )
    return connection


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps converted to naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def collect_records(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts keyed by column name, with timestamps normalized as in `rows`."""
    return [dict(zip(df.columns, row, strict=True)) for row in rows(df)]


def sort_rows(unsorted_rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        (tuple(map(_normalize_value, row)) for row in unsorted_rows), key=_sort_key
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, sql: str, connection: duckdb.DuckDBPyConnection
) -> None:
    """Assert that `df` matches the query. Extra processing-time columns need only be non-null."""
    expected = connection.sql(sql)
    extra_cols = sorted(set(df.columns) - set(expected.columns))
    assert set(extra_cols) <= set(PROCESSING_TIME_COLUMNS)
    actual = rows(df, *expected.columns, *extra_cols)
    num_cols = len(expected.columns)
    assert all(None not in row[num_cols:] for row in actual)
    assert_same_rows((row[:num_cols] for row in actual), expected.fetchall())


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
