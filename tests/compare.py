"""Helpers for comparing Spark results with expected rows and the library's reference SQL."""

import math
from pathlib import Path

import duckdb

from tillbook import plain_sql

SPARK_TYPE_NAMES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def database(data_dir):
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        parquet_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{parquet_glob}'"
        )
    return connection


def collect_rows(df):
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sorted(rows):
    def sort_key(row):
        non_float_key = [(v is None, v) for v in row if not isinstance(v, float)]
        return repr(non_float_key), [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _same(left, right):
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(df, expected, *, in_order=False):
    """Assert that the DataFrame's rows equal the expected rows, within floating-point tolerance."""
    order_rows = list if in_order else _sorted
    actual = order_rows(collect_rows(df))
    expected = order_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_same, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_dataframes_equal(actual_df, expected_df):
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows_equal(actual_df, collect_rows(expected_df))


def assert_matches_sql(df, sql, data_dir):
    """Assert that column names, types and rows match the result of a DuckDB query."""
    result = database(str(data_dir)).sql(sql)
    types = [str(dtype).lower() for dtype in result.types]
    assert df.dtypes == [
        (c, SPARK_TYPE_NAMES.get(t, t)) for c, t in zip(result.columns, types)
    ]
    assert_rows_equal(df, result.fetchall())


def get_reference_sql(query):
    """Return the reference SQL stored alongside a query function under the same name."""
    return plain_sql.build_statement(query.__module__.split(".")[1], query.__name__)
