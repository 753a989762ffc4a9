"""Helpers for comparing results as multisets of rows, with floating-point tolerance."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from functools import partial
from pathlib import Path

import duckdb
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from placewise.session import run_concurrently

SPARK_JOB_ERRORS = (PySparkException, Py4JJavaError)

FEEDS = [
    "disability_raw",
    "income_raw",
    "health_wide",
    "health_local",
    "education_payloads",
    "education_docs",
    "landed_files",
    "state_list",
]

SPARK_TYPES = {
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
}


def connect(data_dir):
    """Open a DuckDB connection with a view for each feed in ``data_dir``."""
    connection = duckdb.connect()
    for feed in FEEDS:
        path = Path(data_dir) / f"{feed}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(feed)
    return connection


def run_sql(statement, data_dir):
    """Run a SQL statement in DuckDB and return its ``(name, type)`` pairs and rows."""
    with connect(data_dir) as connection:
        result = connection.sql(statement)
        dtypes = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, dtypes, strict=True)), result.fetchall()


def sql_to_pandas(statement, data_dir):
    with connect(data_dir) as connection:
        return connection.sql(statement).df()


def _row_sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        round(value + 1e-7 / 3, 6) for value in row if isinstance(value, float)
    ]


def _values_equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or iterables contain the same rows, ignoring order."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if hasattr(rows, "collect") else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df, statement, data_dir):
    expected_dtypes, expected_rows = run_sql(statement, data_dir)
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} != {expected_dtypes}"
    assert_same_rows(result_df, expected_rows)


def assert_matches_sql_in_dirs(spark, query, statement, data_dirs):
    """Assert that the query matches the SQL statement, checking all directories concurrently."""

    def check_dir(data_dir):
        try:
            assert_matches_sql(query(spark, data_dir), statement, data_dir)
        except AssertionError as error:
            raise AssertionError(f"in {data_dir}: {error}") from None

    run_concurrently(spark, [partial(check_dir, data_dir) for data_dir in data_dirs])


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()
