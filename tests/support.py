"""Shared test helpers for accessing sample tables, querying them with DuckDB, and comparing results."""

import math
import os
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tallyline.execution import create_small_df
from tallyline.schemas import INPUT_TABLES
from tallyline.sources.catalog import table_path
from tallyline.sources.tables import FolderTable

START = datetime(2025, 3, 10, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_df(spark, schema, rows) -> DataFrame:
    """Create a DataFrame from dictionaries, or from tuples in schema order. Missing fields are null."""
    return create_small_df(spark, _as_dicts(schema, rows), schema)


def write_parquet(path, schema, rows) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(_as_dicts(schema, rows), to_arrow_schema(schema)), path
    )


def write_tables(data_dir, **tables) -> str:
    """Write the given rows as input tables under `data_dir` and return its path."""
    for name, rows in tables.items():
        write_parquet(table_path(data_dir, name), INPUT_TABLES[name], rows)
    return str(data_dir)


@cache
def table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def read_folder_table(spark, path: str) -> DataFrame:
    return FolderTable.existing(spark, path).read()


@contextmanager
def session_setting(spark, name: str, value: str):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = table_path(data_dir, name)
            if os.path.exists(path):
                conn.read_parquet(
                    f"{path}/*.parquet" if os.path.isdir(path) else path
                ).create_view(name)
        return pa.table(conn.sql(sql))


def collect_tuples(result) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as tuples, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def assert_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats within `tolerance`."""
    actual = sorted(collect_tuples(actual), key=_sort_key)
    expected = sorted(collect_tuples(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows(result_df, expected)


def get_physical_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def _as_dicts(schema, rows) -> list[dict]:
    return [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0, 0) if value is None else (1, value)


def _close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return _close(list(actual.items()), list(expected.items()), tolerance)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _close(*pair, tolerance) for pair in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
