"""Helpers for comparing results with each other and with DuckDB, ignoring row order."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.queries.catalog import sql_definition

TABLES = ("maestro", "ventas", "stock_periodo", "landing_files")

SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        if path.exists():
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def run_reference_sql(query_name: str, data_dir: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(sql_definition(query_name)).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs hold the same multiset of rows, within floating-point tolerance."""
    actual_rows = _sorted(actual)
    expected_rows = _sorted(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    result = connect_duckdb(data_dir).execute(sql)
    duckdb_types = [
        (name, str(sql_type).lower()) for name, sql_type, *_ in result.description
    ]
    assert df.dtypes == [
        (name, SPARK_TYPES.get(sql_type, sql_type)) for name, sql_type in duckdb_types
    ]
    assert_same_rows(df, result.fetchall())


def _sorted(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[str, list[float]]:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(
        collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
        key=sort_key,
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
