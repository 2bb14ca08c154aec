"""Compare Spark and DuckDB results as multisets of rows."""

import math

import duckdb
import pandas as pd
import pyarrow as pa

from tripflow.plans.statements import with_shared_ctes
from tripflow.sources.tables import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def select(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a SQL query against the tables in ``data_dir``. It may reference the shared CTEs."""
    return connect(data_dir).sql(with_shared_ctes(sql)).df()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert _columns(actual) == _columns(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual.column_names}: {actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in sorted_table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
