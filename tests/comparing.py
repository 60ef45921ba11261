"""Helpers for comparing Spark results with DuckDB queries over the same files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from sirenhouse.tables import ALL_TABLES


def connect_duckdb(location: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the export at `location`."""
    connection = duckdb.connect(config={"memory_limit": "4GB"})
    for table in ALL_TABLES:
        path = Path(location, f"{table.name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
    return connection


def query_duckdb(location: str, sql: str) -> list[tuple]:
    with connect_duckdb(location) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(
    result_df: DataFrame, location: str, sql: str, ignored_columns: tuple[str, ...] = ()
) -> None:
    """Assert that column names, order, types and rows match the query result, ignoring row order and `ignored_columns`."""
    with connect_duckdb(location) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.drop(*ignored_columns).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        differences = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_match(row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {row}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    columns_floats_last = sorted(
        table.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    return table.sort_by(
        [(column.name, "ascending") for column in columns_floats_last]
    ).to_pylist()


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
