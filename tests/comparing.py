"""Helpers for comparing Spark results against DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.sources.datasets import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return connection


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows in a deterministic order, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(_normalize_type(column.type)).to_pylist()
        for column in table.columns
    ]
    return sorted(zip(*columns, strict=True), key=_sort_key)


def collect_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return collect_rows(connection.sql(sql).to_arrow_table())


def get_folder_size(folder: str | Path) -> int:
    return sum(
        path.stat().st_size for path in Path(folder).rglob("*") if path.is_file()
    )


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Doubles use a relative tolerance of 1e-9."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_rows(actual), collect_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    with connect(data_dir) as connection:
        assert_same_rows(actual, connection.sql(sql).to_arrow_table())


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, _normalize_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (type(value).__name__, value) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
