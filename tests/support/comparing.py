"""Order-insensitive row comparison, with a float tolerance for differences in summation order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from faultledger.plans.catalog import with_common_ctes
from tests.support.records import TABLE_SCHEMAS

PROCESSING_TIMESTAMP_COLUMNS = ("silver_processed_at", "gold_processed_at")


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order, with timestamps in UTC regardless of the local time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        column.cast(_normalize_timestamp_type(column.type)).to_pylist()
        for column in table.columns
    )
    return list(zip(*columns))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, collect_rows(rows) if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if len(actual_row) != len(expected_row) or not all(
            map(_is_close, actual_row, expected_row)
        ):
            raise AssertionError(f"found {actual_row}\nwanted {expected_row}")
    if len(actual_rows) != len(expected_rows):
        raise AssertionError(
            f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"
        )


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a query in DuckDB, registering the source tables in ``data_dir`` as views."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the result matches the query's schema and rows, ignoring processing timestamp columns."""
    actual = result.drop(*PROCESSING_TIMESTAMP_COLUMNS).toArrow()
    expected = run_sql(sql, data_dir)
    actual_schema, expected_schema = (
        [(field.name, _normalize_timestamp_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    if actual_schema != expected_schema:
        raise AssertionError(f"found columns {actual_schema}\nwanted {expected_schema}")
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def _normalize_timestamp_type(column_type: pa.DataType) -> pa.DataType:
    return (
        pa.timestamp("us", "UTC") if pa.types.is_timestamp(column_type) else column_type
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        str(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def run_sql_with_shared_ctes(sql: str, data_dir: str | Path) -> pd.DataFrame:
    """Run a query that references shared CTEs, such as ``outages``, to get input for a brute-force check."""
    return run_sql(with_common_ctes(sql), data_dir).to_pandas()
