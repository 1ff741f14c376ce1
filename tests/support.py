"""Shared test helpers for locating archives, querying them with DuckDB and comparing results."""

from __future__ import annotations

import math
import os
from datetime import UTC, datetime
from functools import cache
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from aisleflow.definitions import load_sql_definition, expand_includes
from aisleflow.operators.ordered import MIN_BLOCK_ROWS_SETTING

ARCHIVE_TABLES = (
    "raw_sales",
    "raw_inventory",
    "opening_stock",
    "landing_lines",
    "scanner_lines",
    "landing_files",
    "ingest_specs",
)
# Lower the threshold so that even groups of a few rows are treated as too large for one task.
SMALL_BLOCK_CONF = {MIN_BLOCK_ROWS_SETTING: "3"}


def get_archive_path(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@cache
def _connect_duckdb(archive: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ARCHIVE_TABLES:
        path = Path(archive) / f"{table}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def sql(archive: str, query: str) -> pa.Table:
    """Run DuckDB SQL over an archive's tables; ``{{name}}`` expands to the library's SQL definition of that name."""
    return _connect_duckdb(archive).sql(expand_includes(query)).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps normalized to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        (tuple(map(_normalize_value, row)) for row in result), key=_row_sort_key
    )


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that rows are equal as multisets, tolerating floating-point error caused by summation order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def assert_matches_sql(result: DataFrame | pa.Table, archive: str, query: str) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = sql(archive, query)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


def assert_matches_definition(
    result: DataFrame | pa.Table, archive: str, name: str
) -> None:
    assert_matches_sql(result, archive, load_sql_definition(name))


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = tuple(
        "float" if isinstance(value, float) else repr(value) for value in row
    )
    return non_float_key, tuple(
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    )


def _values_equal(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return type(found) is type(wanted) and found == wanted
