"""Helpers for exact, order-insensitive comparison of results against DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    actual_counts, expected_counts = (
        Counter(map(_to_comparable, table.to_pylist())) for table in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (extra[:3], missing[:3]) == (
        [],
        [],
    ), f"{len(extra)} surplus, {len(missing)} missing"


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return str(data_type)


def _to_comparable(value):
    """Convert a value to a hashable form in which NaN equals NaN and 0.0 differs from -0.0."""
    if isinstance(value, dict):
        return tuple(map(_to_comparable, value.values()))
    if isinstance(value, list):
        return tuple(map(_to_comparable, value))
    if isinstance(value, float) and (math.isnan(value) or value == 0):
        return repr(value)
    return value
