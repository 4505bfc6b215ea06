"""Compare job output against DuckDB reference results."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from thermotide.plans.catalog import JOBS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_reference_sql(job_name: str) -> str | None:
    """Return the reference SQL defined in the job's module, if any."""
    return getattr(
        sys.modules[JOBS[job_name].__module__], f"{job_name.upper()}_SQL", None
    )


def connect_duckdb(data_dir: str | Path):
    """Open a DuckDB connection with a view for each exported table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    floats = [value for value in row if isinstance(value, float)]
    return non_float_keys, [
        (math.isnan(value), 0 if math.isnan(value) else value) for value in floats
    ]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _normalize_rows(table: pa.Table) -> Iterable[tuple]:
    """Return rows with temporal values as strings, since Python only supports years 1 to 9999."""
    columns = (
        c.cast(pa.string()) if pa.types.is_temporal(c.type) else c
        for c in table.columns
    )
    return zip(*(column.to_pylist() for column in columns), strict=True)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the schema and rows match DuckDB's result over the tables in ``data_dir``."""
    connection = connect_duckdb(data_dir)
    duckdb_schema = connection.sql(f"DESCRIBE ({sql})").fetchall()
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in duckdb_schema
    ]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} != {expected_dtypes}"
    assert_same_rows(
        _normalize_rows(result_df.toArrow()),
        _normalize_rows(pa.table(connection.sql(sql))),
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    neighbours = {node: [] for node in nodes}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids
