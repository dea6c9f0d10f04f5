"""Helpers for comparing results as multisets of rows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from sealbook.model import TABLES

Row = dict[str, Any]


def collect_rows(df: DataFrame) -> list[Row]:
    return df.toArrow().to_pylist()


def read_table(data_dir: str, name: str) -> list[Row]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def select_columns(rows: Iterable[Row], columns: Sequence[str]) -> list[Row]:
    return [{column: row[column] for column in columns} for row in rows]


def group_rows(rows: Iterable[Row], *columns: str) -> list[tuple[Row, list[Row]]]:
    """Group rows by the given columns into (key, rows) pairs, preserving row order."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return [
        (dict(zip(columns, key, strict=True)), members)
        for key, members in groups.items()
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in (
            *(table.name for table in TABLES),
            "chain_blocks",
            "attestation_feed",
        ):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | Iterable[Row], expected: DataFrame | Iterable[Row]
) -> None:
    """Assert that both inputs are equal as multisets of rows, comparing floats with a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data, key=_sort_key
        )
        for data in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        if row.keys() != expected_row.keys() or not all(
            _is_close(row[c], expected_row[c]) for c in row
        ):
            assert row == expected_row
    assert len(actual_rows) == len(expected_rows)


def _is_close(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _sort_key(row: Row) -> tuple[list[str], list[float]]:
    values = [row[column] for column in sorted(row)]
    exact_values = ["" if isinstance(value, float) else str(value) for value in values]
    return exact_values, [
        float(f"{value:.10e}") for value in values if isinstance(value, float)
    ]
