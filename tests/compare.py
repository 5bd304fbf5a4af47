"""Helpers for comparing job output with expected rows."""

import json
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return pa.table(connection.sql(query))


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_json_lines(folder: str) -> list[dict]:
    part_files = sorted(Path(folder).glob("part-*"))
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_reprs,
        [float(f"{value:.6e}") for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_match(found: object, expected: object, tolerance: float) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(
            found,
            expected,
            rel_tol=tolerance,
            abs_tol=tolerance if 0 in (found, expected) else 0,
        )
    return found == expected


def assert_same_rows(
    found: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-8,
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within a relative ``tolerance``."""
    found = sorted(
        collect_rows(found) if isinstance(found, DataFrame) else found, key=_sort_key
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for found_row, expected_row in zip(found, expected):
        assert len(found_row) == len(expected_row) and all(
            map(_values_match, found_row, expected_row, [tolerance] * len(found_row))
        ), f"{found_row} != {expected_row}"
    assert len(found) == len(expected), f"{len(found)} rows, expected {len(expected)}"


def assert_same_table(found: DataFrame, expected: pa.Table) -> None:
    assert (
        found.columns == expected.column_names
    ), f"{found.columns} != {expected.column_names}"
    assert_same_rows(found, collect_rows(expected))
