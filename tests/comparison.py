"""Comparing Spark results with DuckDB's and with hand-worked rows, in any row order."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from parcelmood.parallel import map_jobs

Query = Callable[[SparkSession, str], DataFrame]

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def create_duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process database with a view of each table in the folder."""
    connection = duckdb.connect()
    for table in Path(tables_dir).glob("*.parquet"):
        location = table / "*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS FROM read_parquet('{location}')"
        )
    return connection


def assert_matches_sql(result: DataFrame, sql: str, tables_dir: str) -> None:
    """The same column names, types and rows."""
    with create_duckdb_connection(tables_dir) as connection:
        expected = connection.sql(sql)
        columns = [
            (name, _to_spark_type(str(kind)))
            for name, kind in zip(expected.columns, expected.types)
        ]
        assert result.dtypes == columns, f"columns {result.dtypes}, expected {columns}"
        has_floats = any("float" in kind for _, kind in columns)
        assert_same_rows(
            result.collect(), expected.fetchall(), 1e-6 if has_floats else 1e-9
        )


def assert_all_match_sql(
    spark: SparkSession, expected: Mapping[Query, str], tables_dir: str
) -> None:
    """Run the queries side by side, and name every one that differs from its SQL."""

    def difference(query: Query) -> str | None:
        try:
            assert_matches_sql(query(spark, tables_dir), expected[query], tables_dir)
        except AssertionError as mismatch:
            return f"{query.__name__}: {mismatch}"
        return None

    differences = list(filter(None, map_jobs(spark, difference, expected)))
    assert not differences, "\n".join(differences)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert _is_close(got, wanted, tolerance), f"row {got}, expected {wanted}"


def _to_spark_type(name: str) -> str:
    return (
        f"array<{_to_spark_type(name[:-2])}>"
        if name.endswith("[]")
        else _SPARK_TYPES.get(name, name.lower())
    )


def _sort_key(row: tuple) -> list[str]:
    """Exact columns first, so that noise in the last digits of a double cannot reorder rows."""
    exact = [repr(value) for value in row if not isinstance(value, (float, list))]
    return exact + [_blurred(value) for value in row]


def _blurred(value: object) -> str:
    if isinstance(value, list):
        return ",".join(map(_blurred, value))
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _is_close(got: object, wanted: object, tolerance: float) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(
            _is_close(a, b, tolerance) for a, b in zip(got, wanted)
        )
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=tolerance, abs_tol=tolerance)
    return got == wanted
