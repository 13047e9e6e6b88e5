"""Assertion helpers for comparing Spark results with DuckDB results and with each other."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the extract."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, optionally selecting only the given columns."""
    return _sorted((result.select(*columns) if columns else result).collect())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates, with a 1e-9 tolerance for floats."""
    actual = _sorted(actual)
    expected = _sorted(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"\n     got {got}\nexpected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that the result has the same schema and rows as the SQL query run in DuckDB."""
    expected = connect_duckdb(source_dir).sql(sql)
    spark_types = [
        SPARK_TYPES.get(name, name)
        for name in (str(duckdb_type).lower() for duckdb_type in expected.types)
    ]
    expected_dtypes = list(zip(expected.columns, spark_types))
    assert (
        result.dtypes == expected_dtypes
    ), f"\n     got {result.dtypes}\nexpected {expected_dtypes}"
    assert_same_rows(result.collect(), expected.fetchall())


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sorted(rows) -> list[tuple]:
    def sort_key(row: tuple):
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            round(value, 6) if isinstance(value, float) else -math.inf for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)
