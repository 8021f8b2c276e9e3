"""Compare Spark results with expected rows, ignoring row order and with a floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_glob}')"
            )
        return connection.sql(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the column names, types and rows match the result of the DuckDB query."""
    expected_schema = run_sql(data_dir, f"DESCRIBE {sql}")
    assert actual_df.dtypes == [
        (name, SPARK_TYPES[duckdb_type]) for name, duckdb_type, *_ in expected_schema
    ]
    assert_same_rows(actual_df.collect(), run_sql(data_dir, sql))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(found) and math.isnan(wanted)
        )
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    return found == wanted
