"""DataFrame assertions that ignore row order and tolerate floating-point error."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TO_SPARK_TYPE = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` has the same column names, column order, types and rows as a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            DUCKDB_TO_SPARK_TYPE.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
        assert (
            df.dtypes == expected_dtypes
        ), f"\n   found {df.dtypes}\nexpected {expected_dtypes}"
        assert_same_rows(df, expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or row lists have the same rows in any order, including duplicates."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert row == expected_row or _is_close(
            row, expected_row
        ), f"\n   found {row}\nexpected {expected_row}"


def r_squared(labels, predictions) -> float:
    """Compute the coefficient of determination from arrays of labels and predictions."""
    return (
        1 - ((labels - predictions) ** 2).sum() / ((labels - labels.mean()) ** 2).sum()
    )


def _sorted_rows(rows) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-floats first, then by floats, offset to keep whole cents away from rounding boundaries."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [
        f"{value + 1.234e-7:.5f}" for value in row if isinstance(value, float)
    ]


def _is_close(found, wanted) -> bool:
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
