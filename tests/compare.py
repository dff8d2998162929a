"""Helpers for comparing a job's result with a reference DuckDB query over the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hazeline.sources.tables import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "INTEGER[]": "array<int>",
}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection loaded with a copy of each table in ``data_dir``.

    Tables are loaded through Arrow, because Parquet statistics omit NaN and mislead DuckDB's optimiser.
    """
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.register(f"{name}_file", pq.read_table(path))
            connection.sql(f"CREATE TABLE {name} AS SELECT * FROM {name}_file")
    return connection


def from_pandas(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    """Convert a pandas DataFrame to Spark, mapping NaN to null."""
    return spark.createDataFrame(pa.Table.from_pandas(pdf))


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*[column.to_pylist() for column in df.toArrow().columns], strict=True)
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same columns, types and rows as the query result, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.dtypes == [
            (name, _SPARK_TYPES[str(dtype)]) for name, dtype, *_ in expected.description
        ]
        assert_same_rows(collect_rows(df), expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, tolerating floating-point differences from summation order."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        rows_match = row == expected_row or all(
            _is_close(a, b) for a, b in zip(row, expected_row, strict=True)
        )
        assert rows_match, f"found {row}, expected {expected_row}"


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-13)
    return a == b


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    rounded_floats = [
        f"{value:.7g}" if isinstance(value, float) else "" for value in row
    ]
    return (
        exact_values,
        rounded_floats,
        [value for value in row if isinstance(value, float)],
    )
