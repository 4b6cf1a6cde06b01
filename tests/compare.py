"""Helpers for comparing Spark results against DuckDB reference queries."""

import math
import os
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def data_dir(size: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / size)


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``tables_dir``."""
    connection = duckdb.connect()
    for table_path in Path(tables_dir).glob("*.parquet"):
        file_pattern = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.sql(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def canonical(value):
    """Normalize a value to a hashable form in which structs, arrays and NaNs compare equal across both engines."""
    if isinstance(value, dict):
        return tuple(map(canonical, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(canonical, value))
    if isinstance(value, float):
        return "nan" if math.isnan(value) else f"{value:.14g}"
    return value


def assert_same_rows(actual, expected) -> None:
    actual = Counter(map(canonical, actual))
    expected = Counter(map(canonical, expected))
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {str(extra[:2])[:600]}; "
        f"{len(missing)} missing rows, such as {str(missing[:2])[:600]}"
    )


def assert_matches_sql(actual_df: DataFrame, query: str, tables_dir: str) -> None:
    expected = connect(tables_dir).execute(query)
    assert actual_df.columns == [description[0] for description in expected.description]
    assert_same_rows(actual_df.collect(), expected.fetchall())
