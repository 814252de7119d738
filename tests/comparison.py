"""Helpers for comparing a job's output with the result of its DuckDB specification."""

import math
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from firstbill.specifications import load_specification

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return _SPARK_TYPE_NAMES.get(duckdb_type.lower(), duckdb_type.lower())


def _sort_key(row) -> list[str]:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values + [f"{value:.6g}" for value in row if isinstance(value, float)]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _values_match(a, e, tolerance) for a, e in zip(actual, expected)
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two DataFrames or lists contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} were expected"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} where {expected_row} was expected"


def assert_meets_specification(result_df: DataFrame, name: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(load_specification(name))
    expected_schema = [
        (column, _to_spark_type(str(dtype)))
        for column, dtype in zip(expected.columns, expected.types)
    ]
    assert (
        result_df.dtypes == expected_schema
    ), f"{result_df.dtypes} where {expected_schema} was expected"
    assert_same_rows(result_df, expected.fetchall())


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by ranking each positive (defaulter) score against the sorted negative (payer) scores."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    negative_scores = np.sort(scores[labels == 0])
    positive_scores = scores[labels == 1]
    num_below, num_at_or_below = (
        np.searchsorted(negative_scores, positive_scores, side)
        for side in ("left", "right")
    )
    return (num_below + num_at_or_below).sum() / (
        2 * len(negative_scores) * len(positive_scores)
    )


def get_physical_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out
