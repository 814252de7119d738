"""Pearson correlations across many columns, using pairwise-complete observations.

Hundreds of ``corr`` aggregates overwhelm code generation, and MLlib's correlation matrix does not support nulls.
Instead, each task computes partial moments for every pair with a few matrix products, and Spark merges them.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, signum, sqrt, try_divide, when, zeroifnull
from pyspark.sql.types import NumericType

from firstbill.functions.numbers import finite
from firstbill.operators.frames import alias_columns
from firstbill.operators.roles import columns_of_type
from firstbill.sources.tables import create_literal_table
from firstbill.sources.workspace import ship_package

_MOMENTS = ("n", "mean_a", "mean_b", "squares_a", "squares_b", "products")


def _centred_moments(a: np.ndarray, b: np.ndarray) -> list[float]:
    """Compute one pair's moments in two passes. A constant column's sum of squares is exactly zero."""
    both_valid = ~np.isnan(a + b)
    a, b = a[both_valid], b[both_valid]
    mean_a = a[0] + (a - a[0]).mean()
    mean_b = b[0] + (b - b[0]).mean()
    a, b = a - mean_a, b - mean_b
    return [len(a), mean_a, mean_b, a @ a, b @ b, a @ b]


def _batch_moments(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute moments for the column index pairs ``(a[i], b[i])``. ``values`` has shape (n_columns, n_rows)."""
    is_valid = ~np.isnan(values)
    medians = np.array(
        [
            np.median(column[mask]) if mask.any() else 0.0
            for column, mask in zip(values, is_valid)
        ]
    )
    shifted = np.where(is_valid, values - medians[:, None], 0.0)
    mask = is_valid.astype(float)
    n = mask @ mask.T
    sums = shifted @ mask.T
    raw_sum_sq = (shifted * shifted) @ mask.T
    offsets = sums / np.maximum(n, 1)
    means = medians[:, None] + offsets
    sum_sq = raw_sum_sq - sums * offsets
    comoments = shifted @ shifted.T - sums * offsets.T
    moments = np.array(
        [n[a, b], means[a, b], means[b, a], sum_sq[a, b], sum_sq[b, a], comoments[a, b]]
    )

    # Values far from the column median cause catastrophic cancellation above, so recompute those pairs in two passes.
    is_imprecise = sum_sq < 1e-4 * raw_sum_sq
    for pair_idx in np.flatnonzero(is_imprecise[a, b] | is_imprecise[b, a]):
        moments[:, pair_idx] = _centred_moments(
            values[a[pair_idx]], values[b[pair_idx]]
        )
    return moments


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    n = left[0] + right[0]
    right_weight = right[0] / np.maximum(n, 1)
    delta = right[1:3] - left[1:3]
    means = np.where(left[0] > 0, left[1:3] + delta * right_weight, right[1:3])
    correction = (
        np.array([delta[0] * delta[0], delta[1] * delta[1], delta[0] * delta[1]])
        * left[0]
        * right_weight
    )
    return np.vstack([n, means, left[3:] + right[3:] + correction])


def _partition_moments(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    a, b = np.array([[df.columns.index(name) for name in pair] for pair in pairs]).T

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((len(_MOMENTS), len(a)))
        for batch in batches:
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            moments = _merge_moments(moments, _batch_moments(values, a, b))
        observed_pairs = np.flatnonzero(moments[0])
        yield pa.record_batch(
            [observed_pairs, *moments[:, observed_pairs]], ["pair", *_MOMENTS]
        )

    ship_package(df.sparkSession)
    return df.mapInArrow(
        reduce_partition,
        "pair bigint, " + ", ".join(f"{name} double" for name in _MOMENTS),
    )


def compute_correlations(
    df: DataFrame, columns: Mapping[str, Column], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the count ``n`` and Pearson ``r`` for pairs of double columns. ``r`` is null if either is constant."""
    moments = _partition_moments(df.select(*alias_columns(columns)), pairs)

    # The window stays small: each pair has one row per task, not per input row.
    n, window = col("n"), Window.partitionBy("pair")
    for side in "ab":
        mean = col(f"mean_{side}")
        moments = moments.withColumn(
            f"gap_{side}", mean - F.sum(n * mean).over(window) / F.sum(n).over(window)
        )

    def root_sum_of_squares(side: str) -> Column:
        mean, sum_sq, delta = (
            col(f"{name}_{side}") for name in ("mean", "squares", "gap")
        )
        has_variance = (F.max(sum_sq) > 0) | (F.min(mean) < F.max(mean))
        return when(has_variance, sqrt(F.sum(sum_sq + n * delta * delta)))

    comoment = F.sum(col("products") + n * col("gap_a") * col("gap_b"))
    correlations = moments.groupBy("pair").agg(
        F.sum(n).cast("bigint").alias("n"),
        try_divide(comoment, root_sum_of_squares("a") * root_sum_of_squares("b")).alias(
            "r"
        ),
    )
    pair_names = create_literal_table(
        df.sparkSession,
        [(pair_idx, *pair) for pair_idx, pair in enumerate(pairs)],
        "pair bigint, column_a string, column_b string",
    )
    r = col("r")
    clamped = when(F.abs(r) <= 1, r).when(~isnan(r), signum(r))
    return pair_names.join(correlations, "pair", "left").select(
        "column_a", "column_b", zeroifnull("n").alias("n"), clamped.alias("r")
    )


def numeric_correlations(df: DataFrame) -> DataFrame:
    """Compute the lower triangle of the correlation matrix of all numeric columns, with columns ordered by name."""
    names = sorted(columns_of_type(df, NumericType), reverse=True)
    return compute_correlations(
        df, {name: finite(col(name)) for name in names}, list(combinations(names, 2))
    )
