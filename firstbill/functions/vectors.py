"""Column expressions for MLlib vectors that run in the JVM and avoid converting to dense vectors."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_remove,
    coalesce,
    expr,
    greatest,
    lit,
    sqrt,
    transform,
    unwrap_udt,
    when,
    zip_with,
)


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles in a single JVM call, regardless of length."""
    return expr("array(" + ", ".join(f"{float(value)!r}D" for value in values) + ")")


def stored_values(vector: Column) -> Column:
    return unwrap_udt(vector)["values"]


def stored_positions(vector: Column) -> Column:
    """Return the indices corresponding to ``stored_values``. For a dense vector, this is every index."""
    dense_indices = transform(stored_values(vector), lambda _, index: index)
    return coalesce(unwrap_udt(vector)["indices"], dense_indices)


def nonzero_values(vector: Column) -> Column:
    return array_remove(stored_values(vector), 0.0)


def nonzero_positions(vector: Column) -> Column:
    """Return the indices corresponding to ``nonzero_values``. Most vectors store no zeros and skip the filtering."""
    indices = stored_positions(vector)
    values = stored_values(vector)
    nonzero_indices = array_compact(
        zip_with(indices, values, lambda index, value: when(value != 0, index))
    )
    return when(array_contains(values, 0.0), nonzero_indices).otherwise(indices)


def dot(vector: Column, weights: Iterable[float]) -> Column:
    """Compute the dot product with constant weights. Cost scales only with the number of stored values."""
    weight_array = double_array(weights)
    terms = zip_with(
        stored_positions(vector),
        stored_values(vector),
        lambda index, x: weight_array[index] * x,
    )
    return aggregate(terms, lit(0.0), lambda acc, x: acc + x)


def euclidean_distance(vector: Column, point: np.ndarray) -> Column:
    """Compute the Euclidean distance to a fixed point. Cost scales only with the number of stored values."""
    point_values = transform(
        stored_positions(vector), lambda index: double_array(point)[index]
    )

    def sum_squares(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x * x)

    # Match Spark's summation order so that the distance from the point to itself is exactly zero.
    implicit_sq_dist = float(np.cumsum(point * point)[-1]) - sum_squares(point_values)
    stored_sq_dist = sum_squares(
        zip_with(stored_values(vector), point_values, lambda x, y: x - y)
    )
    return sqrt(stored_sq_dist + greatest(implicit_sq_dist, lit(0.0)))
