"""Column expressions for bucketing, flags, means and missing values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, isnan, least, lit, when
from pyspark.sql.types import DoubleType, FloatType

YES, NO = "SIM", "NAO"


def finite(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = value.cast("double")
    return when(F.abs(number) < float("inf"), number)


def nan_as_null(df: DataFrame, col_name: str) -> Column:
    """Replace NaN with null in a floating-point column. Columns of other types are returned unchanged."""
    if isinstance(df.schema[col_name].dataType, DoubleType | FloatType):
        return when(~isnan(col_name), col(col_name))
    return col(col_name)


def bucketize(value: Column, edges: Sequence[float]) -> Column:
    """Return the bucket index: the number of edges at or below the value. Lower bounds are inclusive."""
    return sum(((value >= edge).cast("int") for edge in edges), lit(0))


def count_to_flag(count: Column) -> Column:
    """Return ``YES`` if the count is at least 1, otherwise ``NO``. Null maps to ``NO``."""
    return when(count >= 1, YES).otherwise(NO)


def bit_to_flag(bit: Column) -> Column:
    """Return ``NO`` for 0, otherwise ``YES``. Null maps to ``YES`` because a missing check result is not a failure."""
    return when(bit == 0, NO).otherwise(YES)


def mean(value: Column) -> Column:
    """Aggregate to the mean, clamped to [min, max] so that the mean of a constant column is exact."""
    return least(greatest(avg(value), F.min(value)), F.max(value))
