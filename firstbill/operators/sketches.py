"""Approximate statistics for many columns in one scan, shuffling bounded-size sketches instead of raw values."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
)

from firstbill.functions.vectors import double_array
from firstbill.operators.frames import (
    COLUMN_NAME,
    alias_columns,
    aggregate_to_rows,
    add_missing_keys,
)

# Merge sketches in two stages, so no single task has to merge the sketches from every partition.
TASKS_PER_MERGE = 256


def _build_sketches(
    df: DataFrame,
    columns: Mapping[str, Column],
    sketch: Callable[[Column], Column],
    merge: Callable[[Column], Column],
) -> DataFrame:
    """Return the count ``n`` and the ``sketch`` of each named column's non-null values."""
    values_df = df.select(
        floor(spark_partition_id() / TASKS_PER_MERGE).alias("_tasks"),
        *alias_columns(columns),
    )
    aggregations = {
        name: {"n": count(name), "sketch": sketch(col(name))} for name in columns
    }
    partial_df = aggregate_to_rows(
        values_df.groupBy("_tasks"), COLUMN_NAME, aggregations
    ).filter(col("n") > 0)
    merged_df = partial_df.groupBy(COLUMN_NAME).agg(
        F.sum("n").alias("n"), merge(col("sketch")).alias("sketch")
    )
    return add_missing_keys(merged_df, COLUMN_NAME, columns).fillna(0, "n")


def distinct_sketch(value: Column) -> Column:
    """Aggregate into a HyperLogLog sketch (standard error under 1%). Hashing first ensures empty strings count."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), 14)


def estimate_distinct_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each column's non-null count and approximate distinct count."""
    sketches = _build_sketches(
        df, {name: col(name) for name in names}, distinct_sketch, hll_union_agg
    )
    estimate = least(hll_sketch_estimate("sketch"), "n")
    return sketches.select(
        COLUMN_NAME, col("n").alias("n_filled"), estimate.alias("n_distinct")
    )


def quantiles(
    df: DataFrame,
    columns: Mapping[str, Column],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Return each double column's non-null count ``n`` and approximate ``quantiles`` (null if it has no values).

    The KLL sketch (Karnin, Lang and Liberty, 2016) is sized so that ``rank_error`` is about three times its
    error bound at 99% confidence.
    """
    sketch_size = math.ceil(9 / rank_error)
    if not 8 <= sketch_size < 2**16:
        raise ValueError(f"no sketch size fits a rank error of {rank_error}")
    sketches = _build_sketches(
        df,
        columns,
        lambda value: kll_sketch_agg_double(value, sketch_size),
        lambda sketch: kll_merge_agg_double(sketch, sketch_size),
    )
    estimates = kll_sketch_get_quantile_double("sketch", double_array(probabilities))
    return sketches.select(COLUMN_NAME, "n", estimates.alias("quantiles"))


def estimate_percentiles(
    df: DataFrame,
    columns: Mapping[str, Column],
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Return one row per column and percentile, with its approximate value as ``estimate``."""
    quantiles_df = quantiles(
        df, columns, [percentile / 100 for percentile in percentiles], rank_error
    )
    exploded_df = quantiles_df.select(
        "*", posexplode(lit(list(percentiles))).alias("position", "pct")
    )
    return exploded_df.select(
        COLUMN_NAME, "pct", "n", get("quantiles", col("position")).alias("estimate")
    )
