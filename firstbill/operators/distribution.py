"""Percentiles, box plots, histograms and outliers.

Exact statistics are computed from a value-count table (see ``profiling.value_counts``), so the data is scanned
once. Spark's exact ``percentile`` would collect a column's distinct values in one task; here they are ranked
with distributed running totals. The count table is read several times, so callers should materialize it.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from sys import float_info

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from firstbill.operators.frames import COLUMN_NAME, unpivot_columns, alias_columns
from firstbill.operators.ordering import with_running_totals
from firstbill.sources.tables import create_literal_table

WHISKER_IQR_MULTIPLIER = 1.5
MAX_BINS = 50


def _with_cumulative_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    n_non_null = when(col("value").isNotNull(), col("n")).otherwise(0)
    return with_running_totals(
        counts, by, ["value"], {"rows": n_non_null, "sum": col("value") * col("n")}
    )


def _percentile_bounds(percent: float) -> Column:
    """Build an aggregate of a percentile's lower and upper bounding values and its interpolation fraction."""
    numerator, denominator = (Fraction(str(percent)) / 100).as_integer_ratio()
    # Scale ranks by the denominator to keep the arithmetic in integers.
    target_rank = (col("rows_total") - 1) * numerator
    start_rank = col("rows_before") * denominator
    return struct(
        F.max(when(start_rank <= target_rank, col("value"))).alias("lower"),
        F.max(when(start_rank < target_rank + denominator, col("value"))).alias(
            "upper"
        ),
        (F.max(target_rank) % denominator / denominator).alias("fraction"),
    )


def describe_distribution(
    counts: DataFrame, by: Sequence[str], percentiles: Sequence[float]
) -> DataFrame:
    """Compute ``n``, ``n_null``, mean, sample standard deviation, min, percentiles ``pNN`` and max per group.

    Percentiles are interpolated linearly at position p * (n - 1) of the sorted values.
    """
    value = col("value")
    n_non_null = F.max("rows_total")
    mean = try_divide("sum_total", "rows_total")
    is_constant = F.min(value) == F.max(value)
    sum_sq = when(is_constant, 0.0).otherwise(
        F.sum(col("n") * (value - mean) * (value - mean))
    )

    def percentile(percent: float) -> Column:
        bounds = _percentile_bounds(percent)
        return (
            bounds["lower"] + (bounds["upper"] - bounds["lower"]) * bounds["fraction"]
        )

    stats = {
        "n": n_non_null,
        "n_null": F.sum("n") - n_non_null,
        "mean": F.max(mean),
        "std": when(n_non_null > 1, sqrt(sum_sq / (n_non_null - 1))),
        "minimum": F.min(value),
        **{
            f"p{percent:g}".replace(".", "_"): percentile(percent)
            for percent in percentiles
        },
        "maximum": F.max(value),
    }
    return _with_cumulative_counts(counts, by).groupBy(*by).agg(*alias_columns(stats))


def compute_equal_frequency_edges(
    counts: DataFrame, n_bins: int
) -> dict[str, list[float]]:
    """Return the inclusive upper edges of up to ``n_bins`` approximately equal-frequency bins per column."""
    midpoint_quantile = (col("rows_before") + col("n") / 2) / col("rows_total")
    ranked = _with_cumulative_counts(counts, [COLUMN_NAME]).filter(
        col("value").isNotNull()
    )
    edges = ranked.groupBy(COLUMN_NAME, floor(midpoint_quantile * n_bins)).agg(
        F.max("value").alias("edge")
    )
    return dict(
        edges.groupBy(COLUMN_NAME).agg(sort_array(collect_list("edge"))).collect()
    )


def _to_fraction(number: float) -> Fraction:
    return Fraction(repr(number))


def _compute_exact_quartiles(
    counts: DataFrame, by: Sequence[str] = ()
) -> list[tuple[Row, list[Fraction]]]:
    """Return each column's count, range and quartiles as fractions. All-null columns have no quartiles."""
    grouped = _with_cumulative_counts(counts, [*by, COLUMN_NAME]).groupBy(
        *by, COLUMN_NAME
    )
    summaries = grouped.agg(
        F.max("rows_total").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        array(*map(_percentile_bounds, (25, 50, 75))).alias("quartiles"),
    ).collect()

    def interpolate(bounds: Row) -> Fraction:
        lower, upper, fraction = map(_to_fraction, bounds)
        return lower + (upper - lower) * fraction

    return [
        (summary, [interpolate(bounds) for bounds in summary.quartiles if summary.n])
        for summary in summaries
    ]


def compute_iqr_fences(
    counts: DataFrame,
    iqr_multiplier: float = WHISKER_IQR_MULTIPLIER,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute quartiles and outlier fences (``iqr_multiplier`` * IQR beyond Q1 and Q3) per group and column.

    Amounts in cents often fall exactly on a fence, where floating-point error could misclassify them.
    The fences are therefore computed with exact fractions built from the values' decimal representations.
    """
    rows = []
    for summary, quartiles in _compute_exact_quartiles(counts, by):
        stats = [None] * 5
        if quartiles:
            margin = _to_fraction(iqr_multiplier) * (quartiles[2] - quartiles[0])
            low = max(quartiles[0] - margin, -float_info.max)
            high = min(quartiles[2] + margin, float_info.max)
            stats = map(float, [*quartiles, low, high])
        rows.append((*(summary[name] for name in by), summary[COLUMN_NAME], *stats))
    group_ddl = "".join(f"{name} {dict(counts.dtypes)[name]}, " for name in by)
    schema = f"{group_ddl}{COLUMN_NAME} string, q1 double, q2 double, q3 double, low_fence double, high_fence double"
    return create_literal_table(counts.sparkSession, rows, schema)


def with_outlier_side(
    df: DataFrame, column_fences: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join the fences and add ``side``: low or high for values strictly outside them, otherwise null."""
    value = col("value")
    side = when(value < col("low_fence"), "low").when(value > col("high_fence"), "high")
    # Safe to broadcast: the fences table has only one row per column and plotted group.
    return df.join(broadcast(column_fences), [*by, COLUMN_NAME]).withColumn(
        "side", side
    )


def compute_box_plot_stats(
    counts: DataFrame,
    iqr_multiplier: float = WHISKER_IQR_MULTIPLIER,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per group and column.

    The ``by`` columns must be non-null and low-cardinality, such as a segment.
    """
    inlier_value = when(isnull("side"), col("value"))

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    stats = {
        "n": count_where(col("value").isNotNull()),
        **{quartile: F.max(quartile) for quartile in ("q1", "q2", "q3")},
        "whisker_low": least(F.min(inlier_value), F.max("q1")),
        "whisker_high": greatest(F.max(inlier_value), F.max("q3")),
        "n_below": count_where(col("side") == "low"),
        "n_above": count_where(col("side") == "high"),
    }
    return (
        with_outlier_side(counts, compute_iqr_fences(counts, iqr_multiplier, by), by)
        .groupBy(*by, COLUMN_NAME)
        .agg(*alias_columns(stats))
    )


def _compute_bin_count(
    n: int, value_range: Fraction, iqr: Fraction, max_bins: int
) -> int:
    """Choose a bin count with the Freedman-Diaconis rule, cubing both sides to avoid an inexact cube root."""
    if value_range == 0:
        return 1
    if iqr == 0:
        return min(math.isqrt(n), max_bins)
    candidates = (
        n_bins
        for n_bins in range(1, max_bins)
        if (2 * iqr * n_bins) ** 3 >= value_range**3 * n
    )
    return next(candidates, max_bins)


def histograms(counts: DataFrame, max_bins: int = MAX_BINS) -> DataFrame:
    """Compute an equal-width histogram per column, including empty bins. The last bin includes the maximum."""
    bin_specs = []
    for summary, quartiles in _compute_exact_quartiles(counts):
        if quartiles:
            value_range = _to_fraction(summary.high) - _to_fraction(summary.low)
            n_bins = _compute_bin_count(
                summary.n, value_range, quartiles[2] - quartiles[0], max_bins
            )
            bin_specs.append(
                (summary[COLUMN_NAME], summary.low, float(value_range), n_bins)
            )
    specs_df = create_literal_table(
        counts.sparkSession,
        bin_specs,
        f"{COLUMN_NAME} string, low double, spread double, bins int",
    )

    low, value_range, n_bins, bin_no = map(col, ("low", "spread", "bins", "bin_no"))
    bin_index = least(
        floor(try_divide((col("value") - low) * n_bins, value_range)), n_bins - 1
    )
    bin_counts = (
        counts.filter(col("value").isNotNull())
        .join(broadcast(specs_df), COLUMN_NAME)
        .groupBy(COLUMN_NAME, bin_index.cast("int").alias("bin_no"))
        .agg(F.sum("n").alias("n_values"))
    )
    all_bins = specs_df.withColumn("bin_no", explode(sequence(lit(0), n_bins - 1)))
    return all_bins.join(bin_counts, [COLUMN_NAME, "bin_no"], "left").select(
        COLUMN_NAME,
        "bin_no",
        (low + bin_no * value_range / n_bins).alias("bin_low"),
        (low + (bin_no + 1) * value_range / n_bins).alias("bin_high"),
        zeroifnull("n_values").alias("n_values"),
    )


def describe_outliers(
    counts: DataFrame,
    label_col: str,
    percentiles: Sequence[float],
    iqr_multiplier: float,
) -> DataFrame:
    """Summarize each class's outliers from per-class value counts, using fences computed across all classes."""
    pooled_counts = counts.groupBy(COLUMN_NAME, "value").agg(F.sum("n").alias("n"))
    # Set inliers to null rather than dropping them, so they still count towards the class size.
    grouped = with_outlier_side(
        counts, compute_iqr_fences(pooled_counts, iqr_multiplier)
    ).groupBy(
        COLUMN_NAME,
        label_col,
        when(col("side").isNotNull(), col("value")).alias("value"),
    )
    stats = describe_distribution(
        grouped.agg(F.sum("n").alias("n")), [COLUMN_NAME, label_col], percentiles
    )
    outlier_rate = col("n") / (col("n") + col("n_null"))
    return (
        stats.filter(col("n") > 0)
        .withColumn("class_share", outlier_rate)
        .withColumnRenamed("n", "n_outliers")
    )


def find_outliers(
    df: DataFrame,
    measures: Mapping[str, Column],
    keep_cols: Sequence[str],
    column_fences: DataFrame,
) -> DataFrame:
    """Return one row per input row and measure whose value is outside the fences."""
    flagged = with_outlier_side(unpivot_columns(df, measures, keep_cols), column_fences)
    return flagged.filter(col("side").isNotNull()).select(
        COLUMN_NAME, *keep_cols, "value", "side"
    )
