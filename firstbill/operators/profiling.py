"""Profiling statistics for wide tables. Each report scans the table once, regardless of the column count."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from firstbill.functions.numbers import nan_as_null
from firstbill.operators.frames import (
    COLUMN_NAME,
    unpivot_columns,
    alias_columns,
    aggregate_by_value,
    aggregate_to_rows,
    union_all,
)
from firstbill.sources.tables import create_literal_table

LARGEST_INTEGERS = {
    "tinyint": 2**7 - 1,
    "smallint": 2**15 - 1,
    "int": 2**31 - 1,
    "bigint": 2**63 - 1,
}


def value_counts(
    df: DataFrame, columns: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count ``n`` per group, ``column_name`` and ``value``, including nulls.

    Most statistics are derived from this table. Partial aggregation collapses skewed values before the shuffle.
    Without grouping columns, every column appears in the result even if ``df`` is empty.
    """
    counts = aggregate_by_value(df, columns, {"n": count("*")}, by)
    if by:
        return counts
    zero_counts = create_literal_table(
        df.sparkSession,
        [(name, 0) for name in columns],
        f"{COLUMN_NAME} string, n bigint",
    )
    return union_all([counts, zero_counts])


def summarize_levels(counts: DataFrame) -> DataFrame:
    """Summarize value counts into each column's non-null, null and distinct counts and most frequent level.

    Ties are broken by choosing the smallest level.
    """
    is_not_null = col("value").isNotNull()
    top_level = F.min(when(is_not_null, struct(-col("n"), "value")))
    return counts.groupBy(COLUMN_NAME).agg(
        F.sum(when(is_not_null, col("n")).otherwise(0)).alias("n_filled"),
        F.sum(when(is_not_null, 0).otherwise(col("n"))).alias("n_null"),
        count("value").alias("n_distinct"),
        top_level["value"].alias("top_value"),
        F.max(when(is_not_null, col("n"))).alias("top_count"),
    )


def compute_modes(counts: DataFrame) -> DataFrame:
    """Return all modes of each column in a value-count table, and whether the column has nulls."""
    mode_counts = summarize_levels(counts).select(
        COLUMN_NAME, col("top_count").alias("n"), (col("n_null") > 0).alias("has_nulls")
    )
    # Safe to broadcast: there is one row per column, so the size is bounded by the schema.
    return counts.join(broadcast(mode_counts), [COLUMN_NAME, "n"]).filter(
        col("value").isNotNull()
    )


def frequencies(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Return the count of each non-null level and its percentage of all rows."""
    level_counts = value_counts(df, columns).filter(col("value").isNotNull())
    percentage = try_divide(100 * col("n"), lit(df.count()))
    return level_counts.select(
        COLUMN_NAME, col("value").alias("level"), "n", percentage.alias("pct")
    )


def flag_near_constant_columns(counts: DataFrame, max_percent: float) -> DataFrame:
    """Flag columns whose most frequent value accounts for at least ``max_percent`` of the non-null rows."""
    top_count = zeroifnull("top_count")
    non_null_count = col("n_filled")
    return summarize_levels(counts).select(
        COLUMN_NAME,
        non_null_count,
        top_count.alias("top_count"),
        try_divide(top_count, non_null_count).alias("top_share"),
        (100 * top_count >= lit(Decimal(str(max_percent))) * non_null_count).alias(
            "low_information"
        ),
    )


def count_non_missing(df: DataFrame) -> DataFrame:
    """Return each column's data type, total row count, and count of values that are neither null nor NaN."""
    return aggregate_to_rows(
        df,
        COLUMN_NAME,
        {
            name: {
                "data_type": lit(dtype),
                "n_rows": count("*"),
                "n_filled": count(nan_as_null(df, name)),
            }
            for name, dtype in df.dtypes
        },
    )


def count_by_class(
    df: DataFrame, label: str, conditions: Mapping[str, Column], condition_col: str
) -> DataFrame:
    """Count the payers and defaulters that satisfy each named condition."""
    class_counts = df.groupBy(label).agg(
        *alias_columns(
            {key: count_if(condition) for key, condition in conditions.items()}
        )
    )
    # Add a placeholder row so every condition is reported even when the input is empty.
    padded_counts = union_all(
        [class_counts, create_literal_table(df.sparkSession, [(None,)], f"{label} int")]
    )
    counts = unpivot_columns(
        padded_counts, {key: col(key) for key in conditions}, [label]
    )
    totals = {
        column: zeroifnull(F.sum(when(col(label) == value, col("value"))))
        for column, value in (("n_payers", 0), ("n_defaulters", 1))
    }
    return counts.groupBy(col(COLUMN_NAME).alias(condition_col)).agg(
        *alias_columns(totals)
    )


def compute_default_rates_by_level(
    df: DataFrame, columns: Mapping[str, Column], label: str, null_level: str
) -> DataFrame:
    """Compute the default rate at each level of each column, grouping nulls under ``null_level``."""
    levels = {
        name: coalesce(column, lit(null_level)) for name, column in columns.items()
    }
    aggregations = {"n_rows": count("*"), "n_defaulters": count_if(col(label) == 1)}
    counts = aggregate_by_value(df, levels, aggregations).withColumnRenamed(
        "value", "level"
    )
    return counts.withColumn("default_rate", col("n_defaulters") / col("n_rows"))


def profile_integer_ranges(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each numeric column's range and the narrowest integer type that fits all its values, if any."""

    def build_range_aggregations(name: str) -> dict[str, Column]:
        value = nan_as_null(df, name)
        min_value, max_value = F.min(value), F.max(value)
        # The double 2**63 would cast to bigint without an overflow, so compare the upper bound as a decimal.
        exact_bounds = {
            "low": min_value.try_cast("bigint"),
            "high": max_value.try_cast("decimal(20,0)"),
        }
        all_integral = bool_and(value % 1 == 0)
        return {
            "minimum": min_value.cast("double"),
            "maximum": max_value.cast("double"),
            "all_whole": all_integral,
            **exact_bounds,
        }

    ranges = aggregate_to_rows(
        df, COLUMN_NAME, {name: build_range_aggregations(name) for name in names}
    ).fillna(False, "all_whole")
    candidate_types = [
        when(
            col("all_whole")
            & (col("low") >= -type_max - 1)
            & (col("high") <= type_max),
            dtype,
        )
        for dtype, type_max in LARGEST_INTEGERS.items()
    ]
    return ranges.withColumn(
        "new_type", coalesce(*candidate_types, lit("unchanged"))
    ).drop("low", "high")


def narrowed(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Downcast columns to the types selected by ``profile_integer_ranges``."""
    new_types = dict(
        ranges.filter(col("new_type") != "unchanged")
        .select(COLUMN_NAME, "new_type")
        .collect()
    )
    return df.withColumns(
        {name: nan_as_null(df, name).cast(dtype) for name, dtype in new_types.items()}
    )


def preview(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in the given order, with the total row count as ``n_matching``."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("n_matching", lit(df.count()).cast("bigint"))
    )
