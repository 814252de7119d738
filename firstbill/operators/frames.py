"""DataFrame reshaping and partitioning utilities shared by several operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    explode,
    inline_outer,
    lit,
    octet_length,
    posexplode_outer,
    struct,
    zeroifnull,
)

from firstbill.sources.tables import create_literal_table

COLUMN_NAME = "column_name"
MAX_BROADCAST_BYTES = 16 * 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _explode_columns(
    df: DataFrame, columns: Mapping[str, Column], keep_cols: Sequence[str]
) -> DataFrame:
    return df.select(
        *keep_cols,
        posexplode_outer(array(*columns.values())).alias("_position", "_value"),
    )


def _column_name(columns: Mapping[str, Column]) -> Column:
    return lit(list(columns))[col("_position")].alias(COLUMN_NAME)


def unpivot_columns(
    df: DataFrame, columns: Mapping[str, Column], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and named expression, with ``keep_cols``, ``column_name`` and ``value``."""
    return _explode_columns(df, columns, keep_cols).select(
        *keep_cols, _column_name(columns), col("_value").alias("value")
    )


def aggregate_by_value(
    df: DataFrame,
    columns: Mapping[str, Column],
    aggregates: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by group, ``column_name`` and ``value`` for any number of columns in a single scan."""
    aggregated = (
        _explode_columns(df, columns, ["*"])
        .groupBy(*by, "_position", "_value")
        .agg(*alias_columns(aggregates))
    )
    return aggregated.select(
        *by, _column_name(columns), col("_value").alias("value"), *aggregates
    )


def with_column_computed_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how many downstream filters reference it.

    With ``withColumn``, the optimizer inlines the expression into every predicate that references the column.
    Generator output is not inlined, and filters on other columns are still pushed down to the scan.
    """
    return df.select("*", explode(array(expression)).alias(name))


def aggregate_to_rows(
    data: DataFrame | GroupedData,
    key_col: str,
    aggregates: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Compute all aggregates in one pass, returning one row per entry of ``aggregates`` (per group, if grouped)."""
    entries = [
        struct(lit(name).alias(key_col), *alias_columns(columns))
        for name, columns in aggregates.items()
    ]
    return data.agg(array(*entries).alias("_entries")).select(inline_outer("_entries"))


def add_missing_keys(report: DataFrame, key_col: str, keys: Iterable[str]) -> DataFrame:
    """Left join the expected ``keys`` to the report, so each missing key gets a row of nulls."""
    return create_literal_table(
        report.sparkSession, zip(keys), f"{key_col} string"
    ).join(report, key_col, "left")


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if a lookup table's estimated size is within ``max_bytes``. Otherwise its joins shuffle."""
    row_bytes = octet_length(concat_ws("", *df.columns)) + 8 * len(df.columns)
    return (
        broadcast(df)
        if df.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= max_bytes
        else df
    )


def spread(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a table read from a few small files across all cores, before expensive per-row work.

    The table is returned unchanged if its scan already provides enough parallelism.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.rdd.getNumPartitions() > parallelism
        or 2 * len(df.inputFiles()) > parallelism
    ):
        return df
    return df.repartition(parallelism, partition_key)
