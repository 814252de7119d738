"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc_nulls_last,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from firstbill.sources.workspace import Materializer, store

MAX_BROADCAST_BYTES = 2**22
_HASH_RANGE = 2**62


def row_key(
    id_column: Column | str = "doc_id", *content_columns: Column | str
) -> Column:
    """Build a null-safe struct join key. Its content hash distinguishes documents with null or duplicate ids."""
    doc_id = col(id_column) if isinstance(id_column, str) else id_column
    return struct(
        doc_id.alias("doc_id"),
        xxhash64(*(content_columns or ["text"])).alias("content"),
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of distinct keys if its files fit in ``MAX_BROADCAST_BYTES``.

    Larger tables use a shuffle join, where adaptive query execution handles skewed keys.
    """
    size_bytes = int(
        str(materialized_df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    )
    return (
        broadcast(materialized_df)
        if size_bytes <= MAX_BROADCAST_BYTES
        else materialized_df
    )


def bounded_sample(df: DataFrame, max_rows: int, key_column: str) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest key hashes, independent of partitioning.

    The input is prefiltered to slightly more than ``max_rows`` rows, so the sort doesn't grow with the input.
    """
    key_hash = pmod(xxhash64(key_column), _HASH_RANGE)
    fraction = min(1.0, (1.2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash <= int(fraction * _HASH_RANGE))
        .orderBy(key_hash)
        .limit(max_rows)
    )


def with_running_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
    by: Sequence[str] = (),
    keep: Materializer = store,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``sums``.

    Rows are range-partitioned, so large groups are spread across tasks. In each partition, a group gets a leading
    carry row with its total from the preceding partitions. Only the per-partition totals are shuffled to a single task.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned = df.repartitionByRange(num_partitions, *by, *order_by)
    materialized = keep(
        partitioned.withColumns({**sums, "_range": spark_partition_id()})
    )

    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = materialized.groupBy(*by, "_range").agg(
        *(F.sum(name).alias(name) for name in sums)
    )
    carry_rows = totals.withColumns(
        {name: F.sum(name).over(preceding_window) for name in sums}
        | {"_carry": lit(True)}
    )

    partition_window = Window.partitionBy("_range", *by).orderBy(
        desc_nulls_last("_carry"), *order_by
    )
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    combined = materialized.unionByName(
        carry_rows, allowMissingColumns=True
    ).repartitionById(num_partitions, "_range")
    summed = combined.withColumns(
        {name: F.sum(name).over(running_window) for name in sums}
    )
    return summed.filter(col("_carry").isNull()).drop("_range", "_carry")
