"""Running totals and row numbers within groups of any size.

A plain window processes each group in a single task, which fails on low-cardinality or skewed keys such as a
class label or a peak hour. Here the sort key is bucketed into ranges of roughly equal size. Each task computes
running totals for one range of one group, then adds the totals of the preceding ranges as an offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from firstbill.sources.tables import create_literal_table
from firstbill.sources.workspace import materialize


def estimate_range_bounds(df: DataFrame, key_col: str) -> list[float]:
    """Estimate range bounds for a numeric column, with several ranges per shuffle partition to even out hashing.

    The bounds are approximate, which affects only load balancing, not correctness.
    """
    n_ranges = max(
        64, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    probabilities = [i / n_ranges for i in range(1, n_ranges + 1)]
    return df.select(col(key_col).cast("double")).approxQuantile(
        key_col, probabilities, 0.5 / n_ranges
    )


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    weights: Mapping[str, Column],
    bounds: Sequence[float] | None = None,
) -> DataFrame:
    """Add ``NAME_before`` (sum over the group's preceding rows) and ``NAME_total`` for each named weight.

    Rows must be unique on ``by`` and ``order_by``, and the first ``order_by`` column must be numeric. ``df`` is
    read more than once, so materialize it if it is expensive, or pass range ``bounds`` from a cheaper source.
    """
    bounds = estimate_range_bounds(df, order_by[0]) if bounds is None else bounds
    splits = sorted({float("-inf"), 0.0, *bounds, float("inf")})
    bucketed = Bucketizer(
        splits=splits, inputCol=order_by[0], outputCol="_range", handleInvalid="keep"
    ).transform(df)
    # Use a single struct as the join key so null groups match and the join reuses the window's partitioning.
    keyed = bucketed.withColumn("_slice", struct(*by, "_range")).drop("_range")

    group_window = Window.partitionBy(*(col("_slice")[name] for name in by))
    preceding_ranges = group_window.orderBy("_slice._range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    range_totals = keyed.groupBy("_slice").agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    offsets = range_totals.select(
        "_slice",
        *(
            F.sum(name).over(preceding_ranges).alias(f"_{name}_offset")
            for name in weights
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in weights),
    )
    local_sums = keyed.withColumns(
        {
            f"{name}_before": F.sum(weight).over(preceding_rows)
            for name, weight in weights.items()
        }
    )
    running_totals = {
        f"{name}_before": zeroifnull(f"_{name}_offset") + zeroifnull(f"{name}_before")
        for name in weights
    }
    return (
        local_sums.join(offsets, "_slice")
        .withColumns(running_totals)
        .drop("_slice", *(f"_{name}_offset" for name in weights))
    )


def with_positions(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    bounds: Sequence[float] | None = None,
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``."""
    running_counts = with_running_totals(df, by, order_by, {"rows": lit(1)}, bounds)
    return running_counts.withColumnsRenamed(
        {"rows_before": "position", "rows_total": "group_size"}
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global zero-based row number. The ``order_by`` columns may be of any type.

    The rows are sorted and materialized, then each partition is offset by the row count of the preceding ones.
    """
    id_exprs = {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_exprs))
    offsets, rows_before = [], 0
    for partition_id, first_id, n_rows in sorted(
        sorted_df.groupBy("_part").agg(F.min("_id"), count("*")).collect()
    ):
        offsets.append((partition_id, rows_before - first_id))
        rows_before += n_rows
    offsets_df = broadcast(
        create_literal_table(df.sparkSession, offsets, "_part int, _shift bigint")
    )
    return sorted_df.join(offsets_df, "_part").select(
        *df.columns, (col("_id") + col("_shift")).alias(output_col)
    )


def batch_keys(
    df: DataFrame,
    by: Sequence[str],
    key_col: str,
    batch_size: int,
    bounds: Sequence[float] | None = None,
) -> DataFrame:
    """Split each group's distinct non-null keys, in ascending order, into consecutive batches of ``batch_size``."""
    keys = df.filter(col(key_col).isNotNull()).select(*by, key_col)
    ranked = with_positions(
        keys.distinct(),
        by,
        [key_col],
        estimate_range_bounds(keys, key_col) if bounds is None else bounds,
    )
    return ranked.groupBy(
        *by, floor(col("position") / batch_size).cast("int").alias("batch_no")
    ).agg(
        count("*").cast("int").alias("n_codes"),
        sort_array(collect_list(key_col)).alias("codes"),
    )
