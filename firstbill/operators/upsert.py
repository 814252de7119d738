"""Additive upsert of a batch of counts into a counter table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, zeroifnull

from firstbill.operators.ordering import with_row_numbers


def additive_upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    counter_col: str,
    last_id: int,
) -> DataFrame:
    """Return ``target`` after upserting ``batch``, which must have one row per key.

    Matched rows have ``counter_col`` incremented by the batch's count and their other columns updated from its
    non-null values. Unmatched keys are inserted with sequential ``id`` values after ``last_id``, in key order.
    """
    value_columns = [name for name in batch.columns if name not in keys]
    joined_df = target.join(
        batch.select(*keys, struct(*value_columns).alias("_new")), list(keys), "left"
    )
    updates = {name: coalesce(col("_new")[name], name) for name in value_columns}
    updates[counter_col] = col(counter_col) + zeroifnull(col("_new")[counter_col])

    unmatched_df = batch.join(target.select(*keys).distinct(), list(keys), "left_anti")
    inserts_df = with_row_numbers(unmatched_df, keys, "id").withColumn(
        "id", col("id") + (last_id + 1)
    )
    return (
        joined_df.withColumns(updates)
        .select(target.columns)
        .unionByName(inserts_df.select(target.columns))
    )
