import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from firstbill.operators.ordering import (
    estimate_range_bounds,
    with_row_numbers,
    with_running_totals,
)
from tests.comparison import assert_same_rows
from tests.tables import make_dataframe


@pytest.mark.parametrize("cuts", [None, [], [-1e18, 5.0, 5.0, 2.0**62]])
def test_running_totals_match_reference_for_any_range_bounds(spark, cuts):
    rng = random.Random(1)
    keys = [*range(-50, 50), *range(2**62, 2**62 + 20)]
    rows = [
        (group, key, rng.randrange(9))
        for group in ("a", None, "b")
        for key in rng.sample(keys, 70)
    ]

    def sum_weights(group, upper_bound=2**63):
        return sum(
            weight
            for row_group, key, weight in rows
            if row_group == group and key < upper_bound
        )

    df = make_dataframe(spark, "g string, key bigint, w int", rows)
    totals_df = with_running_totals(df, ["g"], ["key"], {"w": col("w")}, cuts)
    assert_same_rows(
        totals_df,
        [
            (group, key, w, sum_weights(group, key), sum_weights(group))
            for group, key, w in rows
        ],
    )


def test_range_bounds_balance_skewed_keys(spark):
    keys = [7_000_000_000 + key for key in range(7000)] + [
        10**power for power in range(18)
    ]
    bounds = estimate_range_bounds(
        make_dataframe(spark, "key bigint", [(key,) for key in keys]), "key"
    )
    bucket_sizes = [
        sum(low <= key < high for key in keys)
        for low, high in zip([0, *bounds], bounds)
    ]
    assert max(bucket_sizes) < len(keys) / 5


def test_row_numbers_are_contiguous_across_partitions(spark, configure):
    configure({"adaptive.coalescePartitions.enabled": "false"})
    words = [str(number) for number in range(500)]
    numbered_df = with_row_numbers(
        make_dataframe(spark, "word string", [(word,) for word in words]),
        ["word"],
        "number",
    )
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert_same_rows(
        numbered_df,
        [(word, row_number) for row_number, word in enumerate(sorted(words))],
    )
