"""Deterministic, exact-size samples and splits that are independent of row order and partitioning.

Each row gets a seeded hash of its unique key (the ``lot`` column), and a sample takes the rows with the lowest
hashes, without sorting or shuffling the rows. A radix select over hash prefix counts finds the cutoff hash.
Sampling is then a simple filter, so a recomputed partition selects the same rows.
"""

from collections.abc import Callable, Mapping
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from firstbill.operators.ordering import with_positions

SEED = 42
TEST_FRACTION = 0.3
TRAIN, TEST, UNUSED = "train", "test", "unused"

# Each pass narrows the search by this many bits, and collects at most 2**BITS_PER_PASS rows per class.
BITS_PER_PASS = 12


def lot(key: str, salt: str, seed: int) -> Column:
    """Return a seeded 64-bit hash of the key. Distinct integer keys never collide.

    Different salts give independent hashes.
    """
    return xxhash64(lit(f"{salt}:{seed}"), col(key))


def _count_by_leading_bits(hashes_df: DataFrame, shift: int, *by: str) -> list:
    return hashes_df.groupBy(*by, shiftright("lot", shift)).count().collect()


def _find_nth_smallest(
    hashes_df: DataFrame, rank: int, prefix_counts: Mapping[int, int], shift: int
) -> int:
    """Return the hash at the 1-based ``rank``. ``prefix_counts`` counts hashes by their bits above ``shift``."""
    for prefix, bucket_size in sorted(prefix_counts.items()):
        if rank <= bucket_size:
            break
        rank -= bucket_size
    if shift == 0:
        return prefix
    bucket_df = hashes_df.filter(shiftright("lot", shift) == prefix)
    if bucket_size <= 2**BITS_PER_PASS:
        return sorted(row.lot for row in bucket_df.select("lot").collect())[rank - 1]
    shift = max(shift - BITS_PER_PASS, 0)
    return _find_nth_smallest(
        bucket_df, rank, dict(_count_by_leading_bits(bucket_df, shift)), shift
    )


def _build_bottom_n_predicate(
    hashes_df: DataFrame, count: int, prefix_counts: Mapping[int, int]
) -> Callable[[Column], Column]:
    """Build a predicate that matches the ``count`` lowest hashes."""
    if count in (0, sum(prefix_counts.values())):
        return lambda _: lit(count > 0)
    cutoff = _find_nth_smallest(hashes_df, count, prefix_counts, 64 - BITS_PER_PASS)
    return lambda value: value <= cutoff


def in_balanced_sample(df: DataFrame, key: str, label: str, seed: int = SEED) -> Column:
    """Return a condition that keeps the minority class and undersamples the majority class to the same size."""
    row_hash = lot(key, "balance", seed)
    hashes_df = df.filter(col(label).isin(0, 1)).select(label, row_hash.alias("lot"))
    prefix_counts = {0: {}, 1: {}}
    for value, prefix, bucket_size in _count_by_leading_bits(
        hashes_df, 64 - BITS_PER_PASS, label
    ):
        prefix_counts[value][prefix] = bucket_size
    minority_size = min(
        sum(class_counts.values()) for class_counts in prefix_counts.values()
    )
    payer_filter, defaulter_filter = (
        _build_bottom_n_predicate(
            hashes_df.filter(col(label) == value), minority_size, prefix_counts[value]
        )
        for value in (0, 1)
    )
    return (
        when(col(label) == 0, payer_filter(row_hash))
        .when(col(label) == 1, defaulter_filter(row_hash))
        .otherwise(False)
    )


def assign_train_test_split(
    df: DataFrame, key: str, test_share: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Assign exactly ``test_share`` of the rows (rounded up) to ``test`` and the rest to ``train``."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    row_hash = lot(key, "split", seed)
    hashes_df = df.select(row_hash.alias("lot"))
    prefix_counts = dict(_count_by_leading_bits(hashes_df, 64 - BITS_PER_PASS))
    in_test = _build_bottom_n_predicate(
        hashes_df,
        ceil(Fraction(str(test_share)) * sum(prefix_counts.values())),
        prefix_counts,
    )
    return when(in_test(row_hash), TEST).otherwise(TRAIN)


def assign_modelling_split(
    df: DataFrame,
    key: str,
    label: str,
    balance: bool = True,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> Column:
    """Optionally balance the classes, then split the selected rows. All other rows are marked ``unused``."""
    is_selected = (
        in_balanced_sample(df, key, label, seed) if balance else col(label).isin(0, 1)
    )
    return when(
        is_selected,
        assign_train_test_split(df.filter(is_selected), key, test_share, seed),
    ).otherwise(UNUSED)


def with_folds(df: DataFrame, key: str, label: str, folds: int) -> DataFrame:
    """Add a stratified ``fold`` index by splitting each class into contiguous folds in key order.

    Within a class, fold sizes differ by at most one, and the larger folds come first.
    """
    if folds < 1:
        raise ValueError(f"folds must be positive, not {folds}")
    position = col("position")
    class_size = col("group_size")
    base_size = floor(class_size / folds)
    num_larger_folds = class_size % folds
    fold = when(
        position < num_larger_folds * (base_size + 1), position / (base_size + 1)
    ).otherwise(try_divide(position - num_larger_folds, base_size))
    return with_positions(df, [label], [key]).select(
        *df.columns, floor(fold).cast("int").alias("fold")
    )
