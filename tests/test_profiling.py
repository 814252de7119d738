from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from firstbill.operators import distribution, profiling, sketches
from firstbill.operators.correlation import numeric_correlations
from firstbill.operators.profiling import value_counts
from firstbill.operators.roles import ColumnRoles
from tests.comparison import assert_same_rows, connect_duckdb
from tests.tables import make_dataframe


def counts(spark, *values):
    return value_counts(
        make_dataframe(spark, "x double", [(value,) for value in values]),
        {"x": col("x")},
    )


def test_percentiles_are_interpolated(spark):
    summary_df = distribution.describe_distribution(
        counts(spark, 4, 1, 3, 2, None), ["column_name"], (0, 25, 50, 99.5, 100)
    )
    assert_same_rows(
        summary_df,
        [("x", 4, 1, 2.5, (5 / 3) ** 0.5, 1.0, 1.0, 1.75, 2.5, 3.985, 4.0, 4.0)],
    )


@pytest.mark.parametrize(
    ("values", "deviation"),
    [([0.1] * 3, 0.0), ([7], None), ([None], None), ([1e9 + 1, 1e9 + 2, 1e9 + 3], 1.0)],
)
def test_standard_deviation_edge_cases(spark, values, deviation):
    assert (
        distribution.describe_distribution(counts(spark, *values), ["column_name"], ())
        .first()
        .std
        == deviation
    )


def test_box_plot(spark):
    stats_df = distribution.compute_box_plot_stats(counts(spark, 1, 2, 3, 4, 100, None))
    assert stats_df.collect() == [("x", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 0, 1)]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    assert 0.3 + 1.5 * (0.3 - 0.2) < 0.45
    stats = distribution.compute_box_plot_stats(
        counts(spark, 0.05, 0.2, 0.25, 0.3, 0.45)
    ).first()
    assert (stats.whisker_low, stats.whisker_high, stats.n_below, stats.n_above) == (
        0.05,
        0.45,
        0,
        0,
    )


@pytest.mark.parametrize(
    ("values", "sizes"),
    [
        ([5] * 9, [9]),
        ([0] * 8 + [9], [8, 0, 1]),
        (range(27), [9, 9, 9]),
        ([0, 1, 2, 3, 1000], [4, *[0] * 48, 1]),
        ([None], []),
    ],
)
def test_histogram_bins(spark, values, sizes):
    bins = distribution.histograms(counts(spark, *values)).orderBy("bin_no").collect()
    assert [row.n_values for row in bins] == sizes


def test_tied_modes_are_all_returned(spark):
    modes_df = profiling.compute_modes(counts(spark, 1, 1, 2, 2, 3, None, None))
    assert_same_rows(
        modes_df.select("value", "n", "has_nulls"), [(1.0, 2, True), (2.0, 2, True)]
    )


def test_frequency_denominator_includes_null_rows(spark):
    df = make_dataframe(spark, "x string", [("a",), ("a",), ("b",), (None,)])
    assert_same_rows(
        profiling.frequencies(df, {"x": col("x")}),
        [("x", "a", 2, 50.0), ("x", "b", 1, 25.0)],
    )


def test_integer_downcasting_at_type_boundaries(spark):
    nan, inf = float("nan"), float("inf")
    df = make_dataframe(
        spark,
        "a int, b decimal(18,2), c bigint, d double, e double, f double, g decimal(18,2), h int",
        [
            (-128, Decimal(128), 2**63 - 1, 2.0**63, nan, inf, Decimal("0.50"), None),
            (127, None, 0, 0, 3, 1, 1, None),
        ],
    )
    ranges_df = profiling.profile_integer_ranges(df, df.columns)
    downcast_df = profiling.narrowed(df, ranges_df)
    assert [row.all_whole for row in ranges_df.collect()] == [True] * 5 + [False] * 3
    assert dict(set(downcast_df.dtypes) - set(df.dtypes)) == {
        "a": "tinyint",
        "b": "smallint",
        "e": "tinyint",
    }
    assert downcast_df.collect() == df.replace(nan, None).collect()


def test_roles_can_be_overridden(spark):
    df = make_dataframe(
        spark,
        "key bigint, size int, postcode int, price string, town string",
        [(1, 2, 3, "4,5", "X")],
    )
    roles = ColumnRoles(amounts=("price",), codes=("postcode",), ignored=("key",))
    assert df.select(*roles.measures(df).values()).first() == (2.0, 4.5)
    assert list(roles.categories(df)) == ["postcode", "town"]


def test_correlations_use_pairwise_complete_rows(spark):
    noise = np.random.default_rng(1).normal(size=(3, 600))
    rare_mask = np.arange(600) % 7 == 0
    pdf = pd.DataFrame(
        {
            "base": noise[0],
            "far_from_zero": 1e9 + noise[0] + noise[1],
            "rare": np.where(rare_mask, noise[2] - noise[0], np.nan),
            "constant_with_rare": np.where(rare_mask, 0.1, noise[1] + 1e6),
            "narrow_with_rare": np.where(rare_mask, noise[2], 1e12),
            "empty": np.nan,
        }
    )
    for a, b, n, r in numeric_correlations(
        spark.createDataFrame(pdf).repartition(5)
    ).collect():
        pairs = pdf[[a, b]].dropna()
        expected = (
            pytest.approx(np.corrcoef(pairs[a], pairs[b])[0, 1], abs=1e-7)
            if pairs.nunique().min() > 1
            else None
        )
        assert (n, r) == (len(pairs), expected), (a, b)


def test_sketches_stay_within_error_bounds_after_two_stage_merge(spark, monkeypatch):
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 4)
    n_rows = 3_000_000
    df = spark.range(n_rows, numPartitions=24)
    estimates_df = sketches.estimate_percentiles(
        df, {"x": col("id").cast("double")}, range(1, 100), rank_error=0.001
    )
    for _, percentile, n, estimate in estimates_df.collect():
        assert n == n_rows and estimate / n_rows == pytest.approx(
            percentile / 100, abs=0.001
        )
    assert sketches.estimate_distinct_counts(
        df, ["id"]
    ).first().n_distinct == pytest.approx(n_rows, rel=0.03)


def assert_close_counts(estimated, exact):
    assert len(estimated) == len(exact) > 0
    for (*actual_key, estimated_count), (*expected_key, exact_count) in zip(
        sorted(estimated), sorted(exact)
    ):
        assert (
            actual_key == expected_key
            and abs(estimated_count - exact_count) <= 0.03 * exact_count
        )
