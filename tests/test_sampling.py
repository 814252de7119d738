import pytest
from pyspark.sql.functions import desc

from firstbill.operators import sampling
from firstbill.plans import features
from tests.tables import make_dataframe


def make_labelled_df(spark, *class_sizes):
    """Build a DataFrame with ``class_sizes[i]`` rows of label ``i`` and non-contiguous keys."""
    labels = [label for label, size in enumerate(class_sizes) for _ in range(size)]
    return make_dataframe(
        spark,
        "key bigint, label int",
        [(3 * key - 10, label) for key, label in enumerate(labels)],
    )


def balanced(df, seed=42):
    return df.where(sampling.in_balanced_sample(df, "key", "label", seed))


@pytest.mark.parametrize(
    ("sizes", "each"),
    [((900, 70, 5), 70), ((3, 50), 3), ((8, 8), 8), ((9, 0, 9), 0), ((), 0)],
)
def test_balanced_sample_has_equal_class_counts(spark, sizes, each):
    class_counts = dict(
        balanced(make_labelled_df(spark, *sizes)).groupBy("label").count().collect()
    )
    assert class_counts == ({0: each, 1: each} if each else {})


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = make_labelled_df(spark, 500, 50)
    sampled_rows = set(balanced(df).collect())
    assert sampled_rows == set(
        balanced(df.orderBy(desc("key")).repartition(7)).collect()
    )
    assert sampled_rows != set(balanced(df, seed=1).collect())


def test_multi_pass_threshold_search_matches_sort_and_limit(spark, monkeypatch):
    monkeypatch.setattr(sampling, "BITS_PER_PASS", 3)
    df = make_labelled_df(spark, 3000, 777)
    expected_df = (
        df.where("label = 0").orderBy(sampling.lot("key", "balance", 42)).limit(777)
    )
    assert set(balanced(df).where("label = 0").collect()) == set(expected_df.collect())


@pytest.mark.parametrize(
    ("size", "tested"), [(0, 0), (1, 1), (10, 3), (11, 4), (1000, 300)]
)
def test_split_rounds_test_set_size_up(spark, size, tested):
    df = make_labelled_df(spark, size)
    assert (
        df.where(sampling.assign_train_test_split(df, "key") == "test").count()
        == tested
    )


def test_downsampling_and_split_are_uniform_and_independent(spark, large_data):
    sample_df = features.downsample_majority(spark, large_data)
    split_df = features.train_test_split(spark, large_data)
    payers_pdf = (
        sample_df.join(split_df, ["linha", "flg_naopagou"])
        .where("flg_naopagou = 0")
        .toPandas()
    )
    correlations = (
        payers_pdf.assign(role=payers_pdf.role == "test")[["linha", "kept", "role"]]
        .corr()
        .to_numpy()
    )
    assert abs(correlations[[0, 0, 1], [1, 2, 2]]).max() < 3.5 / len(payers_pdf) ** 0.5


def test_larger_folds_come_first(spark):
    folds_df = sampling.with_folds(
        make_labelled_df(spark, 12, 3).repartition(4), "key", "label", 5
    ).orderBy("key")
    assert [row.fold for row in folds_df.collect()] == [
        0,
        0,
        0,
        1,
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        4,
    ] + [0, 1, 2]
