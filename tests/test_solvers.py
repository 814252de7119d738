"""Tests that solvers converge and are deterministic for a given dataset and seed."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.feature import VectorAssembler

from firstbill.models.classifiers import Boosting, Forest
from firstbill.models.dataset import Sample
from tests.comparison import pairwise_auc
from tests.samples import ring, sample


def make_categorical_dataset(n_rows, n_levels, seed):
    """Generate unit-variance features (three continuous and a one-hot encoded category) with noisy labels."""
    rng = np.random.default_rng(seed)
    x = np.column_stack(
        [
            rng.normal(size=(n_rows, 3)),
            np.eye(n_levels)[rng.permutation(n_rows) % n_levels],
        ]
    )
    return x / x.std(axis=0), (
        x[:, 0] + x[:, 1] + rng.logistic(size=n_rows) > 0
    ).astype(int)


def make_sparse_sample(spark, x, y):
    dense_sample = sample(spark, x, y)
    df = VectorAssembler(inputCols=["features"], outputCol="sparse").transform(
        dense_sample.rows
    )
    return Sample.store(
        df.drop("features").withColumnRenamed("sparse", "features"), dense_sample.width
    )


def scores(scorer, dataset):
    return [
        row.score
        for row in scorer.score(dataset.rows).orderBy("linha").select("score").collect()
    ]


def compute_hinge_lower_bound(x, y, cost):
    """Return a lower bound on the SVM objective by solving its dual with a primal-dual interior-point method."""
    signs, n_rows = 2.0 * y - 1, len(y)
    kernel = (x * signs[:, None]) @ (x * signs[:, None]).T
    alpha, z_lower, z_upper, intercept = (
        np.full(n_rows, cost / 2),
        np.ones(n_rows),
        np.ones(n_rows),
        0.0,
    )
    while (
        gap := (alpha @ z_lower + (cost - alpha) @ z_upper) / (2 * n_rows)
    ) > 1e-8 * cost or abs(signs @ alpha) > 1e-6:
        slack, mu = cost - alpha, gap / 5
        kkt_matrix = np.block(
            [
                [kernel + np.diag(z_lower / alpha + z_upper / slack), signs[:, None]],
                [signs, np.zeros(1)],
            ]
        )
        rhs = np.append(
            1 - kernel @ alpha - intercept * signs + mu / alpha - mu / slack,
            -signs @ alpha,
        )
        step, (intercept_step,) = np.split(np.linalg.solve(kkt_matrix, rhs), [n_rows])
        steps = (
            step,
            -step,
            (mu - z_lower * step) / alpha - z_lower,
            (mu + z_upper * step) / slack - z_upper,
        )
        step_size = 0.95 / max(
            0.95,
            *(
                (-delta / value).max()
                for value, delta in zip((alpha, slack, z_lower, z_upper), steps)
            ),
        )
        alpha, z_lower, z_upper = (
            alpha + step_size * step,
            z_lower + step_size * steps[2],
            z_upper + step_size * steps[3],
        )
        intercept += step_size * intercept_step
    return alpha.sum() - alpha @ kernel @ alpha / 2


def test_random_forest_is_independent_of_core_count(spark, monkeypatch):
    dataset = sample(spark, *ring(13_000, seed=1))
    results = []
    for cores in (1, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        train = Sample.store(dataset.rows.repartition(cores), dataset.width)
        forest = Forest(trees=10).fit(train, 42)
        results.append((scores(forest, train), forest.estimate.featureImportances))
    assert results[0] == results[1]


def test_default_boosting_has_500_trees_with_shrinkage_after_first(spark):
    x, y = ring(300, seed=1)
    train = make_sparse_sample(spark, x, y)
    model = Boosting().fit(train, 42)
    assert model.estimate.treeWeights == [1.0] + [0.01] * 499
    assert pairwise_auc(y, scores(model, train)) > 0.95
