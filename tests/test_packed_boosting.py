"""Tests for gradient boosting on large synthetic datasets."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier

from firstbill.models import boosting
from firstbill.models.classifiers import Boosting, MllibScorer
from firstbill.models.dataset import Sample
from tests.samples import ring, sample


def make_mixed_sample(spark, size: int, seed: int) -> Sample:
    """Build a sample with continuous, sparse, count, binary and many all-zero features."""
    x, y = ring(size, seed)
    # Give the binary feature independent noise. Thresholding a continuous feature would tie with that feature's
    # splits, and MLlib's tie-breaking depends on floating-point rounding.
    row_sums = x.sum(axis=1)
    noise = np.random.default_rng([seed, 1]).normal(size=size)
    extra_features = [
        row_sums * (row_sums > 1),
        np.floor(np.abs(x[:, 1]) * 3),
        noise + y > 1,
        np.zeros((size, 70)),
    ]
    dataset = sample(spark, np.column_stack([x, *extra_features]), y)
    return Sample.store(dataset.rows, dataset.width)


@pytest.mark.parametrize(
    ("rounding", "depth", "shuffled"),
    [(0, 2, False), (1, 4, True), (-1, 1, False), (0, 0, False)],
)
def test_packed_boosting_matches_mllib_on_large_sample(
    spark, monkeypatch, rounding, depth, shuffled
):
    n_sampled = boosting.BINNING_SAMPLE_ROWS
    size = next(
        n
        for n in range(n_sampled + 1, 3 * n_sampled)
        if np.sign(n_sampled / n * n - n_sampled) == rounding
    )
    train = make_mixed_sample(spark, size, seed=1)
    holdout = make_mixed_sample(spark, 2000, seed=2)
    mllib_scorer = MllibScorer.fit(
        train, GBTClassifier(maxIter=10, maxDepth=depth, stepSize=0.2, seed=42)
    )
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda *_: pytest.fail("a large sample was boosted row by row"),
    )
    if shuffled:
        monkeypatch.setattr(boosting, "_MAX_COLLECTED_BYTES", 0)
    scored_df = (
        Boosting(10, depth, 0.2)
        .fit(train, 42)
        .score(mllib_scorer.score(holdout.rows, "expected"))
    )
    scores = scored_df.select("score", "expected").toPandas()
    assert scores.score.to_numpy() == pytest.approx(
        scores.expected.to_numpy(), abs=1e-8
    )


def test_tie_between_equivalent_splits_does_not_affect_training_scores(spark):
    x, y = ring(boosting.BINNING_SAMPLE_ROWS + 1, seed=1)
    train = Sample.store(
        sample(spark, np.column_stack([x, x[:, 0] * (x[:, 0] > 1)]), y).rows, width=4
    )
    mllib_scorer = MllibScorer.fit(
        train, GBTClassifier(maxIter=10, maxDepth=2, stepSize=0.2, seed=42)
    )
    scored_df = (
        Boosting(10, 2, 0.2)
        .fit(train, 42)
        .score(mllib_scorer.score(train.rows, "expected"))
    )
    scores = scored_df.select("score", "expected").toPandas()
    assert scores.score.to_numpy() == pytest.approx(
        scores.expected.to_numpy(), abs=1e-8
    )
