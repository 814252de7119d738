from dataclasses import replace

import numpy as np
import pytest
from firstbill.models.passes import MAX_COLLECTED_PARTS, sum_over_rows
from firstbill.sources.tables import read_table
from tests.samples import sample


@pytest.mark.parametrize("partitions", [2, MAX_COLLECTED_PARTS + 1])
def test_sum_over_rows_aggregates_all_partitions(spark, partitions):
    def compute_batch_counts(batch):
        return [
            np.bincount(batch["id"].to_numpy() % 3, minlength=3),
            np.array([len(batch)]),
        ]

    totals = sum_over_rows(
        spark.range(10, numPartitions=partitions), compute_batch_counts
    )
    assert [total.tolist() for total in totals] == [[4, 3, 3], [10]]


def reference_boosting(x, y, params):
    """Fit gradient boosting with an exhaustive split search and return training set probabilities."""

    def fit_predict_tree(indices, residual, hessian, depth):
        def squared_error(subset):
            return ((residual[subset] - residual[subset].mean()) ** 2).sum()

        splits = [
            x[indices, feature] <= threshold
            for feature in range(x.shape[1])
            for threshold in np.unique(x[indices, feature])[:-1]
        ]
        if depth == params.max_depth or len(indices) < params.min_split or not splits:
            return (
                np.isin(range(len(y)), indices)
                * residual[indices].sum()
                / hessian[indices].sum()
            )
        left_mask = min(
            splits,
            key=lambda mask: squared_error(indices[mask])
            + squared_error(indices[~mask]),
        )
        return sum(
            fit_predict_tree(indices[mask], residual, hessian, depth + 1)
            for mask in (left_mask, ~left_mask)
        )

    log_odds = np.full(len(y), np.log(y.mean() / (1 - y.mean())))
    for _ in range(params.n_trees):
        p = 1 / (1 + np.exp(-log_odds))
        log_odds += params.learning_rate * fit_predict_tree(
            np.arange(len(y)), y - p, p * (1 - p), 0
        )
    return 1 / (1 + np.exp(-log_odds))
