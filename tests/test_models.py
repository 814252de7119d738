"""Evaluate models on held-out data against the credit bureau score, and against reference solutions where available."""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col

from firstbill.models.classifiers import Boosting
from firstbill.plans import cleaning, features, modelling
from firstbill.sources.tables import read_analysis_table, read_table
from tests import tables
from tests.comparison import assert_same_rows, pairwise_auc
from tests.samples import LABEL, sample

FAST_BOOSTING = Boosting(trees=25, learning_rate=0.2)


@pytest.fixture(scope="module")
def bureau_auc(spark, large_data):
    cleaned_pdf = (
        cleaning.build_cleaned_table(spark, large_data)
        .select(LABEL, "score_bv")
        .toPandas()
    )
    return pairwise_auc(cleaned_pdf[LABEL], -cleaned_pdf.score_bv)


@pytest.fixture(scope="module")
def payers_only(small_data, tmp_path_factory):
    payers = tables.read(small_data, "base_tratada").filter(pc.field(LABEL) == 0)
    return tables.write_tables(tmp_path_factory.mktemp("payers"), base_tratada=payers)


def dense_matrix(spark, data_dir):
    rows = features.feature_matrix(spark, data_dir).orderBy("linha").collect()
    matrix = np.zeros((len(rows), rows[0].width))
    for index, row in enumerate(rows):
        matrix[index, row.feature_nos] = row.feature_values
    return matrix


def solve_logistic(x, y, cost=10):
    """Fit L2 logistic regression with Newton's method. Return the weights followed by the unpenalised intercept."""
    x, penalty_mask = np.column_stack([x, np.ones(len(x))]), np.append(
        np.ones(x.shape[1]), 0
    )
    weights = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = cost * (x.T * p * (1 - p)) @ x + np.diag(penalty_mask)
        weights -= np.linalg.solve(
            hessian, cost * x.T @ (p - y) + penalty_mask * weights
        )
    return weights


def test_logistic_scores_match_reference_solver(spark, large_data):
    scored_pdf = (
        modelling.logistic_regression(spark, large_data).orderBy("linha").toPandas()
    )
    sampled_pdf = scored_pdf[scored_pdf.role != "unused"]
    train_mask = (scored_pdf.role == "train").to_numpy()
    assert (
        (sampled_pdf[LABEL] == 0).sum()
        == (sampled_pdf[LABEL] == 1).sum()
        == scored_pdf[LABEL].sum()
    )
    assert (sampled_pdf.role == "test").sum() == -(-3 * len(sampled_pdf) // 10)
    assert (scored_pdf.prediction == (scored_pdf.score > 0.5)).all()

    x = dense_matrix(spark, large_data)
    x = x[:, x[train_mask].std(axis=0) > 0]
    x = (x - x[train_mask].mean(axis=0)) / x[train_mask].std(axis=0)
    *weights, intercept = solve_logistic(
        x[train_mask], scored_pdf[LABEL][train_mask].to_numpy()
    )
    assert scored_pdf.score.to_numpy() == pytest.approx(
        1 / (1 + np.exp(-x @ weights - intercept)), abs=1e-7
    )


@pytest.mark.parametrize("data", ["medium_data", "damaged_data"])
def test_odds_ratios_match_reference_solver(spark, request, data):
    data_dir = request.getfixturevalue(data)
    labels_df = (
        read_analysis_table(spark, data_dir)
        .select("linha", LABEL)
        .where(col(LABEL).isin(0, 1))
    )
    features_pdf = (
        features.standardize_features(spark, data_dir)
        .join(labels_df, "linha")
        .drop("linha")
        .toPandas()
    )
    y = features_pdf.pop(LABEL).to_numpy()
    expected = zip(
        [*features_pdf.columns, "intercept"],
        np.exp(solve_logistic(features_pdf.to_numpy(), y)).tolist(),
    )
    assert_same_rows(
        modelling.logistic_coefficients(spark, data_dir), expected, tolerance=1e-6
    )


def test_decision_tree_scores_equal_leaf_default_rates(spark, damaged_data):
    scored_df = modelling.decision_tree(spark, damaged_data)
    leaves = scored_df.where("role = 'train'").groupBy("score").avg(LABEL).collect()
    assert 2 < len(leaves) <= 8
    assert all(score == pytest.approx(default_rate) for score, default_rate in leaves)


@pytest.mark.parametrize(
    ("job", "threshold"),
    [
        (modelling.random_forest, 0.5),
        (partial(modelling.gradient_boosting, classifier=FAST_BOOSTING), 0.5),
        (modelling.neural_network, 0.5),
        (modelling.linear_svm, 0),
        (modelling.rbf_svm, 0),
    ],
)
def test_model_scores_all_cleaned_rows_and_meets_minimum_holdout_auc(
    spark, medium_data, job, threshold
):
    scored_pdf = job(spark, medium_data).toPandas()
    assert len(scored_pdf) == cleaning.build_cleaned_table(spark, medium_data).count()
    assert (
        scored_pdf.score.notna().all()
        and (scored_pdf.prediction == (scored_pdf.score > threshold)).all()
    )
    test_pdf = scored_pdf[scored_pdf.role == "test"]
    assert pairwise_auc(test_pdf[LABEL], test_pdf.score) > 0.68


def test_single_class_input_skips_training(spark, payers_only):
    scored_df = modelling.gradient_boosting(spark, payers_only)
    assert scored_df.select("role", "score", "prediction").distinct().collect() == [
        ("unused", None, None)
    ]
    assert {
        row.odds_ratio
        for row in modelling.logistic_coefficients(spark, payers_only).collect()
    } == {None}
    assert {
        row.score for row in modelling.score_applicants(spark, payers_only).collect()
    } == {None}
    metrics_df = modelling.train_default_models(spark, payers_only).drop("model")
    assert metrics_df.collect() == [(0, 0, 0, 0, 0, 0, None, None, None, 1)] * 7


def test_kmeans_converges_and_segment_profile_matches_cluster_stats(spark, medium_data):
    segments_pdf = (
        modelling.kmeans_segments(spark, medium_data).orderBy("linha").toPandas()
    )
    x = dense_matrix(spark, medium_data)
    cluster_ids = segments_pdf.segment.map("ABC".index).to_numpy()
    distances = np.array(
        [np.linalg.norm(x - x[cluster_ids == i].mean(axis=0), axis=1) for i in range(3)]
    )
    assert (distances.argmin(axis=0) == cluster_ids).all()
    assert segments_pdf.distance.to_numpy() == pytest.approx(distances.min(axis=0))

    customers_pdf = (
        cleaning.build_cleaned_table(spark, medium_data).orderBy("linha").toPandas()
    )
    expected = [
        (
            *(segment, len(group), int(group[LABEL].sum()), group[LABEL].mean()),
            *group[["limite", "score_bv"]].astype(float).fillna(0).mean(),
            *group.cep3.dropna().astype(int).quantile([0.25, 0.5, 0.75]),
        )
        for segment, group in customers_pdf.groupby(segments_pdf.segment)
    ]
    assert_same_rows(modelling.segment_profile(spark, medium_data), expected)
    assert expected[0][4] < expected[1][4] < expected[2][4]


def test_feature_selection_writes_splits_with_selected_features(
    spark, medium_data, tmp_path
):
    report_pdf = modelling.select_features(
        spark, medium_data, output_dir=str(tmp_path)
    ).toPandas()
    assert (
        report_pdf.importance.sum() == pytest.approx(1)
        and (report_pdf.selected == (report_pdf.importance >= 0.01)).all()
    )
    assert "score_bv" in set(report_pdf[report_pdf.selected].column_name)
    train_df, test_df = (
        read_table(spark, str(tmp_path), f"selected_{split}")
        for split in ("train", "test")
    )
    assert (
        len(train_df.first().features)
        == len(test_df.first().features)
        == report_pdf.selected.sum()
    )
    assert train_df.join(test_df, "linha").isEmpty()


def test_train_default_models_end_to_end(spark, large_data, bureau_auc, tmp_path):
    output_dir = str(tmp_path)
    metrics_pdf = modelling.train_default_models(
        spark, large_data, output_dir=output_dir, boosting=FAST_BOOSTING
    ).toPandas()
    assert len(metrics_pdf) == 7 and (metrics_pdf.auc > bureau_auc).all()
    assert (
        metrics_pdf.tn + metrics_pdf.fp + metrics_pdf.fn + metrics_pdf.tp
        == metrics_pdf.n_test
    ).all()
    assert (
        metrics_pdf.place == metrics_pdf.accuracy.rank(method="min", ascending=False)
    ).all()
    assert read_table(spark, output_dir, "class_report").count() == 21
    assert (
        read_table(spark, output_dir, "feature_importances")
        .where("column_name = 'segment'")
        .count()
        == 3
    )


def test_class_balancing_trades_accuracy_for_recall(spark, medium_data):
    metrics_pdf = (
        modelling.compare_preprocessing(spark, medium_data)
        .toPandas()
        .set_index(["variant", "model"])
    )
    assert (
        len(metrics_pdf) == 9
        and (
            metrics_pdf.tn + metrics_pdf.fp + metrics_pdf.fn + metrics_pdf.tp
            == metrics_pdf.n_test
        ).all()
    )
    raw_pdf = metrics_pdf.loc["raw"].sort_index()
    balanced_pdf = metrics_pdf.loc["balanced_scaled"].sort_index()
    assert (raw_pdf.accuracy > balanced_pdf.accuracy).all()
    assert (
        raw_pdf.tp / (raw_pdf.tp + raw_pdf.fn)
        < balanced_pdf.tp / (balanced_pdf.tp + balanced_pdf.fn)
    ).all()
