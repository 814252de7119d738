"""Tests for persisted models of each type and the pipeline steps that produce them."""

import numpy as np
import pytest
from pyspark.sql.functions import col
from firstbill.models.classifiers import Boosting
from firstbill.models.dataset import Matrix, DatasetConfig
from firstbill.operators import distribution
from firstbill.operators.profiling import value_counts
from firstbill.plans import modelling
from firstbill.sources.tables import read_analysis_table, read_table
from tests.comparison import assert_same_rows, pairwise_auc
from tests.samples import LABEL
from tests.tables import make_dataframe


def test_best_model_scores_match_leaderboard_metrics(spark, medium_data, tmp_path):
    options = {
        "output_dir": str(tmp_path),
        "boosting": Boosting(trees=10, learning_rate=0.2),
    }
    test_pdf = (
        modelling.score_best_model(spark, medium_data, **options)
        .where("role = 'test'")
        .toPandas()
    )
    leaderboard = read_table(spark, str(tmp_path), "comparison").collect()
    best = min(leaderboard, key=lambda row: (-row.accuracy, -row.auc, row.model))
    assert len(leaderboard) == 7 and set(test_pdf.model) == {best.model}
    assert np.bincount(2 * test_pdf[LABEL] + test_pdf.prediction).tolist() == [
        best.tn,
        best.fp,
        best.fn,
        best.tp,
    ]
    assert pairwise_auc(test_pdf[LABEL], test_pdf.score) == pytest.approx(best.auc)


def test_raw_table_is_not_rescanned_after_cleaning(spark, small_data):
    raw_df = read_analysis_table(spark, small_data)
    assert not set(
        Matrix.build(raw_df, DatasetConfig()).with_roles().vectors().inputFiles()
    ) & set(raw_df.inputFiles())


def test_box_plot_stats_are_computed_per_group(spark):
    values = {"A": [1, 2, 3, 4, 100], "B": [100, 100, 101, 102, 1], "C": [None]}
    df = make_dataframe(
        spark,
        "segment string, x double",
        [(group, x) for group in values for x in values[group]],
    )
    assert_same_rows(
        distribution.compute_box_plot_stats(
            value_counts(df, {"x": col("x")}, ["segment"]), by=["segment"]
        ),
        [
            ("A", "x", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 0, 1),
            ("B", "x", 5, 100.0, 100.0, 101.0, 100.0, 102.0, 1, 0),
            ("C", "x", 0, None, None, None, None, None, 0, 0),
        ],
    )
