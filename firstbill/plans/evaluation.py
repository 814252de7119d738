"""Evaluation of the external credit scores used as the model baseline. Lower scores indicate higher risk."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from firstbill.catalog import job
from firstbill.functions.numbers import finite
from firstbill.operators import metrics
from firstbill.operators.frames import aggregate_to_rows
from firstbill.sources.schemas import LABEL
from firstbill.sources.tables import read_analysis_table

SCORE_COLUMNS = ("score_bv", "prop_ns_score")
CUTOFF = 500
CUTOFFS = (300, 400, 500, 600, 700)


def _to_risk_scores(scorers: tuple[str, ...]) -> dict[str, Column]:
    return {name: -finite(col(name)) for name in scorers}


def _predict_default(scorer: str, cutoff: float) -> Column:
    return (finite(col(scorer)) < cutoff).cast("int")


def _compute_confusion_matrices(
    spark: SparkSession, data_dir: str, scorers: tuple[str, ...], cutoff: float
) -> DataFrame:
    predictions = {name: _predict_default(name, cutoff) for name in scorers}
    return metrics.confusion(
        read_analysis_table(spark, data_dir), LABEL, predictions, "scorer"
    )


@job
def roc_auc(
    spark: SparkSession, data_dir: str, *, scorers: tuple[str, ...] = SCORE_COLUMNS
) -> DataFrame:
    """Compute the exact ROC AUC of each external score."""
    return metrics.roc_auc(
        read_analysis_table(spark, data_dir), LABEL, _to_risk_scores(scorers), "scorer"
    )


@job
def approx_roc_auc(
    spark: SparkSession,
    data_dir: str,
    *,
    scorers: tuple[str, ...] = SCORE_COLUMNS,
    max_error: float = 0.002,
) -> DataFrame:
    """Estimate the ROC AUC of each external score in a single scan, without sorting."""
    raw_df = read_analysis_table(spark, data_dir)
    return metrics.estimated_roc_auc(
        raw_df, LABEL, _to_risk_scores(scorers), "scorer", max_error
    )


@job
def confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    scorers: tuple[str, ...] = SCORE_COLUMNS,
    cutoff: float = CUTOFF,
) -> DataFrame:
    """Compute the confusion matrix of actual and predicted defaults for each external score."""
    return metrics.confusion_cells(
        _compute_confusion_matrices(spark, data_dir, scorers, cutoff), ["scorer"]
    )


@job
def classification_report(
    spark: SparkSession,
    data_dir: str,
    *,
    scorers: tuple[str, ...] = SCORE_COLUMNS,
    cutoff: float = CUTOFF,
) -> DataFrame:
    """Report precision, recall, F1 and support per external score and class, with a weighted average."""
    return metrics.class_report(
        _compute_confusion_matrices(spark, data_dir, scorers, cutoff), ["scorer"]
    )


@job
def prediction_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    scorers: tuple[str, ...] = SCORE_COLUMNS,
    cutoffs: tuple[int, ...] = CUTOFFS,
) -> DataFrame:
    """Rank (external score, cutoff) pairs by balanced accuracy, and report their accuracy, MSE and R2."""
    aggregates_by_rule = {
        f"{scorer} < {cutoff}": {
            "scorer": lit(scorer),
            "cutoff": lit(cutoff),
            **metrics.cell_counts(LABEL, _predict_default(scorer, cutoff)),
        }
        for scorer, cutoff in product(scorers, cutoffs)
    }
    metrics_df = metrics.with_rates(
        aggregate_to_rows(
            read_analysis_table(spark, data_dir), "rule", aggregates_by_rule
        )
    )
    return metrics.with_place(metrics_df, "balanced_accuracy").select(
        "scorer", "cutoff", "n", "accuracy", "balanced_accuracy", "mse", "r2", "place"
    )
