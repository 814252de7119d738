"""Jobs that train and compare credit default models, and use them to score customers."""

import logging
import math
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, when, zeroifnull

from firstbill.catalog import job
from firstbill.models.classifiers import (
    Boosting,
    Classifier,
    Forest,
    Scorer,
    Tree,
    fit_if_possible,
    prediction,
)
from firstbill.models.comparison import evaluate, fit_all
from firstbill.models.dataset import ROLE, Matrix, DatasetConfig
from firstbill.models.kernel import RadialSvm
from firstbill.models.linear import LinearSvm, Logistic
from firstbill.models.networks import Network
from firstbill.models.scorecard import Scorecard
from firstbill.models.segments import SEGMENT, SEGMENTS, Segmenter
from firstbill.models.selection import MIN_IMPORTANCE, Selector, Shortlist
from firstbill.operators import distribution, metrics
from firstbill.operators.frames import spread, union_all
from firstbill.operators.profiling import value_counts
from firstbill.operators.sampling import TRAIN, UNUSED
from firstbill.operators.scaling import VectorScaler
from firstbill.session import run_concurrently
from firstbill.sources import files
from firstbill.sources.schemas import LABEL, ROW_KEY
from firstbill.sources.tables import (
    create_literal_table,
    read_analysis_table,
    write_table,
)
from firstbill.sources.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)

DEFAULT_SETUP = DatasetConfig()
LOGISTIC = Logistic()
TREE = Tree()
FOREST = Forest()
BOOSTING = Boosting()
NETWORK = Network()
LINEAR_SVM = LinearSvm()
RADIAL_SVM = RadialSvm()
CLASSIFIERS = {
    "logistic_regression": LOGISTIC,
    "decision_tree": TREE,
    "random_forest": FOREST,
    "neural_network": NETWORK,
    "rbf_svm": RADIAL_SVM,
    "gradient_boosting": BOOSTING,
}
FEATURE_SELECTION_MODEL = "forest_all_features"
SEGMENT_MEASURES = (
    *(
        "cep3",
        "tempoempregado",
        "tempomoradiaanos",
        "num_dependentes",
        "num_filhos",
        "limite",
        "score_bv",
    ),
    *("prop_valor_renda_bruta", "gtwr_0182_qtde_scpc_tot_psgs"),
)
RESULT_COLUMNS = (
    "model",
    "n_train",
    "n_test",
    "tn",
    "fp",
    "fn",
    "tp",
    "accuracy",
    "balanced_accuracy",
    "auc",
)


def read_feature_matrix(
    spark: SparkSession, data_dir: str, setup: DatasetConfig
) -> Matrix:
    return Matrix.build(read_analysis_table(spark, data_dir), setup)


def _train_and_score(
    spark: SparkSession, data_dir: str, classifier: Classifier, setup: DatasetConfig
) -> DataFrame:
    """Fit on the balanced training set, and return the score and split assignment of every cleaned row."""
    matrix = read_feature_matrix(spark, data_dir, setup).with_roles()
    train = matrix.sample(col(ROLE) == TRAIN)
    scaler = train.scaler()
    scorer = fit_if_possible(classifier, train.scaled(scaler), setup.seed)
    scored_df = scorer.score(scaler.transform(matrix.vectors(ROLE)))
    return scored_df.select(
        ROW_KEY, LABEL, ROLE, "score", prediction(scorer).alias("prediction")
    )


@job
def logistic_regression(
    spark: SparkSession,
    data_dir: str,
    *,
    classifier: Logistic = LOGISTIC,
    setup: DatasetConfig = DEFAULT_SETUP,
) -> DataFrame:
    """Train a logistic regression for first-payment default, and score every cleaned row."""
    return _train_and_score(spark, data_dir, classifier, setup)


@job
def decision_tree(
    spark: SparkSession,
    data_dir: str,
    *,
    classifier: Tree = TREE,
    setup: DatasetConfig = DEFAULT_SETUP,
) -> DataFrame:
    """Train a shallow decision tree, and score every cleaned row."""
    return _train_and_score(spark, data_dir, classifier, setup)


@job
def random_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    classifier: Forest = FOREST,
    setup: DatasetConfig = DEFAULT_SETUP,
) -> DataFrame:
    """Train a random forest, and score every cleaned row."""
    return _train_and_score(spark, data_dir, classifier, setup)


@job
def gradient_boosting(
    spark: SparkSession,
    data_dir: str,
    *,
    classifier: Boosting = BOOSTING,
    setup: DatasetConfig = DEFAULT_SETUP,
) -> DataFrame:
    """Train gradient-boosted trees, and score every cleaned row."""
    return _train_and_score(spark, data_dir, classifier, setup)


@job
def neural_network(
    spark: SparkSession,
    data_dir: str,
    *,
    classifier: Network = NETWORK,
    setup: DatasetConfig = DEFAULT_SETUP,
) -> DataFrame:
    """Train a neural network, and score every cleaned row."""
    return _train_and_score(spark, data_dir, classifier, setup)


@job
def linear_svm(
    spark: SparkSession,
    data_dir: str,
    *,
    classifier: LinearSvm = LINEAR_SVM,
    setup: DatasetConfig = DEFAULT_SETUP,
) -> DataFrame:
    """Train a linear support vector machine, and return the signed margin of every cleaned row."""
    return _train_and_score(spark, data_dir, classifier, setup)


@job
def rbf_svm(
    spark: SparkSession,
    data_dir: str,
    *,
    classifier: RadialSvm = RADIAL_SVM,
    setup: DatasetConfig = DEFAULT_SETUP,
) -> DataFrame:
    """Train a support vector machine with an RBF kernel, and return the margin of every cleaned row."""
    return _train_and_score(spark, data_dir, classifier, setup)


@job
def logistic_coefficients(
    spark: SparkSession,
    data_dir: str,
    *,
    classifier: Logistic = LOGISTIC,
    setup: DatasetConfig = DEFAULT_SETUP,
) -> DataFrame:
    """Report the odds ratio of default per standard deviation of each numeric feature.

    The model is fit on all cleaned rows without class balancing, so the intercept gives an average customer's odds.
    """
    matrix = read_feature_matrix(
        spark, data_dir, replace(setup, features=replace(setup.features, categories=()))
    )
    terms = [*(name for name, _ in matrix.encoder.names), "intercept"]
    odds_ratios = [None] * len(terms)
    train = matrix.sample(col(LABEL).isin(0, 1))
    if train.has_both_classes:
        scaler = VectorScaler.fit(matrix.vectors())
        model = classifier.fit(train.scaled(scaler), setup.seed)
        odds_ratios = map(
            math.exp,
            [
                *model.weights,
                model.intercept + np.dot(model.weights, scaler.scaled_means),
            ],
        )
    return create_literal_table(
        spark, zip(terms, odds_ratios), "term string, odds_ratio double"
    )


def _assign_segments(matrix: Matrix, segments: int, *extra_columns: str) -> DataFrame:
    """Return all cleaned rows with their segment and distance to its centroid."""
    full_sample = matrix.sample(lit(True), *extra_columns)
    segmenter = Segmenter.fit(
        full_sample, matrix.encoder.position("limite"), segments, matrix.setup.seed
    )
    return segmenter.transform(full_sample.rows).withColumn(
        "distance", segmenter.distance()
    )


@job
def kmeans_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = SEGMENTS,
    setup: DatasetConfig = DEFAULT_SETUP,
) -> DataFrame:
    """Cluster the cleaned rows with k-means, labelling segments alphabetically by ascending mean credit limit."""
    return _assign_segments(
        read_feature_matrix(spark, data_dir, setup), segments
    ).select(ROW_KEY, LABEL, SEGMENT, "distance")


@job
def segment_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = SEGMENTS,
    setup: DatasetConfig = DEFAULT_SETUP,
) -> DataFrame:
    """Profile each segment: size, default rate, mean credit limit and score, and postal area quartiles."""
    customers_df = _assign_segments(
        read_feature_matrix(spark, data_dir, setup),
        segments,
        "limite",
        "score_bv",
        "cep3",
    )
    area_totals_df = materialize(
        customers_df.groupBy(SEGMENT, col("cep3").cast("double").alias("value")).agg(
            count("*").alias("n"),
            count_if(col(LABEL) == 1).alias("defaulters"),
            *(
                F.sum(zeroifnull(name).cast("double")).alias(name)
                for name in ("limite", "score_bv")
            ),
        )
    )
    segment_stats_df = area_totals_df.groupBy(SEGMENT).agg(
        F.sum("n").alias("n_rows"),
        F.sum("defaulters").alias("n_defaulters"),
        (F.sum("defaulters") / F.sum("n")).alias("default_rate"),
        *(
            (F.sum(name) / F.sum("n")).alias(f"mean_{name}")
            for name in ("limite", "score_bv")
        ),
    )
    quartiles_df = distribution.describe_distribution(
        area_totals_df, [SEGMENT], (25, 50, 75)
    ).select(SEGMENT, "p25", "p50", "p75")
    return segment_stats_df.join(
        quartiles_df.toDF(SEGMENT, "cep3_q1", "cep3_q2", "cep3_q3"), SEGMENT
    )


@job
def segment_boxplots(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = SEGMENTS,
    measures: tuple[str, ...] = SEGMENT_MEASURES,
    setup: DatasetConfig = DEFAULT_SETUP,
) -> DataFrame:
    """Compute box plot statistics for the postal area and cleaned measures, with separate IQR fences per segment."""
    customers_df = _assign_segments(
        read_feature_matrix(spark, data_dir, setup), segments, *measures
    )
    counts_df = value_counts(
        customers_df, {name: col(name).cast("double") for name in measures}, [SEGMENT]
    )
    return distribution.compute_box_plot_stats(materialize(counts_df), by=[SEGMENT])


@job
def select_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_importance: float = MIN_IMPORTANCE,
    setup: DatasetConfig = DEFAULT_SETUP,
) -> DataFrame:
    """Rank features by random forest importance, and write train and test sets with the selected features."""
    matrix = read_feature_matrix(spark, data_dir, setup)
    holdout = matrix.holdout().standardized()
    selector = Selector.fit(holdout.train, min_importance, setup.seed)
    selected = selector.transform(holdout)
    folder = resolve_output_folder(spark, output_dir, "select_features")
    write_table(selected.train.rows, folder, "selected_train")
    write_table(selected.test.rows, folder, "selected_test")
    return selector.report(spark, matrix.encoder.names)


def _compare_classifiers(
    shortlist: Shortlist, boosting: Boosting
) -> tuple[dict[str, Scorer], DataFrame]:
    """Fit all classifiers on the selected features, and evaluate them alongside the feature selection model."""
    train = shortlist.selected.train
    seed = shortlist.matrix.setup.seed
    log.info("training on %d of %d features", train.width, len(shortlist.names))
    selection_scorers = {FEATURE_SELECTION_MODEL: shortlist.selector.forest}
    scorers = fit_all(CLASSIFIERS | {"gradient_boosting": boosting}, train, seed)
    evaluation_args = [
        (selection_scorers, shortlist.all_features),
        (scorers, shortlist.selected),
    ]
    result_dfs = run_concurrently(
        train.rows.sparkSession, lambda args: evaluate(*args), evaluation_args
    )
    return selection_scorers | scorers, union_all(result_dfs).select(*RESULT_COLUMNS)


@job
def train_default_models(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    boosting: Boosting = BOOSTING,
    setup: DatasetConfig = DEFAULT_SETUP,
) -> DataFrame:
    """Balance, segment, split and scale the data, select features, then train and rank six classifiers.

    The random forest used for feature selection is ranked too. The job also writes the feature importances and
    each model's precision, recall and F1.
    """
    shortlist = Shortlist.build(read_feature_matrix(spark, data_dir, setup))
    _, results_df = _compare_classifiers(shortlist, boosting)
    folder = resolve_output_folder(spark, output_dir, "train_default_models")
    # If the test set is empty, all models tie at rank 1.
    ranked_df = metrics.with_place(results_df, "accuracy").fillna(1, "place")
    leaderboard_df = write_table(ranked_df, folder, "leaderboard")
    write_table(metrics.class_report(leaderboard_df, ["model"]), folder, "class_report")
    write_table(
        shortlist.selector.report(spark, shortlist.names), folder, "feature_importances"
    )
    return leaderboard_df


@job
def compare_preprocessing(
    spark: SparkSession, data_dir: str, *, setup: DatasetConfig = DEFAULT_SETUP
) -> DataFrame:
    """Evaluate the effect of class balancing and feature scaling on three classifiers."""
    matrix = read_feature_matrix(spark, data_dir, setup)
    unbalanced, balanced = run_concurrently(spark, matrix.holdout, (False, True))
    variants = {
        "raw": unbalanced,
        "balanced": balanced,
        "balanced_scaled": balanced.standardized(),
    }
    classifiers = {
        "logistic_regression": LOGISTIC,
        "decision_tree": TREE,
        "neural_network": NETWORK,
    }

    def evaluate_variant(variant: str) -> DataFrame:
        holdout = variants[variant]
        results_df = evaluate(fit_all(classifiers, holdout.train, setup.seed), holdout)
        return results_df.select(
            lit(variant).alias("variant"), *RESULT_COLUMNS, "mse", "r2"
        )

    return union_all(run_concurrently(spark, evaluate_variant, variants))


def _validate_model_name(model: str, *extra_names: str) -> None:
    if model not in (valid_names := [*CLASSIFIERS, *extra_names]):
        raise ValueError(
            f"unknown model {model!r}; choose among {', '.join(valid_names)}"
        )


def save_reload_and_score(
    scorecard: Scorecard, raw_df: DataFrame, role: Column, folder: str
) -> DataFrame:
    """Save the scorecard as the next version in ``folder``, and score the raw rows with the reloaded copy."""
    spark = raw_df.sparkSession
    model_dir = files.join(
        folder, f"version-{len(files.list_names(spark, folder)) + 1}"
    )
    scorecard.save(spark, model_dir)
    log.info("stored %s in %s", scorecard.settings, model_dir)
    scores_df = Scorecard.load(spark, model_dir).score(
        spread(raw_df, ROW_KEY), [ROW_KEY, LABEL]
    )
    role = when(col("within_caps"), role).otherwise(UNUSED).alias(ROLE)
    return scores_df.select(ROW_KEY, LABEL, "within_caps", role, "score", "prediction")


@job
def score_best_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model: str | None = None,
    boosting: Boosting = BOOSTING,
    setup: DatasetConfig = DEFAULT_SETUP,
) -> DataFrame:
    """Save the best-performing model as a scorecard, and use it to score every raw applicant row.

    Models are ranked by accuracy, then AUC, then name; ``model`` overrides the choice. Also writes the comparison.
    """
    if model:
        _validate_model_name(model, FEATURE_SELECTION_MODEL)
    raw_df = read_analysis_table(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "score_best_model")
    shortlist = Shortlist.build(Matrix.build(raw_df, setup))
    scorers, results_df = _compare_classifiers(shortlist, boosting)
    ranked_df = write_table(results_df, folder, "comparison").orderBy(
        desc("accuracy"), desc("auc"), "model"
    )
    model = model or ranked_df.first().model
    scorecard = Scorecard.of(shortlist, scorers[model], model)
    scores_df = save_reload_and_score(
        scorecard, raw_df, shortlist.matrix.role, files.join(folder, "model")
    )
    model_col = (
        lit(model if shortlist.selected.train.has_both_classes else None)
        .cast("string")
        .alias("model")
    )
    output_df = scores_df.select(
        ROW_KEY, LABEL, "within_caps", ROLE, model_col, "score", "prediction"
    )
    return write_table(output_df, folder, "scores")


def load_or_train_scorecard(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    setup: DatasetConfig,
    model: str = "logistic_regression",
) -> Scorecard:
    """Load the scorecard from ``model_dir``, first training and saving the named classifier if none exists."""
    if not Scorecard.exists(spark, model_dir):
        _validate_model_name(model)
        log.info("training a scorecard for %s", model_dir)
        Scorecard.train(
            read_analysis_table(spark, data_dir), CLASSIFIERS[model], setup
        ).save(spark, model_dir)
    return Scorecard.load(spark, model_dir)


@job
def score_applicants(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    model: str = "logistic_regression",
    setup: DatasetConfig = DEFAULT_SETUP,
) -> DataFrame:
    """Score raw applicant rows with a saved model that includes its cleaning, encoding and scaling steps.

    If ``model_dir`` has no scorecard yet, ``model`` is first trained on the labelled rows and saved there.
    """
    folder = resolve_output_folder(spark, output_dir, "score_applicants")
    scorecard = load_or_train_scorecard(
        spark, data_dir, model_dir or files.join(folder, "model"), setup, model
    )
    return write_table(
        scorecard.score(read_analysis_table(spark, data_dir)), folder, "scores"
    )
