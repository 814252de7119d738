"""The common classifier interface and the MLlib tree models.

A classifier holds only hyperparameters. Fitting it to a sample that contains both classes returns a scorer.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from firstbill.models.boosting import BINNING_SAMPLE_ROWS, fit_boosted_trees
from firstbill.models.dataset import Sample
from firstbill.sources.schemas import LABEL

# Maximum number of bins per feature, which limits the candidate split thresholds.
TREE_BINS = 64


class Scorer(Protocol):
    threshold: float

    def score(self, df: DataFrame, score_col: str = "score") -> DataFrame:
        """Add a score column that increases with default risk. Scores above ``threshold`` predict a default."""


class Classifier(Protocol):
    def fit(self, train: Sample, seed: int) -> Scorer: ...


def prediction(scorer: Scorer, score_col: str = "score") -> Column:
    return (col(score_col) > scorer.threshold).cast("int")


@dataclass(frozen=True)
class ConstantScorer:
    """Assigns the same probability, or null, to every row."""

    probability: float | None
    threshold = 0.5

    def score(self, df: DataFrame, score_col: str = "score") -> DataFrame:
        return df.withColumn(score_col, lit(self.probability).cast("double"))


NO_SCORE = ConstantScorer(None)


def fit_if_possible(classifier: Classifier, train: Sample, seed: int) -> Scorer:
    """Fit the classifier, or fall back to a constant scorer.

    The fallback score is null if a class is missing, or the sample's share of defaulters if there are no features.
    """
    if not train.has_both_classes:
        return NO_SCORE
    return (
        classifier.fit(train, seed)
        if train.width
        else ConstantScorer(train.defaulters / train.size)
    )


@dataclass(frozen=True)
class MllibScorer:
    """Predicts the probability of default with a fitted MLlib pipeline."""

    model: PipelineModel
    threshold = 0.5

    @classmethod
    def fit(cls, train: Sample, *stages) -> "MllibScorer":
        stages[-1].setLabelCol(LABEL)
        return cls(Pipeline(stages=list(stages)).fit(train.rows))

    @property
    def estimate(self):
        return self.model.stages[-1]

    def score(self, df: DataFrame, score_col: str = "score") -> DataFrame:
        scored_df = self.model.transform(df)
        score = (
            vector_to_array("probability")[1]
            if "probability" in scored_df.columns
            else col("prediction")
        )
        return scored_df.select(*df.columns, score.alias(score_col))


@dataclass(frozen=True)
class Tree:
    """A decision tree that splits on Gini impurity and predicts each leaf's share of defaulters.

    It is fitted as a regression tree. The variance of a 0/1 label is half its Gini impurity, so the splits are
    the same, but MLlib's classifier would merge leaves that predict the same class and lose their ranking.
    """

    max_depth: int = 3

    def fit(self, train: Sample, seed: int) -> MllibScorer:
        return MllibScorer.fit(
            train,
            DecisionTreeRegressor(
                maxDepth=self.max_depth, maxBins=TREE_BINS, seed=seed
            ),
        )


@dataclass(frozen=True)
class Forest:
    """A random forest of regression trees (see ``Tree``), each fitted on a bootstrap sample."""

    trees: int = 100
    max_depth: int = 3
    features_per_split: int = 5

    def fit(self, train: Sample, seed: int) -> MllibScorer:
        forest = RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            featureSubsetStrategy=str(self.features_per_split),
            maxBins=TREE_BINS,
            seed=seed,
        )
        return MllibScorer.fit(train, forest)


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with log loss. MLlib applies the learning rate to every tree except the first.

    Each level of each tree runs a Spark job, so training is slow even on small samples. MLlib's jobs have less
    startup overhead but cost far more per row, so large samples use ``fit_boosted_trees`` to fit the same trees.
    """

    trees: int = 500
    max_depth: int = 2
    learning_rate: float = 0.01

    def fit(self, train: Sample, seed: int) -> Scorer:
        if train.size > BINNING_SAMPLE_ROWS:
            return fit_boosted_trees(
                train, self.trees, self.max_depth, self.learning_rate, seed
            )
        gbt = GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            seed=seed,
        )
        return MllibScorer.fit(train, gbt)
