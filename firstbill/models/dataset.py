"""Dataset preparation shared by all modelling jobs: cleaning, encoding, class balancing, splitting and scaling."""

import math
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from firstbill.operators.cleaning import Cleaner
from firstbill.operators.encoding import MAX_FEATURES, Encoder, FeatureSet
from firstbill.operators.frames import spread
from firstbill.operators.recipe import CleaningRecipe
from firstbill.operators.sampling import (
    SEED,
    TEST,
    TEST_FRACTION,
    TRAIN,
    assign_modelling_split,
)
from firstbill.operators.scaling import VectorScaler
from firstbill.session import run_concurrently
from firstbill.sources.schemas import LABEL, ROW_KEY
from firstbill.sources.workspace import materialize, store

ROLE = "role"

# Training makes hundreds of passes. Below the minimum size, task overhead outweighs the extra parallelism.
MIN_ROWS_PER_TASK = 4_000
MAX_ROWS_PER_TASK = 250_000
# Task count used within those limits. It is independent of the core count because random forests bootstrap per task.
DEFAULT_TASKS = 8


@dataclass(frozen=True)
class DatasetConfig:
    """Settings that determine which rows and features a model is trained on."""

    recipe: CleaningRecipe = field(default_factory=CleaningRecipe)
    features: FeatureSet = field(default_factory=FeatureSet)
    test_share: float = TEST_FRACTION
    seed: int = SEED
    max_features: int = MAX_FEATURES


@dataclass(frozen=True)
class Sample:
    """A materialized DataFrame of keys, labels and feature vectors, with row, defaulter and feature counts."""

    rows: DataFrame
    size: int
    defaulters: int
    width: int

    @classmethod
    def store(cls, df: DataFrame, width: int) -> "Sample":
        """Repartition, sort and materialize the rows.

        The layout depends only on the row keys and row count, so a seed produces the same model on any cluster.
        """
        n_rows, n_defaulters = df.agg(count("*"), count_if(col(LABEL) == 1)).first()
        n_tasks = max(
            1,
            min(DEFAULT_TASKS, n_rows // MIN_ROWS_PER_TASK),
            math.ceil(n_rows / MAX_ROWS_PER_TASK),
        )
        return cls(
            materialize(df.repartition(n_tasks, ROW_KEY).sortWithinPartitions(ROW_KEY)),
            n_rows,
            n_defaulters,
            width,
        )

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.defaulters < self.size

    def tasks(self, min_rows: int) -> int:
        """Return the task count for a pass: a multiple of the core count, capped to keep ``min_rows`` per task."""
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return max(
            1,
            min(
                self.size // min_rows,
                n_cores * math.ceil(self.size / MAX_ROWS_PER_TASK / n_cores),
            ),
        )

    def fold(self) -> Column:
        """Return the cross-validation fold column, or a constant 0 if folds have not been assigned."""
        return col("fold") if "fold" in self.rows.columns else lit(0).alias("fold")

    def scaler(self) -> VectorScaler:
        return (
            VectorScaler.fit(self.rows)
            if self.size
            else VectorScaler([0.0] * self.width, [0.0] * self.width)
        )

    def scaled(self, scaler: VectorScaler) -> "Sample":
        return replace(self, rows=scaler.transform(self.rows))


@dataclass(frozen=True)
class Holdout:
    """A train/test split. The test set is never used for fitting."""

    train: Sample
    test: Sample

    def standardized(self) -> "Holdout":
        scaler = self.train.scaler()
        return Holdout(self.train.scaled(scaler), self.test.scaled(scaler))


@dataclass(frozen=True)
class Matrix:
    """The unscaled feature matrix of all cleaned rows, with keys, labels and the fitted cleaner and encoder."""

    setup: DatasetConfig
    cleaner: Cleaner
    encoder: Encoder
    cleaned: DataFrame
    role: Column | None = None

    @classmethod
    def build(cls, raw_df: DataFrame, config: DatasetConfig) -> "Matrix":
        """Build the matrix in two scans of the raw table: one for imputation means, one to store the cleaned rows."""
        cleaner = Cleaner.fit(raw_df, config.recipe)
        cleaned_df = store(cleaner.transform(raw_df))
        return cls(
            config,
            cleaner,
            Encoder.fit(cleaned_df, config.features, config.max_features),
            cleaned_df,
        )

    @property
    def width(self) -> int:
        return len(self.encoder.features)

    def vectors(self, *extra_columns: str) -> DataFrame:
        return self.encoder.transform(
            spread(self.cleaned, ROW_KEY), [ROW_KEY, LABEL, *extra_columns]
        )

    def with_roles(self, balance: bool = True) -> "Matrix":
        """Add a ``role`` column that marks each row as train, test or unused."""
        role = assign_modelling_split(
            self.cleaned,
            ROW_KEY,
            LABEL,
            balance,
            self.setup.test_share,
            self.setup.seed,
        )
        return replace(self, cleaned=self.cleaned.withColumn(ROLE, role), role=role)

    def sample(self, condition: Column, *extra_columns: str) -> Sample:
        """Build a sample of the rows that match ``condition``.

        The filter runs before encoding because predicates can't be pushed down through MLlib's VectorAssembler.
        """
        filtered_df = spread(self.cleaned, ROW_KEY).filter(condition)
        return Sample.store(
            self.encoder.transform(filtered_df, [ROW_KEY, LABEL, *extra_columns]),
            self.width,
        )

    def split(self) -> Holdout:
        """Return the train and test samples. Roles must already be assigned by ``with_roles``."""
        role_filters = [col(ROLE) == TRAIN, col(ROLE) == TEST]
        return Holdout(
            *run_concurrently(self.cleaned.sparkSession, self.sample, role_filters)
        )

    def holdout(self, balance: bool = True) -> Holdout:
        return self.with_roles(balance).split()
