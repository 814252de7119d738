"""Standardize features using the mean and population standard deviation. Constant features become zero."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, stddev_pop

from firstbill.operators.encoding import FEATURES_COLUMN
from firstbill.operators.frames import aggregate_to_rows
from firstbill.sources.tables import create_literal_table


@dataclass(frozen=True)
class ColumnScaler:
    """Standardizes double columns using each column's mean and standard deviation."""

    moments: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, names: Sequence[str]) -> "ColumnScaler":
        aggregations = {
            name: {"mean": avg(name), "deviation": stddev_pop(name)} for name in names
        }
        return cls.from_table(aggregate_to_rows(df, "column_name", aggregations))

    @classmethod
    def from_table(cls, table: DataFrame) -> "ColumnScaler":
        return cls({name: (mean, stddev) for name, mean, stddev in table.collect()})

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(name, *moments) for name, moments in self.moments.items()]
        return create_literal_table(
            spark, rows, "column_name string, mean double, deviation double"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: (col(name) - mean) / stddev if stddev else lit(0.0)
                for name, (mean, stddev) in self.moments.items()
            }
        )


@dataclass(frozen=True)
class VectorScaler:
    """Divides each feature in a vector by its standard deviation.

    Mean centering would densify sparse vectors that have thousands of zeros per row. It doesn't affect trees,
    distances or linear models with an unpenalized intercept, so only the neural networks apply it.
    """

    factors: Sequence[float]
    scaled_means: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame) -> "VectorScaler":
        """Fit the scaler on ``df``, which must have at least one row."""
        mean, variance, count = df.agg(
            Summarizer.metrics("mean", "variance", "count").summary(df[FEATURES_COLUMN])
        ).first()[0]
        stddevs = np.sqrt(variance.toArray() * (1 - 1 / count))
        factors = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
        return cls(factors.tolist(), (mean.toArray() * factors).tolist())

    def transform(self, df: DataFrame) -> DataFrame:
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self.factors),
            inputCol=FEATURES_COLUMN,
            outputCol="_scaled",
        )
        return (
            scaler.transform(df)
            .drop(FEATURES_COLUMN)
            .withColumnRenamed("_scaled", FEATURES_COLUMN)
        )
