"""Synthetic training data."""

import numpy as np
from pyspark.ml.functions import array_to_vector

from firstbill.models.dataset import Sample
from firstbill.sources.schemas import LABEL
from tests.tables import make_dataframe


def ring(num_rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate data that is not linearly separable: class 1 surrounds class 0. The third feature is noise."""
    x = np.random.default_rng(seed).normal(size=(num_rows, 3))
    return x, (np.hypot(x[:, 0], x[:, 1]) > 1.18).astype(int)


def sample(spark, x: np.ndarray, y: np.ndarray, num_folds: int | None = None) -> Sample:
    """Build a Sample with three partitions. If ``num_folds`` is set, assign folds by row key modulo ``num_folds``."""
    df = make_dataframe(
        spark,
        f"linha bigint, {LABEL} int, features array<double>",
        zip(range(len(y)), y, x.tolist()),
    )
    df = df.withColumn("features", array_to_vector("features")).repartition(3, "linha")
    return Sample(
        df.withColumn("fold", df.linha % num_folds) if num_folds else df,
        len(y),
        int(y.sum()),
        x.shape[1],
    )
