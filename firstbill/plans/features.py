"""Feature engineering jobs: encoding, scaling, class balancing, train/test splits and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from firstbill.catalog import job
from firstbill.functions.vectors import nonzero_positions, nonzero_values
from firstbill.operators import encoding, sampling
from firstbill.operators.encoding import (
    FEATURES_COLUMN,
    MAX_FEATURES,
    Encoder,
    FeatureSet,
    TooManyFeaturesError,
)
from firstbill.operators.frames import alias_columns, spread
from firstbill.operators.sampling import SEED, TEST_FRACTION
from firstbill.operators.scaling import ColumnScaler
from firstbill.plans.cleaning import build_cleaned_table
from firstbill.sources.schemas import LABEL, ROW_KEY
from firstbill.sources.tables import read_analysis_table, write_table
from firstbill.sources.workspace import resolve_output_folder

DEFAULT_FEATURE_SET = FeatureSet()


@job
def feature_dictionary(
    spark: SparkSession,
    data_dir: str,
    *,
    features: FeatureSet = DEFAULT_FEATURE_SET,
    max_broadcast: int = MAX_FEATURES
) -> DataFrame:
    """List feature names and indices: numeric features first, then a one-hot indicator per category level."""
    cleaned_df = build_cleaned_table(spark, data_dir)
    try:
        return encoding.build_feature_table(
            spark, Encoder.fit(cleaned_df, features, max_broadcast).features
        )
    except TooManyFeaturesError:
        return encoding.build_feature_dictionary(cleaned_df, features)


@job
def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    features: FeatureSet = DEFAULT_FEATURE_SET,
    max_broadcast: int = MAX_FEATURES
) -> DataFrame:
    """Return the label and non-zero features of each cleaned row, indexed as in the feature dictionary.

    Up to ``max_broadcast`` features are encoded without a shuffle; larger feature sets fall back to a join.
    """
    cleaned_df = build_cleaned_table(spark, data_dir)
    key_columns = [ROW_KEY, LABEL]
    try:
        encoder = Encoder.fit(cleaned_df, features, max_broadcast)
        num_features, vectors_df = len(encoder.features), encoder.transform(
            spread(cleaned_df, ROW_KEY), key_columns
        )
        encoded_df = vectors_df.select(
            *key_columns,
            nonzero_positions(col(FEATURES_COLUMN)),
            nonzero_values(col(FEATURES_COLUMN))
        )
    except TooManyFeaturesError:
        dictionary_df = encoding.build_feature_dictionary(cleaned_df, features)
        num_features, encoded_df = dictionary_df.count(), encoding.encode_with_join(
            cleaned_df, features, dictionary_df, key_columns
        )
    array_columns = ["feature_nos", "feature_values"]
    return encoded_df.toDF(*key_columns, *array_columns).select(
        *key_columns, lit(num_features).alias("width"), *array_columns
    )


@job
def standardize_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    features: FeatureSet = DEFAULT_FEATURE_SET
) -> DataFrame:
    """Standardise the numeric features, and save the means and standard deviations for reuse on other data."""
    numeric_df = build_cleaned_table(spark, data_dir).select(
        ROW_KEY, *alias_columns(features.numbers())
    )
    scaler = ColumnScaler.fit(numeric_df, features.numeric)
    write_table(
        scaler.to_table(spark),
        resolve_output_folder(spark, output_dir, "standardize_features"),
        "scaling",
    )
    return scaler.transform(numeric_df)


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_analysis_table(spark, data_dir).select(ROW_KEY, LABEL)


@job
def downsample_majority(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Flag an exactly balanced sample: all minority-class rows and an equal number of majority-class rows."""
    labels_df = _read_labels(spark, data_dir)
    return labels_df.withColumn(
        "kept", sampling.in_balanced_sample(labels_df, ROW_KEY, LABEL, seed)
    )


@job
def train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED
) -> DataFrame:
    """Randomly split the rows into train and test sets of exact sizes."""
    labels_df = _read_labels(spark, data_dir)
    return labels_df.withColumn(
        "role", sampling.assign_train_test_split(labels_df, ROW_KEY, test_share, seed)
    )


@job
def stratified_folds(
    spark: SparkSession, data_dir: str, *, folds: int = 5
) -> DataFrame:
    """Assign the rows to cross-validation folds, stratified by label."""
    return sampling.with_folds(_read_labels(spark, data_dir), ROW_KEY, LABEL, folds)
