"""Encode cleaned columns as sparse feature vectors: numeric features followed by one-hot encoded categories."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from firstbill.operators.frames import COLUMN_NAME, unpivot_columns, alias_columns
from firstbill.operators.ordering import with_row_numbers
from firstbill.operators.profiling import value_counts
from firstbill.operators.recipe import (
    CATEGORY_FILL_VALUES,
    ORDINAL_CODES,
    CleaningRecipe,
)
from firstbill.sources.schemas import LABEL, ROW_KEY
from firstbill.sources.tables import create_literal_table

FEATURES_COLUMN = "features"

# Excluded to prevent target leakage: the label, the row key, and columns populated only after a default.
FORBIDDEN_FEATURES = frozenset(
    {LABEL, ROW_KEY, "vlr_entrada", "dias_atraso", "datainicioatraso"}
)

# Cap the feature count because the encoder's vocabulary is broadcast and a model stores a weight per feature.
MAX_FEATURES = 200_000


class TooManyFeaturesError(ValueError):
    """Raised when fitting an encoder would exceed the feature limit.

    Use ``build_feature_dictionary`` and ``encode_with_join`` to encode any number of features.
    """


@dataclass(frozen=True)
class FeatureSet:
    """The cleaned columns used as model inputs. Exclude any that are not permitted in credit decisions."""

    numeric: tuple[str, ...] = (
        *CleaningRecipe.copied_numbers,
        "score_bv",
        "faixa_renda_bruta",
        *(f"enc_{name}" for name in ORDINAL_CODES),
    )
    categories: tuple[str, ...] = (
        *CleaningRecipe.copied_categories,
        *(name for name in CATEGORY_FILL_VALUES if name != "case_score_x_loja"),
        "cep3",
        *CleaningRecipe.name_matches,
    )

    def __post_init__(self):
        if forbidden_cols := FORBIDDEN_FEATURES.intersection(
            [*self.numeric, *self.categories]
        ):
            raise ValueError(
                f"these columns would leak the label: {', '.join(sorted(forbidden_cols))}"
            )

    def numbers(self) -> dict[str, Column]:
        """Return the numeric features cast to double, with nulls replaced by zero."""
        return {name: zeroifnull(col(name).cast("double")) for name in self.numeric}


def _count_nonzero_by_feature(df: DataFrame, feature_set: FeatureSet) -> DataFrame:
    """Count non-zero rows per feature in a single scan. ``level`` is null for numeric features."""
    is_numeric = col(COLUMN_NAME).isin(*feature_set.numeric)
    is_not_null = col("value").isNotNull()
    nonzero_flags = {
        name: when(expr != 0, "") for name, expr in feature_set.numbers().items()
    }
    return (
        value_counts(
            df, nonzero_flags | {name: col(name) for name in feature_set.categories}
        )
        .filter(is_numeric | is_not_null)
        .groupBy(COLUMN_NAME, when(~is_numeric, col("value")).alias("level"))
        .agg(F.sum(when(is_not_null, col("n")).otherwise(0)).alias("n_nonzero"))
    )


class Feature(NamedTuple):
    column_name: str
    level: str | None
    n_nonzero: int


@dataclass(frozen=True)
class Encoder:
    """A fitted encoder that maps features to vector indices. Null or unseen levels are encoded as all zeros."""

    columns: FeatureSet
    features: Sequence[Feature]

    @classmethod
    def fit(
        cls, df: DataFrame, feature_set: FeatureSet, max_features: int = MAX_FEATURES
    ) -> "Encoder":
        features = [
            Feature(*row)
            for row in _count_nonzero_by_feature(df, feature_set)
            .limit(max_features + 1)
            .collect()
        ]
        if len(features) > max_features:
            raise TooManyFeaturesError(
                f"over {max_features} features: is an identifier among the categories?"
            )
        return cls(
            feature_set,
            sorted(features, key=lambda feature: (feature.level is not None, feature)),
        )

    @property
    def names(self) -> list[tuple[str, str | None]]:
        return [(feature.column_name, feature.level) for feature in self.features]

    def position(self, numeric_column: str) -> int:
        return sorted(self.columns.numeric).index(numeric_column)

    def transform(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Encode each row as a feature vector, passing ``keep_cols`` through unchanged."""
        numeric_exprs = {
            f"_{name}": expr for name, expr in sorted(self.columns.numbers().items())
        }
        prefixes = {name: f"{idx}=" for idx, name in enumerate(self.columns.categories)}
        tokens = array(
            *(concat(lit(prefix), name) for name, prefix in prefixes.items())
        )
        inputs = df.select(
            *keep_cols,
            *alias_columns(numeric_exprs),
            array_compact(tokens).alias("_tokens"),
        )
        input_cols = list(numeric_exprs)
        vocabulary = [
            prefixes[name] + level for name, level in self.names if level is not None
        ]
        if vocabulary:
            inputs = CountVectorizerModel.from_vocabulary(
                vocabulary, "_tokens", "_indicators"
            ).transform(inputs)
            input_cols.append("_indicators")
        vectors = (
            VectorAssembler(inputCols=input_cols, outputCol=FEATURES_COLUMN)
            .transform(inputs)
            .select(*keep_cols, FEATURES_COLUMN)
        )
        return with_vector_size(vectors, len(self.features))


def with_vector_size(df: DataFrame, n_features: int) -> DataFrame:
    """Set the MLlib metadata to the vector size only. Per-feature metadata would be serialized with every task."""
    return df.withMetadata(FEATURES_COLUMN, {"ml_attr": {"num_attrs": n_features}})


def build_feature_table(spark: SparkSession, features: Sequence[Feature]) -> DataFrame:
    rows = [(idx, *feature) for idx, feature in enumerate(features)]
    return create_literal_table(
        spark,
        rows,
        f"feature_no int, {COLUMN_NAME} string, level string, n_nonzero bigint",
    )


def build_feature_dictionary(df: DataFrame, feature_set: FeatureSet) -> DataFrame:
    """Build the same table as ``build_feature_table``, assigning feature indices with a distributed sort."""
    counts = _count_nonzero_by_feature(df, feature_set).withColumn(
        "is_indicator", col("level").isNotNull()
    )
    indexed = with_row_numbers(
        counts, ["is_indicator", COLUMN_NAME, "level"], "feature_no"
    )
    return indexed.select(
        col("feature_no").cast("int"), COLUMN_NAME, "level", "n_nonzero"
    )


def encode_with_join(
    df: DataFrame,
    feature_set: FeatureSet,
    dictionary: DataFrame,
    key_cols: Sequence[str],
) -> DataFrame:
    """Return the indices and values of each row's non-zero features, using a join instead of a broadcast.

    ``key_cols`` must uniquely identify a row.
    """
    levels = unpivot_columns(
        df, {name: col(name) for name in feature_set.categories}, key_cols
    )
    indicators = levels.withColumnRenamed("value", "level").join(
        dictionary, [COLUMN_NAME, "level"]
    )

    def make_entry(position: Column, value: Column) -> Column:
        return struct(position.alias("position"), value.alias("value"))

    one_hot = indicators.groupBy(*key_cols).agg(
        collect_list(make_entry(col("feature_no"), lit(1.0))).alias("on")
    )
    numeric_entries = array(
        *(
            make_entry(lit(idx), expr)
            for idx, (_, expr) in enumerate(sorted(feature_set.numbers().items()))
        )
    )
    entries = concat(
        F.filter(numeric_entries, lambda entry: entry["value"] != 0),
        coalesce("on", array()),
    )
    encoded = df.join(one_hot, list(key_cols), "left").withColumn(
        "entries", sort_array(entries)
    )
    return encoded.select(*key_cols, "entries.position", "entries.value")
