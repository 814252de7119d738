"""Profiling and data quality reports for the raw analysis table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit
from pyspark.sql.types import IntegerType, NumericType, StringType

from firstbill.catalog import job
from firstbill.functions.numbers import finite, nan_as_null
from firstbill.functions.text import map_lookup, parse_decimal_comma
from firstbill.operators import distribution, profiling, sketches
from firstbill.operators.cleaning import EMPLOYED, INCOME, RESIDENT, SCORE
from firstbill.operators.correlation import compute_correlations, numeric_correlations
from firstbill.operators.distribution import MAX_BINS, WHISKER_IQR_MULTIPLIER
from firstbill.operators.frames import COLUMN_NAME, union_all
from firstbill.operators.profiling import value_counts
from firstbill.operators.recipe import ORDINAL_CODES
from firstbill.operators.roles import ColumnRoles, cast_to_strings, columns_of_type
from firstbill.sources.schemas import LABEL, ROW_KEY
from firstbill.sources.tables import read_analysis_table, write_table
from firstbill.sources.workspace import materialize, resolve_output_folder

DEFAULT_ROLES = ColumnRoles()
TAIL_PERCENTILES = (25, 50, 75, 90, 95, 98, 99)
TENURE_COLUMNS = (EMPLOYED, RESIDENT)
CAPPED_MEASURES = (EMPLOYED, RESIDENT, INCOME)


@job
def profile_analysis_table(
    spark: SparkSession, data_dir: str, *, roles: ColumnRoles = DEFAULT_ROLES
) -> DataFrame:
    """Profile every column: its role, missing values, and summary statistics or mode."""
    raw_df = read_analysis_table(spark, data_dir)
    numeric_stats_df = distribution.describe_distribution(
        materialize(value_counts(raw_df, roles.measures(raw_df))),
        [COLUMN_NAME],
        (25, 50, 75, 95),
    )
    categorical_stats_df = profiling.summarize_levels(
        value_counts(raw_df, roles.categories(raw_df))
    )
    profile_df = union_all(
        [
            numeric_stats_df.withColumnRenamed("n", "n_filled").withColumn(
                "role", lit("quantitative")
            ),
            categorical_stats_df.withColumn("role", lit("qualitative")),
        ]
    )
    return profile_df.select(
        COLUMN_NAME,
        "role",
        *(name for name in profile_df.columns if name not in (COLUMN_NAME, "role")),
    )


@job
def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that have null or NaN values, with their data type and missing value count."""
    counts_df = profiling.count_non_missing(read_analysis_table(spark, data_dir))
    missing_count = col("n_rows") - col("n_filled")
    return counts_df.filter(missing_count > 0).select(
        COLUMN_NAME, "data_type", missing_count.alias("n_missing")
    )


@job
def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and proportion of each class, largest first, with the table's row and column counts."""
    raw_df = read_analysis_table(spark, data_dir)
    shape = {
        "table_rows": lit(raw_df.count()).cast("bigint"),
        "table_columns": lit(len(raw_df.columns)),
    }
    class_counts_df = (
        raw_df.groupBy(LABEL).agg(count("*").alias("n")).withColumns(shape)
    )
    return class_counts_df.withColumn("share", col("n") / col("table_rows")).orderBy(
        desc("n"), LABEL
    )


@job
def describe_by_label(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: tuple[int, ...] = TAIL_PERCENTILES,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Summarise every measure separately for payers and defaulters, with exact percentiles."""
    raw_df = read_analysis_table(spark, data_dir)
    counts_df = materialize(value_counts(raw_df, roles.measures(raw_df), [LABEL]))
    return distribution.describe_distribution(
        counts_df, [COLUMN_NAME, LABEL], percents
    ).drop("n_null")


@job
def frequency_table(
    spark: SparkSession,
    data_dir: str,
    *,
    families: tuple[str, ...] = ("case_score_x_loja", "flx_", "rgr_", "gtwr_"),
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Compute value counts and relative frequencies for the grade, check, rule and bureau columns."""
    raw_df = read_analysis_table(spark, data_dir)
    columns = [
        name
        for name in raw_df.columns
        if name.startswith(families) and name not in roles.amounts
    ]
    return profiling.frequencies(raw_df, cast_to_strings(raw_df, columns))


@job
def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the modes, including ties, of every string or integer column with nulls to impute."""
    raw_df = read_analysis_table(spark, data_dir)
    counts_df = materialize(
        value_counts(
            raw_df,
            cast_to_strings(raw_df, columns_of_type(raw_df, StringType, IntegerType)),
        )
    )
    return (
        profiling.compute_modes(counts_df)
        .filter("has_nulls")
        .select(COLUMN_NAME, col("value").alias("mode_value"), "n")
    )


@job
def label_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payers and defaulters who meet each risk condition."""
    raw_df = read_analysis_table(spark, data_dir)
    income = parse_decimal_comma(col(INCOME))
    conditions = {
        "employed_over_40": col(EMPLOYED) > 40,
        "resident_over_50": col(RESIDENT) > 50,
        "income_over_5000": income > 5000,
        "income_over_10000": income > 10000,
        "education_other": col("escolaridade") == "Outros",
        **{name: col(name) > 0 for name in raw_df.columns if "qtde" in name},
    }
    return profiling.count_by_class(raw_df, LABEL, conditions, "condition_name")


@job
def filled_counts_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-missing values per column and class. A column populated for only one class would leak the label."""
    raw_df = read_analysis_table(spark, data_dir)
    non_missing = {
        name: nan_as_null(raw_df, name).isNotNull()
        for name in raw_df.columns
        if name not in (ROW_KEY, LABEL)
    }
    payer_count = col("n_payers")
    defaulter_count = col("n_defaulters")
    return profiling.count_by_class(raw_df, LABEL, non_missing, COLUMN_NAME).select(
        COLUMN_NAME,
        payer_count.alias("filled_payers"),
        defaulter_count.alias("filled_defaulters"),
        ((payer_count == 0) != (defaulter_count == 0)).alias("one_class_only"),
    )


@job
def low_information_report(
    spark: SparkSession, data_dir: str, *, max_percent: float = 99
) -> DataFrame:
    """Flag constant and near-constant columns as candidates to drop."""
    raw_df = read_analysis_table(spark, data_dir).drop(ROW_KEY)
    return profiling.flag_near_constant_columns(
        value_counts(raw_df, cast_to_strings(raw_df, raw_df.columns)), max_percent
    )


@job
def high_income_defaulters(
    spark: SparkSession, data_dir: str, *, income_above: float = 5000, rows: int = 10
) -> DataFrame:
    """Preview the first defaulters with a high declared income, along with the total number of matches."""
    defaulters_df = read_analysis_table(spark, data_dir).filter(col(LABEL) == 1)
    income_df = defaulters_df.select(
        ROW_KEY, "cpf", parse_decimal_comma(col(INCOME)).alias("income"), "limite"
    )
    return profiling.preview(
        income_df.filter(col("income") > income_above), [ROW_KEY], rows
    )


@job
def boxplot_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    reach: float = WHISKER_IQR_MULTIPLIER,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Compute box plot statistics for every measure: quartiles, whiskers and outlier counts."""
    raw_df = read_analysis_table(spark, data_dir)
    return distribution.compute_box_plot_stats(
        materialize(value_counts(raw_df, roles.measures(raw_df))), reach
    )


@job
def histogram_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: tuple[str, ...] = TENURE_COLUMNS,
    max_bins: int = MAX_BINS,
) -> DataFrame:
    """Compute equal-width histograms of the given measures, deriving the number of bins from the data."""
    raw_df = read_analysis_table(spark, data_dir)
    return distribution.histograms(
        materialize(value_counts(raw_df, DEFAULT_ROLES.measures(raw_df, columns))),
        max_bins,
    )


@job
def iqr_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: tuple[str, ...] = CAPPED_MEASURES,
    reach: float = WHISKER_IQR_MULTIPLIER,
) -> DataFrame:
    """List the rows whose tenure or income is more than ``reach`` times the IQR below Q1 or above Q3."""
    raw_df = read_analysis_table(spark, data_dir)
    measures = DEFAULT_ROLES.measures(raw_df, columns)
    fences = distribution.compute_iqr_fences(
        materialize(value_counts(raw_df, measures)), reach
    )
    outliers_df = distribution.find_outliers(raw_df, measures, [ROW_KEY, LABEL], fences)
    return outliers_df.select(
        COLUMN_NAME, ROW_KEY, col("value").alias("outlier_value"), "side", LABEL
    )


@job
def outlier_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: tuple[str, ...] = CAPPED_MEASURES,
    reach: float = WHISKER_IQR_MULTIPLIER,
) -> DataFrame:
    """Summarise outliers per class to help distinguish data errors from valid extreme values."""
    raw_df = read_analysis_table(spark, data_dir)
    counts_df = materialize(
        value_counts(raw_df, DEFAULT_ROLES.measures(raw_df, columns), [LABEL])
    )
    return distribution.describe_outliers(counts_df, LABEL, (50, 90, 99), reach).select(
        COLUMN_NAME,
        LABEL,
        "n_outliers",
        "class_share",
        "mean",
        "minimum",
        "p50",
        "p90",
        "p99",
        "maximum",
    )


@job
def encoding_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: tuple[str, ...] = ("case_score_x_loja", "flx_acsp_verificacao_end"),
) -> DataFrame:
    """Correlate the manual ordinal encodings with the bureau score to check that they increase with it."""
    encoded_exprs = {
        name: map_lookup(col(name), ORDINAL_CODES[name]).cast("double")
        for name in columns
    }
    exprs = {**encoded_exprs, SCORE: finite(col(SCORE))}
    correlations_df = compute_correlations(
        read_analysis_table(spark, data_dir), exprs, [(name, SCORE) for name in columns]
    )
    return correlations_df.select(col("column_a").alias(COLUMN_NAME), "n", "r")


@job
def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate all pairs of numeric columns, using pairwise complete observations."""
    return numeric_correlations(read_analysis_table(spark, data_dir).drop(ROW_KEY))


@job
def narrowest_integer_types(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the table with numeric columns downcast to the narrowest lossless integer type, and list the types."""
    raw_df = read_analysis_table(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "narrowest_integer_types")
    ranges_df = profiling.profile_integer_ranges(
        raw_df, columns_of_type(raw_df, NumericType, without=[ROW_KEY])
    )
    types_df = write_table(ranges_df, folder, "integer_types")
    write_table(profiling.narrowed(raw_df, types_df), folder, "narrowed")
    return types_df


@job
def approx_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: tuple[int, ...] = TAIL_PERCENTILES,
    rank_error: float = 0.001,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Estimate the percentiles of every measure, for tables where exact percentiles are too expensive."""
    raw_df = read_analysis_table(spark, data_dir)
    return sketches.estimate_percentiles(
        raw_df, roles.measures(raw_df), percents, rank_error
    )


@job
def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every string column to distinguish categorical columns from identifiers."""
    raw_df = read_analysis_table(spark, data_dir)
    return sketches.estimate_distinct_counts(
        raw_df, columns_of_type(raw_df, StringType)
    )
