"""Jobs that run the full cleaning pipeline, or its individual steps for inspection."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from firstbill.catalog import job
from firstbill.functions.dates import parse_date, parse_instant, parse_short_date
from firstbill.functions.text import parse_decimal_comma
from firstbill.operators import cleaning, profiling
from firstbill.operators.cleaning import ENQUIRIES, INCOME, SCORE, Cleaner
from firstbill.operators.correlation import numeric_correlations
from firstbill.operators.frames import COLUMN_NAME, alias_columns
from firstbill.operators.recipe import MISSING, CleaningRecipe
from firstbill.operators.roles import ColumnRoles, cast_to_strings, columns_of_type
from firstbill.sources.delimited import write_delimited
from firstbill.sources.schemas import LABEL, ROW_KEY
from firstbill.sources.tables import read_analysis_table, write_table
from firstbill.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

DEFAULT_RECIPE = CleaningRecipe()
DATE_PARSERS = {
    "datacadastro": parse_short_date,
    "datainicioatraso": parse_short_date,
    "dataadmissaoprofissao": parse_date,
    "prop_data_nascimento_titular": parse_date,
    "log_dh_inicio": parse_instant,
}
MODE_IMPUTED_COLUMNS = (
    ENQUIRIES,
    "case_score_x_loja",
    "flx_restricao_interna",
    "gtwr_0001_situacao_cadastral",
)


def build_cleaned_table(
    spark: SparkSession, data_dir: str, recipe: CleaningRecipe = DEFAULT_RECIPE
) -> DataFrame:
    raw_df = read_analysis_table(spark, data_dir)
    return Cleaner.fit(raw_df, recipe).transform(raw_df)


@job
def clean_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    recipe: CleaningRecipe = DEFAULT_RECIPE
) -> DataFrame:
    """Run the full cleaning pipeline on the raw analysis table to produce the model input table.

    Writes the cleaned table as delimited text, along with counts of the values that couldn't be parsed.
    """
    raw_df = read_analysis_table(spark, data_dir)
    cleaned_df = Cleaner.fit(raw_df, recipe).transform(raw_df)
    folder = resolve_output_folder(spark, output_dir, "clean_features")
    write_delimited(cleaned_df, folder, "cleaned")
    issues_df = write_table(
        cleaning.count_data_issues(raw_df, recipe), folder, "cleaning_issues"
    )
    for issue, column, row_count in (
        issues_df.groupBy("issue", COLUMN_NAME).agg(F.sum("n")).collect()
    ):
        log.info("%s in %s: %d rows", issue, column, row_count)
    return cleaned_df


@job
def parse_decimal_commas(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: tuple[str, ...] = ColumnRoles.amounts
) -> DataFrame:
    """Parse decimal-comma amounts into numbers, and count the malformed values in each row."""
    amounts_df = read_analysis_table(spark, data_dir).select(ROW_KEY, *columns)
    return cleaning.parse_columns(
        amounts_df, dict.fromkeys(columns, parse_decimal_comma)
    )


@job
def parse_day_first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse day-first strings into dates and timestamps, and count the malformed values in each row."""
    return cleaning.parse_columns(
        read_analysis_table(spark, data_dir).select(ROW_KEY, *DATE_PARSERS),
        DATE_PARSERS,
    )


@job
def clean_numbers(
    spark: SparkSession, data_dir: str, *, recipe: CleaningRecipe = DEFAULT_RECIPE
) -> DataFrame:
    """Remove outliers, mean-impute income and score, bin income and derive the postal area."""
    raw_df = read_analysis_table(spark, data_dir)
    cleaner = Cleaner.fit(raw_df, recipe)
    numeric_df = raw_df.filter(cleaner.within_caps()).select(
        ROW_KEY, *alias_columns(cleaner.numbers()), cleaner.postal_area()
    )
    return numeric_df.select(
        ROW_KEY, INCOME, "faixa_renda_bruta", SCORE, ENQUIRIES, "cep3"
    )


@job
def cap_losses(
    spark: SparkSession, data_dir: str, *, recipe: CleaningRecipe = DEFAULT_RECIPE
) -> DataFrame:
    """Count the payers and defaulters removed by each outlier threshold."""
    raw_df = read_analysis_table(spark, data_dir)
    return Cleaner.fit(raw_df, recipe).cap_losses(raw_df)


@job
def fill_categories(
    spark: SparkSession, data_dir: str, *, recipe: CleaningRecipe = DEFAULT_RECIPE
) -> DataFrame:
    """Remove padding from the status column and impute missing categories with their configured fill values."""
    return read_analysis_table(spark, data_dir).select(
        ROW_KEY, *alias_columns(cleaning.filled_categories(recipe))
    )


@job
def ordinal_codes(
    spark: SparkSession, data_dir: str, *, recipe: CleaningRecipe = DEFAULT_RECIPE
) -> DataFrame:
    """Apply ordinal encoding to the grade, the check outcomes and education."""
    imputed_df = read_analysis_table(spark, data_dir).withColumns(
        cleaning.filled_categories(recipe)
    )
    return imputed_df.select(ROW_KEY, *alias_columns(cleaning.ordinal_codes(recipe)))


@job
def bureau_flags(
    spark: SparkSession, data_dir: str, *, recipe: CleaningRecipe = DEFAULT_RECIPE
) -> DataFrame:
    """Derive binary flags from the credit bureau record counts and the name-match indicators."""
    return read_analysis_table(spark, data_dir).select(
        ROW_KEY, *alias_columns(cleaning.build_flag_columns(recipe))
    )


@job
def impute_modes(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: tuple[str, ...] = MODE_IMPUTED_COLUMNS
) -> DataFrame:
    """Impute nulls in the given columns with each column's mode, computed from the data."""
    return cleaning.fill_with_modes(
        read_analysis_table(spark, data_dir).select(ROW_KEY, *columns), columns
    )


@job
def default_rate_by_level(
    spark: SparkSession, data_dir: str, *, recipe: CleaningRecipe = DEFAULT_RECIPE
) -> DataFrame:
    """Compute the default rate at each level of every cleaned category, postal area and income band."""
    cleaned_df = build_cleaned_table(spark, data_dir, recipe)
    levels = cast_to_strings(
        cleaned_df, ["faixa_renda_bruta", *columns_of_type(cleaned_df, StringType)]
    )
    return profiling.compute_default_rates_by_level(cleaned_df, levels, LABEL, MISSING)


@job
def ordinal_levels(
    spark: SparkSession, data_dir: str, *, recipe: CleaningRecipe = DEFAULT_RECIPE
) -> DataFrame:
    """List each distinct raw value of the ordinal columns, including null, with its ordinal code.

    Use this to validate the encodings against a new export: an unexpected spelling appears with a null code.
    """
    return cleaning.encode_ordinal_levels(read_analysis_table(spark, data_dir), recipe)


@job
def cleaned_correlations(
    spark: SparkSession, data_dir: str, *, recipe: CleaningRecipe = DEFAULT_RECIPE
) -> DataFrame:
    """Correlate the label, measures and ordinal codes of the cleaned table, to spot redundant features."""
    return numeric_correlations(
        build_cleaned_table(spark, data_dir, recipe).drop(ROW_KEY)
    )
