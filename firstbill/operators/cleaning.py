"""Data cleaning transformations driven by a ``CleaningRecipe``.

The only fitted state is two imputation means, computed in a single scan. Cleaning is then one filter and one
projection, so it requires no shuffle and also works on streaming DataFrames.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from firstbill.functions.numbers import (
    bucketize,
    bit_to_flag,
    count_to_flag,
    finite,
    mean,
)
from firstbill.functions.text import (
    map_lookup,
    parse_decimal_comma,
    postal_area,
    trim_blank_to_null,
)
from firstbill.operators.frames import COLUMN_NAME, alias_columns
from firstbill.operators.profiling import value_counts
from firstbill.operators.recipe import CleaningRecipe
from firstbill.operators.roles import cast_to_strings, require_columns
from firstbill.sources.schemas import LABEL, ROW_KEY

EMPLOYED = "tempoempregado"
RESIDENT = "tempomoradiaanos"
INCOME = "prop_valor_renda_bruta"
SCORE = "score_bv"
ENQUIRIES = "gtwr_0182_qtde_scpc_tot_psgs"
POSTCODE = "prop_cep_residencial"


def parse_columns(
    df: DataFrame, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Parse string columns in place and add ``n_malformed``, each row's count of non-null values parsed as null."""
    parsed = {name: parse(col(name)) for name, parse in parsers.items()}
    n_malformed = sum(
        (col(name).isNotNull() & value.isNull()).cast("int")
        for name, value in parsed.items()
    )
    return df.withColumns({**parsed, "n_malformed": n_malformed})


def fill_with_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute nulls in each column with its mode, breaking ties by the smallest value."""
    dtypes = dict(df.dtypes)
    counts_df = value_counts(df, cast_to_strings(df, columns)).filter(
        col("value").isNotNull()
    )

    def build_mode_expr(name: str) -> Column:
        candidate = struct(
            -col("n"), col("value").try_cast(dtypes[name]).alias("typed"), "value"
        )
        return F.min(when(col(COLUMN_NAME) == name, candidate))["value"].alias(name)

    modes = counts_df.agg(*map(build_mode_expr, columns)).first()
    return df.withColumns(
        {name: coalesce(name, lit(modes[name]).cast(dtypes[name])) for name in columns}
    )


def filled_categories(recipe: CleaningRecipe) -> dict[str, Column]:
    return {
        name: coalesce(
            trim_blank_to_null(col(name)) if name in recipe.padded else name,
            lit(fill_value),
        )
        for name, fill_value in recipe.category_fills.items()
    }


def ordinal_codes(recipe: CleaningRecipe) -> dict[str, Column]:
    """Build the ordinal-encoded ``enc_`` columns from already imputed categories. Unknown levels map to null."""
    return {
        f"enc_{name}": map_lookup(
            col(name), {level: float(code) for level, code in codes.items()}
        )
        for name, codes in recipe.ordinal_codes.items()
    }


def build_flag_columns(recipe: CleaningRecipe) -> dict[str, Column]:
    record_flags = {
        name: count_to_flag(col(count_col))
        for name, count_col in recipe.record_flags.items()
    }
    return record_flags | {name: bit_to_flag(col(name)) for name in recipe.name_matches}


def count_data_issues(raw_df: DataFrame, recipe: CleaningRecipe) -> DataFrame:
    """Count malformed incomes and levels without an ordinal code, by column and value."""
    malformed_income = when(parse_decimal_comma(col(INCOME)).isNull(), col(INCOME))
    unmapped = {
        name: when(~col(name).isin(*codes), col(name))
        for name, codes in recipe.ordinal_codes.items()
    }
    counts_df = value_counts(
        raw_df.withColumns(filled_categories(recipe)),
        {INCOME: malformed_income, **unmapped},
    )
    issue = when(col(COLUMN_NAME) == INCOME, "malformed_amount").otherwise(
        "level_without_code"
    )
    return counts_df.filter(col("value").isNotNull()).select(
        issue.alias("issue"), COLUMN_NAME, "value", "n"
    )


def encode_ordinal_levels(raw_df: DataFrame, recipe: CleaningRecipe) -> DataFrame:
    """Return each ordinal column's distinct raw values with their row counts and codes, encoding each value once."""
    counts_df = value_counts(
        raw_df, {name: col(name) for name in recipe.ordinal_codes}
    ).filter(col("n") > 0)
    fill_exprs = {
        name: expr
        for name, expr in filled_categories(recipe).items()
        if name in recipe.ordinal_codes
    }
    wide_df = counts_df.withColumns(
        dict.fromkeys(recipe.ordinal_codes, col("value"))
    ).withColumns(fill_exprs)
    code = map_lookup(
        col(COLUMN_NAME),
        dict(zip(recipe.ordinal_codes, ordinal_codes(recipe).values())),
    )
    return wide_df.select(
        COLUMN_NAME, col("value").alias("level"), "n", code.alias("code")
    )


def _tenure_filters(recipe: CleaningRecipe) -> list[Column]:
    return [
        col(EMPLOYED) <= recipe.max_years_employed,
        col(RESIDENT) < recipe.years_resident_below,
    ]


@dataclass(frozen=True)
class Cleaner:
    """A cleaning recipe with its fitted imputation means. A mean over no values is None and leaves nulls unchanged."""

    recipe: CleaningRecipe
    mean_income: float | None
    mean_score: float | None

    @classmethod
    def fit(cls, raw_df: DataFrame, recipe: CleaningRecipe) -> "Cleaner":
        """Compute the mean income before applying the income cap, including outliers, and the mean score after it.

        Rows with a missing income pass the cap only if the imputed mean does, so the mean score is computed both
        with and without them.
        """
        require_columns(raw_df, (EMPLOYED, RESIDENT, INCOME, SCORE))
        employment_filter, residence_filter = _tenure_filters(recipe)
        income = parse_decimal_comma(col(INCOME))
        score = finite(col(SCORE))
        income_filter = income <= recipe.max_income
        mean_score = when(
            mean(income) <= recipe.max_income,
            mean(when(income_filter | income.isNull(), score)),
        ).otherwise(mean(when(income_filter, score)))
        return cls(
            recipe,
            *raw_df.filter(employment_filter & residence_filter)
            .agg(mean(income), mean_score)
            .first(),
        )

    def _income(self) -> Column:
        return coalesce(parse_decimal_comma(col(INCOME)), lit(self.mean_income))

    def caps(self) -> list[Column]:
        """Return the employment, residence and income filters for raw rows, in order. Each is null for a null value."""
        return [*_tenure_filters(self.recipe), self._income() <= self.recipe.max_income]

    def within_caps(self) -> Column:
        employment_filter, residence_filter, income_filter = self.caps()
        return employment_filter & residence_filter & income_filter

    def numbers(self) -> dict[str, Column]:
        return {
            SCORE: coalesce(finite(col(SCORE)), lit(self.mean_score)),
            INCOME: self._income(),
            "faixa_renda_bruta": bucketize(
                self._income(), self.recipe.income_band_edges
            ),
            ENQUIRIES: zeroifnull(ENQUIRIES),
        }

    def postal_area(self) -> Column:
        return postal_area(col(POSTCODE), self.recipe.postal_area_digits).alias("cep3")

    def clean_values(
        self, raw_df: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        """Select ``passthrough_columns`` and the cleaned columns for every row, without applying the cap filters."""
        recipe = self.recipe
        source_columns = [
            INCOME,
            SCORE,
            ENQUIRIES,
            POSTCODE,
            *recipe.copied_numbers,
            *recipe.copied_categories,
        ]
        source_columns += [
            *recipe.category_fills,
            *recipe.ordinal_codes,
            *recipe.record_flags.values(),
        ]
        require_columns(
            raw_df, [*passthrough_columns, *source_columns, *recipe.name_matches]
        )
        return raw_df.withColumns(filled_categories(recipe)).select(
            *passthrough_columns,
            *recipe.copied_numbers,
            *alias_columns(self.numbers()),
            *alias_columns(ordinal_codes(recipe)),
            *recipe.copied_categories,
            *recipe.category_fills,
            self.postal_area(),
            *alias_columns(build_flag_columns(recipe)),
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        """Filter to rows within the caps and clean them, keeping the row key and label."""
        return self.clean_values(raw_df.filter(self.within_caps()), [ROW_KEY, LABEL])

    def cap_losses(self, raw_df: DataFrame) -> DataFrame:
        """Count input rows, rows dropped as null or over the limit, and output rows, per cap filter and label."""
        steps, passed_previous = [], lit(True)
        for step_no, predicate in enumerate(self.caps(), start=1):
            counts = {
                "step_no": lit(step_no),
                "n_in": count_if(passed_previous),
                "n_null": count_if(passed_previous & predicate.isNull()),
                "n_over": count_if(passed_previous & ~predicate),
                "n_out": count_if(passed_previous & predicate),
            }
            steps.append(struct(*alias_columns(counts)))
            passed_previous &= predicate
        counts_df = (
            raw_df.groupBy(LABEL)
            .agg(array(*steps).alias("steps"))
            .select(LABEL, inline("steps"))
        )
        return counts_df.select("step_no", LABEL, "n_in", "n_null", "n_over", "n_out")
