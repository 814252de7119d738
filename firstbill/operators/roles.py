"""Classify columns as numeric measures or categories."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, NumericType

from firstbill.functions.numbers import finite, nan_as_null
from firstbill.functions.text import parse_decimal_comma
from firstbill.sources.schemas import LABEL, ROW_KEY


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any columns missing from ``df``. Spark's ``drop`` would silently ignore them."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def columns_of_type(
    df: DataFrame, *types: type[DataType], without: Collection[str] = ()
) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in without
    ]


def cast_to_strings(df: DataFrame, names: Iterable[str]) -> dict[str, Column]:
    """Cast columns of any type to strings, so that equal values give equal strings and NaN becomes null."""
    float_columns = {
        field.name
        for field in df.schema
        if field.dataType.typeName() in ("float", "double")
    }
    # Adding zero normalizes -0.0 to 0.0.
    return {
        name: (nan_as_null(df, name) + 0 if name in float_columns else col(name)).cast(
            "string"
        )
        for name in names
    }


@dataclass(frozen=True)
class ColumnRoles:
    """Treats numeric columns as measures and all others as categorical, unless overridden by these fields."""

    amounts: tuple[str, ...] = (
        "prop_valor_renda_bruta",
        "gtwr_0304_pends_fins_vl_tot_",
    )
    codes: tuple[str, ...] = (
        LABEL,
        "prop_cep_residencial",
        "nome_igual_receita",
        "nome_igual_boavista",
    )
    ignored: tuple[str, ...] = (ROW_KEY,)

    def measure_names(self, df: DataFrame) -> list[str]:
        numeric_columns = columns_of_type(
            df, NumericType, without=self.codes + self.ignored
        )
        return [
            name
            for name in df.columns
            if name in numeric_columns or name in self.amounts
        ]

    def measures(
        self, df: DataFrame, names: Iterable[str] | None = None
    ) -> dict[str, Column]:
        """Return measures as finite doubles or null. Amounts are parsed from decimal-comma strings."""
        return {
            name: finite(
                parse_decimal_comma(col(name)) if name in self.amounts else col(name)
            )
            for name in (self.measure_names(df) if names is None else names)
        }

    def categories(self, df: DataFrame) -> dict[str, Column]:
        excluded_columns = {*self.measure_names(df), *self.ignored}
        return cast_to_strings(
            df, [name for name in df.columns if name not in excluded_columns]
        )
