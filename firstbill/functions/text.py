"""Column expressions for cleaning and normalizing strings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    lpad,
    nullif,
    replace,
    substring,
    trim,
    when,
)

TAX_ID_DIGITS = 11
POSTCODE_DIGITS = 8


def parse_decimal_comma(text: Column) -> Column:
    """Parse ``1234,5`` or ``1234.5`` as a double. Return null for thousands separators or other invalid input."""
    is_valid = text.rlike(r"\A *-?[0-9]+([,.][0-9]+)? *\z")
    return when(is_valid, replace(text, lit(","), lit(".")).try_cast("double"))


def trim_blank_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks. Return null if the result is empty."""
    # Apply the plain trim first because it is much faster on long padding.
    return nullif(btrim(trim(text), lit(" \t\r\n")), lit(""))


def zero_pad(digits: Column, width: int) -> Column:
    """Left-pad an identifier with zeros to ``width``. Longer values are not truncated."""
    text = digits.cast("string")
    return when(length(text) < width, lpad(text, width, "0")).otherwise(text)


def postal_area(postcode: Column, digits: int = 4) -> Column:
    """Return the prefix of a numeric postcode after zero-padding, or null if it is negative."""
    number = postcode.try_cast("bigint")
    return when(number >= 0, substring(zero_pad(number, POSTCODE_DIGITS), 1, digits))


def tax_id_key(text: Column) -> Column:
    """Normalize a tax id for use as a join key. Return null for all-zero placeholders and malformed values."""
    is_valid = text.rlike(rf"\A(?!0+\z)[0-9]{{1,{TAX_ID_DIGITS}}}\z")
    return when(is_valid, lpad(text, TAX_ID_DIGITS, "0"))


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small mapping, returning null if it is missing. Use a join for large lookup tables."""
    cases = None
    for map_key, value in mapping.items():
        cases = (
            when(key == map_key, value)
            if cases is None
            else cases.when(key == map_key, value)
        )
    return lit(None) if cases is None else cases


def replace_values(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace exact matches, leaving all other values unchanged."""
    return coalesce(map_lookup(text, replacements), text)
