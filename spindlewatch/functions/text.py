"""Expressions for parsing numbers and CSV fields from strings."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

# Strings that represent missing values in exports.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# Stricter than Spark's cast, which also accepts "1d", "0x1p3", "Infinity" and leading or trailing tabs.
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Maximum number of digits guaranteed to fit in a bigint.
_SAFE_DIGITS = 18


def _is_simple_number(text: Column, *separators: str) -> Column:
    """Check for a short digit string with at most one of ``separators``. This fast path skips regex for most values."""
    is_short = octet_length(text).between(1, _SAFE_DIGITS)
    return is_short & btrim(text, lit("0123456789")).isin("", *separators)


def parse_text(text: Column) -> Column:
    """Replace missing-value markers with null, leaving other strings unchanged."""
    return when(~text.isin(*MISSING_MARKERS), text)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, or return null. Allows surrounding spaces, a sign and an exponent."""
    number = text.try_cast("double")
    return when(_is_simple_number(text, "."), number).when(
        text.rlike(_NUMBER) & (F.abs(number) < math.inf), number
    )


def _significant_digits(text: Column) -> Column:
    return btrim(regexp_replace(text, "[eE].*|[^0-9]", ""), lit("0"))


def parse_integer(text: Column) -> Column:
    """Parse a string as a bigint: "1500.0" and "1.5e3" return 1500; fractions and overflows return null.

    Doubles lose precision on large integers, so the string is rounded as a decimal and treated as an integer
    only if rounding preserves all of its significant digits.
    """
    magnitude = F.abs(parse_number(text))
    digits = _significant_digits(text)
    rounded = text.try_cast("decimal(20,0)")
    is_integer = magnitude.between(1, 1e19) & (
        digits == _significant_digits(rounded.cast("string"))
    )
    return (
        when(_is_simple_number(text), text.try_cast("bigint"))
        .when(is_integer, rounded.try_cast("bigint"))
        .when((digits == "") & magnitude.isNotNull(), 0)
    )


def split_csv(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Commas inside quotes are not delimiters.

    ``from_csv`` requires a fixed schema, but here the column count depends on each file's header.
    """
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD))
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    content = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def concat_matching_names(
    conditions: Mapping[str, Column], separator: str = ","
) -> Column:
    """Concatenate the names of all true conditions in order, or return an empty string if none match."""
    return concat_ws(
        separator, *(when(condition, name) for name, condition in conditions.items())
    )


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def ratio_text(ratio: Column) -> Column:
    """Format a ratio of up to two decimals, e.g. "28.5:1", showing the second decimal only if non-zero."""
    return concat(
        regexp_replace(ratio.cast("decimal(30,2)").cast("string"), "0$", ""), lit(":1")
    )
