"""Parsing of numbers and dates from strings. Invalid input yields null, even in ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    rtrim,
    try_divide,
    when,
)

from careatlas.functions.columns import ColumnOrName, as_column, reusable

# Spark's built-in cast also accepts NaN, inf, 1d and hexadecimal, none of which is a valid measurement.
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_DECIMAL_PARTS_PATTERN = r"(?=[\d.])(\d*+)\.?(\d*+)[eE]?([+-]?\d*+)"
_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
_SHORT_DIGITS_PATTERN = r"\A\d{1,18}\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


@reusable
def number(column: ColumnOrName) -> Column:
    """Parse a finite decimal as a double, allowing a sign, decimal point, exponent and surrounding whitespace."""
    text = as_column(column)
    value = when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double")
    return when((value > -math.inf) & (value < math.inf), value)


@reusable
def whole_number(column: ColumnOrName) -> Column:
    """Parse an integral value, such as ``555.0`` or ``1e2``, as an exact 64-bit integer."""
    text = as_column(column)
    integer_part, fraction, exponent = (
        regexp_extract(text, _DECIMAL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    digits = rtrim(concat(integer_part, fraction), lit("0"))
    digits_before_point = length(integer_part) + coalesce(
        exponent.try_cast("double"), lit(0)
    )
    # Cast only integral values of bounded magnitude: the decimal cast would expand an exponent such as e-999999999.
    is_safe_to_cast = (length(digits) <= digits_before_point) & (
        F.abs(text.try_cast("double")) < 1e19
    )
    return (
        when(text.rlike(_SHORT_DIGITS_PATTERN), text.try_cast("long"))
        .when(~text.rlike(_DECIMAL_PATTERN), None)
        .when(digits == "", lit(0).cast("long"))
        .when(is_safe_to_cast, text.try_cast("decimal(38,19)").try_cast("long"))
    )


@reusable
def is_plain_integer(column: ColumnOrName) -> Column:
    """Check whether the string is a 64-bit integer with no decimal point or exponent."""
    text = as_column(column)
    return text.rlike(_INTEGER_PATTERN) & text.try_cast("long").isNotNull()


@reusable
def iso_date(column: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    text = as_column(column)
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def rounded_ratio(
    count: ColumnOrName, total: ColumnOrName, multiplier: int, places: int
) -> Column:
    """Return ``count * multiplier / total`` rounded half up, or null if ``total`` is null or zero.

    Uses decimal division so that floating-point error cannot cause an exact half to round down.
    """
    scaled = (as_column(count) * multiplier).cast("decimal(19,0)")
    return F.round(
        try_divide(scaled, as_column(total).cast("decimal(19,0)")), places
    ).cast("double")
