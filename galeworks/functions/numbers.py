"""Null-safe numeric helpers. Null, NaN and infinity are treated as missing, never as zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    nanvl,
    regexp_extract,
    replace,
    rint,
    translate,
    when,
)

from galeworks.functions import ColumnLike, as_column

INFINITY = float("inf")
WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+"


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return when(F.abs(value) < INFINITY, value)


def is_finite(value: ColumnLike) -> Column:
    """Return true for finite values and false otherwise, never null."""
    return (F.abs(as_column(value)) < INFINITY).eqNullSafe(True)


def in_range(value: ColumnLike, bounds: tuple[float, float]) -> Column:
    """Return whether the value is within the inclusive bounds; false for null and NaN."""
    return as_column(value).between(*bounds).eqNullSafe(True)


def clip_to_unit(value: ColumnLike) -> Column:
    """Clip the value to [0, 1]. Preserves nulls, which ``greatest`` would turn into zero."""
    value = as_column(value)
    return when(value <= 0, 0.0).when(value > 1, 1.0).otherwise(value)


def round_to(value: ColumnLike, decimals: int) -> Column:
    """Round in floating point, which is far cheaper than the decimal arithmetic of ``round``."""
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale


def parse_decimal(text: ColumnLike, padding_pattern: str = "") -> Column:
    """Parse digits with an optional sign, point and exponent as a finite double, or return null.

    ``padding_pattern`` is a regex for what may surround the number. Infinity times zero is NaN,
    which nulls out overflows without a conditional that would make Spark parse the string twice.
    """
    number_text = regexp_extract(
        as_column(text),
        rf"\A{padding_pattern}({DECIMAL_PATTERN}){padding_pattern}\z",
        1,
    )
    number = number_text.try_cast("double")
    return nanvl(number + number * 0.0, lit(None))


def parse_decimal_comma(text: ColumnLike) -> Column:
    """Parse a number with a decimal point or comma. Grouped values like ``1.234,5`` yield null."""
    return parse_decimal(
        replace(as_column(text), lit(","), lit(".")), WHITESPACE_PATTERN
    )


def parse_grouped_decimal(text: ColumnLike) -> Column:
    """Parse a number, treating dots as thousands separators if it contains a comma.

    For example, ``4.500,00`` and ``4500.00`` parse to the same value.
    """
    text = as_column(text)
    normalized = when(text.contains(","), translate(text, ",.", ".")).otherwise(text)
    return parse_decimal(normalized, WHITESPACE_PATTERN)
