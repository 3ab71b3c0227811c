"""Lenient parsing of raw strings to numbers. Non-numeric values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, regexp_extract, substring_index, when

from claimsieve.schemas import MONEY

# ASCII digits with optional sign, decimal point, exponent and surrounding spaces. The capture
# groups are the integer part, the fractional part and the exponent.
_NUMBER_PATTERN = (
    r"\A *+[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))? *+\z"
)
_PLAIN_INTEGER_PATTERN = r"\A[0-9]{1,18}(?:\.0)?\z"
_PLAIN_AMOUNT_PATTERN = r"\A-?[0-9]{1,16}(?:\.[0-9]{1,2})?\z"
# Decimal casts fail or hang on extreme exponents, so zero and underflow are handled before casting.
_ZERO_PATTERN = r"\A *+[+-]?[0.]++(?:[eE ]|\z)"
_UNDERFLOW_PATTERN = r"[eE]-0*+[0-9]{6}"


def to_amount(text: Column) -> Column:
    """Parse an amount, rounding half away from zero to cents; null on invalid input or overflow."""
    return (
        when(text.rlike(_PLAIN_AMOUNT_PATTERN), text)
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when(text.rlike(_ZERO_PATTERN) | text.rlike(_UNDERFLOW_PATTERN), "0")
        .otherwise(text)
        .try_cast(MONEY)
    )


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer, accepting forms such as ``12.0`` and ``4.001E+14``.

    Invalid, fractional and out-of-range values become null.
    """
    return (
        when(
            text.rlike(_PLAIN_INTEGER_PATTERN),
            substring_index(text, ".", 1).try_cast("long"),
        )
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when(text.rlike(_ZERO_PATTERN), 0)
        .when(_is_integral(text), text.try_cast("decimal(19,0)").try_cast("long"))
    )


def _is_integral(text: Column) -> Column:
    """Check whether the exponent shifts the decimal point past the last non-zero digit."""
    int_part, frac_part, exponent = (
        regexp_extract(text, _NUMBER_PATTERN, i) for i in (1, 2, 3)
    )
    significant_digits = regexp_extract(
        concat(int_part, frac_part), r"\A[0-9]*[1-9]", 0
    )
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("short"))
    return length(significant_digits) - length(int_part) <= shift
