"""Validate and parse numeric strings.

Accepts the same formats as Python's ``int`` and ``float``, limited to ASCII. A cast cannot replace
these checks: it rejects ``1_000`` and very long integers, and accepts ``40.7d``.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions.text import starts_with_any

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long values.
_DIGITS_PATTERN = r"\d++(?:_\d++)*+"
_DECIMAL_PATTERN = rf"(?:{_DIGITS_PATTERN}(?:\.(?:{_DIGITS_PATTERN})?+)?+|\.{_DIGITS_PATTERN})(?:[eE][+-]?+{_DIGITS_PATTERN})?+"
_INTEGER_PATTERN = rf"\A\s*+[+-]?+{_DIGITS_PATTERN}\s*+\z"
_FLOAT_PATTERN = rf"\A\s*+[+-]?+(?:{_DECIMAL_PATTERN}|(?i:infinity|inf|nan))\s*+\z"


def _may_be_numeric(text: Column) -> Column:
    """Prefilter with cheap byte comparisons so that most words and all dates skip regex matching.

    Whitespace, signs, the decimal point and digits all sort before the colon.
    """
    return (text < ":") & ~text.contains("/")


def is_integer(text: Column) -> Column:
    """Check whether the text is an integer of any size. Returns null for null input."""
    return _may_be_numeric(text) & text.rlike(_INTEGER_PATTERN)


def is_float(text: Column) -> Column:
    """Check whether the text is a number, including integers, ``nan`` and infinity. Returns null for null input."""
    return (_may_be_numeric(text) | starts_with_any(text, "iInN")) & text.rlike(
        _FLOAT_PATTERN
    )


def integer_value(text: Column) -> Column:
    """Cast text that passes :func:`is_integer` to bigint. Returns null on 64-bit overflow."""
    return F.replace(text, F.lit("_")).try_cast("bigint")


def float_value(text: Column) -> Column:
    """Cast text that passes :func:`is_float` to double."""
    return F.replace(text, F.lit("_")).try_cast("double")


def parse_number(text: Column) -> Column:
    """Parse arbitrary text as a double. Returns null if it is not numeric."""
    return float_value(F.when(text.rlike(_FLOAT_PATTERN), text))


def is_finite(number: Column) -> Column:
    """Check that the number is neither infinite nor NaN. Relies on Spark sorting NaN above infinity."""
    return F.abs(number.cast("double")) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)
