"""Column helpers for raw numbers and strings: finiteness checks, strict parsing and trimming."""

import json
import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, cos, from_json, lit, sin, when

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
ZERO_TOLERANCE = 1e-12
TRIG_FUNCTIONS = {"sin": sin, "cos": cos}

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`{}`".format(name.replace("`", "``")))


def constant(value: list | dict, data_type: str) -> Column:
    """Build a constant array or map from a single JSON literal, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. They are the only numbers for which ``x * 0 != 0``."""
    return when(value * 0.0 == 0, value)


def positive_or_null(value: Column) -> Column:
    """Return ``value`` if it is finite and positive, otherwise null."""
    return when((value > 0) & (value < math.inf), value)


def positive_indicator(value: Column) -> Column:
    """Return 1 if ``value`` is finite and positive, otherwise 0."""
    return positive_or_null(value).isNotNull().cast("int")


def snap_to_zero(value: Column) -> Column:
    """Round near-zero floating-point error, such as the result of sin(pi), to exactly zero."""
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def wave(value: Column, period: float, trig_name: str) -> Column:
    """Return the sine or cosine of ``2 * pi * value / period``."""
    return TRIG_FUNCTIONS[trig_name](2 * math.pi * value / float(period))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; by default ``trim`` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an integer string as ``data_type``; return null if invalid or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double; return null if invalid or non-finite.

    The regex rejects formats that a plain cast would accept, such as ``1f`` or ``0x1p3``.
    """
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))
