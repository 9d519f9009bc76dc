"""Numeric string parsing and exact 64-bit integer arithmetic.

Strings are validated with a regex before casting, because Spark's casts also accept forms such as
``1d`` or ``NaN``, and each failed cast incurs the cost of a JVM exception.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardmill.functions.text import strip
from cardmill.plans.evaluation import let

_DIGITS = r"\A[0-9]+\z"
_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?\z"


def _cast_matching(text: Column, pattern: str, dtype: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(dtype))


def parse_digits(text: Column) -> Column:
    """Parse a digits-only string as a long; null on invalid input or overflow."""
    return _cast_matching(text, _DIGITS, "long")


def parse_integer(text: Column | str) -> Column:
    """Parse an optionally signed and padded integer; null on invalid input or overflow."""
    return _cast_matching(strip(text), _INTEGER, "long")


def parse_decimal(text: Column | str) -> Column:
    """Parse an optionally padded number in plain or scientific notation; null on invalid input."""
    return _cast_matching(strip(text), _DECIMAL, "double")


def parse_whole_number(text: Column) -> Column:
    """Parse a number with no fractional part: 7, 7.0 and 0.7e1 return 7, and 7.5 returns null."""

    def cast_if_whole(number: Column) -> Column:
        return F.when((number % 1 == 0) & (F.abs(number) <= 2**53), number.cast("long"))

    return F.coalesce(
        _cast_matching(text, _INTEGER, "long"), let(parse_decimal(text), cast_if_whole)
    )


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide ``value`` by a positive ``divisor``, rounding down."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )
