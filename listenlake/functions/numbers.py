"""Exact arithmetic expressions with safe handling of division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod, when


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", dividend, divisor)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, truncated toward zero, or null if the divisor is zero."""
    return integer_divide(dividend, when(divisor != 0, divisor))


def floor_to(number: Column, step: int) -> Column:
    """Round an integer down to a multiple of `step`."""
    return number - pmod(number, lit(step))


def ceil_to(number: Column, step: int) -> Column:
    """Round an integer up to a multiple of `step`."""
    return number + pmod(-number, lit(step))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, rounding half up to one decimal place. Integer arithmetic ensures 6.25 rounds to 6.3."""
    return safe_divide(numerator * 20 + denominator, denominator * 2) / lit(10.0)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator, rounded half up to one decimal place."""
    return ratio(numerator * 100, denominator)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)
