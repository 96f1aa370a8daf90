"""Numeric helpers that preserve precision on large counts and avoid division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod, try_divide, when

from certloom.functions.text import to_column


def floor_div(dividend: Column | str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without converting to floating point."""
    dividend = to_column(dividend)
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def ceil_div(dividend: Column | str, divisor: int) -> Column:
    """Divide integers, rounding toward positive infinity."""
    return floor_div(to_column(dividend) + (divisor - 1), divisor)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage, or null if the denominator is 0."""
    return try_divide(to_column(numerator) * 100.0, denominator)


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return (to_column(value) > float("-inf")) & (to_column(value) < float("inf"))


def sum_where(condition: Column, amount: Column | str) -> Column:
    """Return an aggregate that sums `amount` over rows matching `condition`. Other rows contribute 0."""
    return F.sum(when(condition, to_column(amount)).otherwise(0))
