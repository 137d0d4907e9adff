"""Arithmetic expressions that behave the same with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def ieee_divide(dividend: Column, divisor: Column) -> Column:
    """Divide with IEEE 754 semantics: a zero divisor gives signed infinity, and 0/0 gives NaN.

    Spark would raise an error or return null instead, and a null ratio would drop a sale that only
    lacks a reference value. The fallback relies on the reciprocal of zero being infinity of the same sign.
    """
    return F.coalesce(F.try_divide(dividend, divisor), dividend * F.pow(divisor, -1))


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null input."""
    return F.abs(value) < math.inf


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def percentage(part: Column, total: Column) -> Column:
    """Return the unrounded percentage, or null if the total is zero."""
    return F.try_divide(part * 100.0, total)


def rounded_percentage(part: Column, total: Column) -> Column:
    """Return the percentage of two counts, rounded exactly to two decimals (half-even); null if the total is zero."""
    divisor = F.nullif(total, F.lit(0))
    basis_points = integer_divide(part * 10_000, divisor)
    twice_remainder = 2 * (part * 10_000 % divisor)
    should_round_up = twice_remainder + basis_points % 2 > divisor
    return (basis_points + should_round_up.cast("bigint")) / 100.0
