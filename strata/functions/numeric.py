"""Arithmetic helpers: exact rounding, unit conversion, safe division."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up(c: Column, places: int = 2) -> Column:
    """Round half away from zero (Spark's ``round``; not banker's ``bround``)."""
    return F.round(c, places)


def fahrenheit_to_celsius(f: Column) -> Column:
    """(f - 32) * 5 / 9, rounded half away from zero to two places."""
    return F.round((f - F.lit(32)) * F.lit(5) / F.lit(9), 2)


def celsius_to_fahrenheit(c: Column) -> Column:
    """c * 9 / 5 + 32, unrounded."""
    return c * F.lit(9) / F.lit(5) + F.lit(32)


def bonus(salary: Column, ratio: str = "0.10", result_type: str = "decimal(13,3)") -> Column:
    """Salary times a decimal ratio, computed exactly in decimal arithmetic."""
    return (salary * F.lit(Decimal(ratio))).cast(result_type)


def safe_divide(a: Column, b: Column) -> Column:
    """a / b, NULL when ``b`` is zero or NULL instead of failing."""
    return F.try_divide(a, b)


#: Decimals of single values that a mean keeps.
MEAN_DIGITS = 9


def rounded_mean(c: Column, places: int = 2) -> Column:
    """Aggregate: the exact mean of values with at most nine decimals, rounded
    once, half away from zero, to ``places`` decimals; as a double.

    The values are summed as whole units of 10^-9, so the result does not depend
    on summation order or partitioning. NULL and NaN values are ignored; an
    empty group gives NULL. Whole numbers and the units after the point are summed
    apart, as longs: a decimal for every row would take most of the time. Groups
    whose sum in these units fits a long need no decimal at all.
    """
    valid = F.when(~F.isnan(c), c)
    one = F.lit(10.0**MEAN_DIGITS)
    units = F.rint(valid * one)
    after_point = units % one
    wholes, parts = (F.sum(part.try_cast("bigint")) for part in ((units - after_point) / one, after_point))
    n = F.count(valid)

    def mean(units: Column, twice: Column, step: Column) -> Column:
        return F.call_function("div", twice + step, step * 2).cast("double") * F.signum(units) / F.lit(10.0**places)

    short = wholes * F.lit(10**MEAN_DIGITS) + parts
    long = wholes.cast("decimal(19,0)") * F.lit(10**MEAN_DIGITS).cast("decimal(10,0)") + parts.cast("decimal(19,0)")
    step = F.lit(10 ** (MEAN_DIGITS - places))
    fits = (F.abs(wholes) < 10**MEAN_DIGITS) & (n < 10**MEAN_DIGITS)
    return F.when(n > 0, F.when(fits, mean(short, F.abs(short) * 2, step * n)).otherwise(mean(
        long, F.abs(long).cast("decimal(32,0)") * F.lit(2).cast("decimal(1,0)"), step.cast("decimal(10,0)") * n.cast("decimal(15,0)"))))
