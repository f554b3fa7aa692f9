"""Parsing text times and bucketing timestamps.

Every function assumes the session time zone is UTC (see ``strata.session``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The only accepted text form of an event time.
EXACT_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"

# Shape checks that make each pattern exact: two-digit month/day/hour fields,
# four-digit years, nothing before or after, not even a line break. The date parser then rejects
# impossible calendar dates such as 2025-02-30.
_SHAPES = {
    "yyyy-MM-dd HH:mm:ss": r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z",
    "yyyy-MM-dd": r"^\d{4}-\d{2}-\d{2}\z",
    "dd/MM/yyyy": r"^\d{2}/\d{2}/\d{4}\z",
    "yyyy/MM/dd": r"^\d{4}/\d{2}/\d{2}\z",
    "MM-dd-yyyy": r"^\d{2}-\d{2}-\d{4}\z",
}


def _shape(fmt: str) -> str:
    if fmt not in _SHAPES:
        raise ValueError(f"no exact shape known for format {fmt!r}")
    return _SHAPES[fmt]


def parse_exact_timestamp(c: Column, fmt: str = EXACT_TIMESTAMP, strict: bool = False) -> Column:
    """Text -> timestamp only when the text has exactly the form ``fmt``; else NULL.

    With ``strict``, other text fails the job instead; NULL stays NULL.
    """
    # A plain cast reads this one form much faster than a pattern does.
    parsed = c.try_cast("timestamp") if fmt == EXACT_TIMESTAMP else F.try_to_timestamp(c, F.lit(fmt))
    exact = F.when(c.rlike(_shape(fmt)), parsed)
    if not strict:
        return exact
    return F.when(exact.isNotNull() | c.isNull(), exact).otherwise(F.raise_error(F.concat(F.lit(f"not of the form {fmt}: "), c)))


def parse_date_formats(c: Column, formats: Sequence[str]) -> Column:
    """Try each exact date format in order on ``c``; the first that fits wins."""
    tries = [F.when(c.rlike(_shape(fmt)), F.try_to_date(c, fmt)) for fmt in formats]
    return F.coalesce(*tries) if len(tries) > 1 else tries[0]


def day_of(ts: Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(ts)


def hour_of(ts: Column) -> Column:
    """Start of the hour containing ``ts``."""
    return F.date_trunc("hour", ts)


def month_of(ts: Column) -> Column:
    """First day of the calendar month of ``ts``, as a date."""
    return F.trunc(F.to_date(ts), "month")


def yyyymmdd_key(ts: Column) -> Column:
    """Integer date key such as 20250131; NULL for a NULL time."""
    d = F.to_date(ts)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
