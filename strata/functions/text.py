"""Text clean-up."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and no-break spaces stay."""
    return F.trim(c)


def normalize_email(c: Column) -> Column:
    """Trim outer spaces, then lower-case (Unicode)."""
    return F.lower(F.trim(c))


def upper_text(c: Column) -> Column:
    return F.upper(c)
