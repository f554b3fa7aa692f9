"""Approximate aggregates with stated error bounds."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_distinct(c: Column, relative_sd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count; ``relative_sd`` is the standard error.

    At 1 % standard error a 5 % bound is five standard errors wide. Sketches are
    merged map-side, so a large group never ships its raw values.
    """
    return F.approx_count_distinct(c, rsd=relative_sd)


def approx_quantiles(c: Column, probabilities: list[float], accuracy: int = 10000) -> Column:
    """Greenwald-Khanna quantiles; rank error is at most n / ``accuracy``."""
    return F.percentile_approx(c, probabilities, accuracy)
