"""Labels derived from a single column."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def value_segment(tier: Column) -> Column:
    """'High-Value' for tier exactly 'Premium', otherwise 'Standard-Value' (NULL too)."""
    return F.when(tier == F.lit("Premium"), F.lit("High-Value")).otherwise(F.lit("Standard-Value"))


def score_band(score: Column) -> Column:
    """>= 90 'Senior', >= 70 'Mid-Level', otherwise 'Junior'; NULL stays NULL."""
    return (
        F.when(score >= 90, F.lit("Senior"))
        .when(score >= 70, F.lit("Mid-Level"))
        .when(score.isNotNull(), F.lit("Junior"))
    )


def coalesce_default(c: Column, default: str) -> Column:
    return F.coalesce(c, F.lit(default))
