"""Deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row in ``order`` (give the newest-first order).

    Planned as a per-key top-1 (``row_number() = 1``), which Spark executes with a
    group limit on both sides of the shuffle on ``keys``. Give an order that covers
    every output column if the survivor must not depend on partitioning.
    """
    rank = "__keep_rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct full row; NULL equals NULL and NaN equals NaN.

    A hash aggregate on all columns, so copies are merged map-side before the shuffle.
    """
    return df.dropDuplicates()
