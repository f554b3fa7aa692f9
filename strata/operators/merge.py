"""Merging changes into tables without a transactional table format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert_latest(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``changes`` replace target rows with the same keys; new keys are inserted.

    ``changes`` must already hold one row per key. Written as an anti join plus a
    union, so both sides are shuffled once on the keys and nothing is collected.
    Both inputs must have the same columns.
    """
    kept = target.join(changes.select(*keys), on=list(keys), how="left_anti")
    return kept.unionByName(changes)


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Conditional update: ``assignments`` apply where ``predicate`` is true; other
    rows (and rows where the predicate is NULL) keep their values."""
    cond = F.coalesce(predicate, F.lit(False))
    return df.withColumns({name: F.when(cond, value).otherwise(F.col(name)) for name, value in assignments.items()})


def snapshot_as_of(df: DataFrame, loaded_at: str, at) -> DataFrame:
    """Rows loaded at or before ``at``; deduplicate afterwards to rebuild the table."""
    return df.where(F.col(loaded_at) <= F.lit(at))


def replace_range(old: DataFrame, fresh: DataFrame, column: str, start, end) -> DataFrame:
    """Old rows outside ``[start, end)`` of ``column`` plus the fresh rows inside it.

    Rows of ``old`` whose ``column`` is NULL are outside every range and kept.
    """
    c = F.col(column)
    inside = (c >= F.lit(start)) & (c < F.lit(end))
    return old.where(~F.coalesce(inside, F.lit(False))).unionByName(fresh.where(inside))
