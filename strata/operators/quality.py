"""Data-quality rules: row rules with reasons, key checks and schema checks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


@dataclass(frozen=True)
class Rule:
    """A named rule; ``broken`` is true when a row breaks it.

    A NULL from ``broken`` counts as not broken, so write it NULL-safe.
    """

    code: str
    broken: Column


def apply_rules(df: DataFrame, rules: Sequence[Rule], exclusive: Rule | None = None,
                reasons: str = "reasons") -> DataFrame:
    """Add ``reasons``: codes of the broken rules, in rule order (empty when none).

    A row breaking ``exclusive`` (such as an unparseable line) gets only that code.
    """
    listed = F.filter(
        F.array(*[F.when(F.coalesce(r.broken, F.lit(False)), F.lit(r.code)) for r in rules]),
        lambda x: x.isNotNull(),
    )
    if exclusive is not None:
        listed = F.when(F.coalesce(exclusive.broken, F.lit(False)), F.array(F.lit(exclusive.code))).otherwise(listed)
    return df.withColumn(reasons, listed)


ROUTE = "_route"


def route_by_rules(df: DataFrame, rules: Sequence[Rule], exclusive: Rule | None = None,
                   reasons: str = "reasons") -> DataFrame:
    """Every row with its ``reasons`` and a ``_route`` of 'good' or 'quarantine'.

    Written partitioned by ``_route``, one pass produces both the good-rows table
    (``<path>/_route=good``) and the quarantine table (``<path>/_route=quarantine``).
    """
    tagged = apply_rules(df, rules, exclusive, reasons)
    return tagged.withColumn(ROUTE, F.when(F.size(reasons) == 0, F.lit("good")).otherwise(F.lit("quarantine")))


def split_by_rules(df: DataFrame, rules: Sequence[Rule], exclusive: Rule | None = None,
                   reasons: str = "reasons") -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantined rows with reasons). Every row lands in exactly one."""
    tagged = apply_rules(df, rules, exclusive, reasons)
    good = tagged.where(F.size(reasons) == 0).drop(reasons)
    bad = tagged.where(F.size(reasons) > 0)
    return good, bad


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values on two or more rows, and NULL keys.

    Returns ``keys, row_count, distinct_rows`` where ``distinct_rows`` counts the
    different full rows sharing the key. Both steps are hash aggregates with
    map-side combining, so a very frequent key costs one partial row per task.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_key = distinct_rows.groupBy(*keys).agg(
        F.sum("__n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return per_key.where((F.col("row_count") >= 2) | any_null)


class SchemaMismatch(ValueError):
    """A batch does not fit the declared schema; ``problems`` lists why."""

    def __init__(self, problems: list[str]):
        super().__init__("; ".join(problems))
        self.problems = problems


def _fits(actual: DataType, declared: DataType) -> bool:
    return actual == declared


def schema_problems(actual: StructType, declared: StructType, allow_extra: bool = False) -> list[str]:
    problems = []
    have = {f.name: f for f in actual.fields}
    want = {f.name: f for f in declared.fields}
    for name, field in want.items():
        if name not in have:
            problems.append(f"missing column {name} {field.dataType.simpleString()}")
        elif not _fits(have[name].dataType, field.dataType):
            problems.append(
                f"column {name} is {have[name].dataType.simpleString()}, declared {field.dataType.simpleString()}"
            )
        elif not field.nullable and have[name].nullable:
            problems.append(f"column {name} may hold NULL, declared NOT NULL")
    if not allow_extra:
        for name in have:
            if name not in want:
                problems.append(f"unexpected column {name}")
    return problems


def enforce_schema(df: DataFrame, declared: StructType, allow_extra: bool = False) -> DataFrame:
    """Return ``df`` in the declared column order, or raise :class:`SchemaMismatch`.

    The check is on the schema only (no data pass): a batch that is missing a
    column, has an unexpected one, or has a column of another type is rejected
    as a whole rather than silently cast, NULL-filled or dropped.
    """
    problems = schema_problems(df.schema, declared, allow_extra)
    if problems:
        raise SchemaMismatch(problems)
    return df.select(*[F.col(f.name) for f in declared.fields])


def evolve_union(older: DataFrame, newer: DataFrame, order: Sequence[str] | None = None) -> DataFrame:
    """Rows of both batches matched by column name; columns only one side has are
    NULL on the other. Columns of one name must agree in type."""
    left = {f.name: f.dataType for f in older.schema.fields}
    for f in newer.schema.fields:
        if f.name in left and left[f.name] != f.dataType:
            raise SchemaMismatch([f"column {f.name} is {left[f.name].simpleString()} in the older batch "
                                  f"and {f.dataType.simpleString()} in the newer one"])
    out = older.unionByName(newer, allowMissingColumns=True)
    return out.select(*order) if order else out
