"""Tables with history: versions with validity spans, and lookups of the version that held at a time.

Both operators window rows within (key, day) only. A small table with one row per
key and day carries values from day to day, so a key that holds a third of all
rows is spread over its days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.windows import ordered_neighbours

_DAY = "__day"


def _neighbours(df: DataFrame, key: str, at: str, value: str) -> DataFrame:
    return ordered_neighbours(
        df,
        buckets=[F.col(key), F.to_date(at)],
        order=[F.col(at).asc()],
        value=value,
        prev_name="__prev",
        next_name="__next",
        default=F.lit(None).cast(df.schema[value].dataType),
        within=1,
    )


def numbered(df: DataFrame, key: str, at: str, name: str) -> DataFrame:
    """Number the rows of each ``key`` from 1 in the order of ``at``, which must be unique per key."""
    daily = df.withColumn(_DAY, F.to_date(at))
    earlier = Window.partitionBy(key).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    counts = daily.groupBy(key, _DAY).agg(F.count(F.lit(1)).alias("__n"))
    before = counts.select(F.col(key).alias("__key"), F.col(_DAY).alias("__on"), F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    placed = daily.withColumn("__place", F.row_number().over(Window.partitionBy(key, _DAY).orderBy(at)))
    joined = placed.join(before, F.col(key).eqNullSafe(F.col("__key")) & (F.col(_DAY) == F.col("__on")))
    return joined.select(*df.columns, (F.col("__before") + F.col("__place")).cast("int").alias(name))


def versions(statements: DataFrame, key: str, at: str, values: Sequence[str]) -> DataFrame:
    """Turn statements of a key's ``values`` as of ``at`` into versions with validity spans.

    Give one statement per key and time, without NULL times. A statement that
    repeats the one before it (NULL equals NULL) adds nothing. Returns ``key``,
    ``version`` (from 1), the values, ``valid_from``, ``valid_to`` (the next
    version's start, NULL for the last) and ``is_current``.
    """
    stated = statements.select(key, F.col(at).alias("valid_from"), F.struct(*values).alias("__stated"))
    compared = _neighbours(stated, key, "valid_from", "__stated")
    changed = compared.where(~F.col("__stated").eqNullSafe(F.col("__prev"))).select(stated.columns)
    starts = changed.withColumn("__start", F.struct("valid_from"))
    spans = _neighbours(starts, key, "valid_from", "__start").withColumn("valid_to", F.col("__next.valid_from"))
    return numbered(spans.select(*changed.columns, "valid_to"), key, "valid_from", "version").select(
        key, "version", *[F.col("__stated")[v].alias(v) for v in values], "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def as_of(facts: DataFrame, history: DataFrame, key: str, at: str, values: Sequence[str], start: str = "valid_from") -> DataFrame:
    """Add the ``values`` that ``history`` held for each fact's ``key`` at the time ``at``.

    A version holds from its ``start`` on, until the key's next one starts. Every
    fact stays exactly once; the values are NULL where no version had started, and
    for a NULL key or time. Facts and versions are merged in time order, so the
    work grows with their sum, never with their product.
    """
    fact, held = F.struct(*facts.columns), F.struct(*[history[v] for v in values])
    nothing = F.lit(None)
    timed = facts.where(F.col(at).isNotNull() & F.col(key).isNotNull())
    started = history.where(F.col(start).isNotNull() & F.col(key).isNotNull())
    kinds = {"__fact": timed.select(fact.alias("x")).schema["x"].dataType, "__held": started.select(held.alias("x")).schema["x"].dataType}
    both = timed.select(F.col(key).alias("__key"), F.col(at).alias("__at"), fact.alias("__fact"), nothing.cast(kinds["__held"]).alias("__held")).unionByName(
        started.select(F.col(key).alias("__key"), F.col(start).alias("__at"), nothing.cast(kinds["__fact"]).alias("__fact"), held.alias("__held"))
    ).withColumn(_DAY, F.to_date("__at"))

    so_far = Window.partitionBy("__key", _DAY).orderBy(F.col("__at"), F.col("__fact").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    merged = both.withColumn("__now", F.last("__held", ignorenulls=True).over(so_far)).where(F.col("__fact").isNotNull())

    # Per key and day the version with which the day ends; days before pass theirs on.
    ends = both.groupBy("__key", _DAY).agg(F.max_by("__held", F.when(F.col("__held").isNotNull(), F.col("__at"))).alias("__end"))
    earlier = Window.partitionBy("__key").orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(F.col("__key").alias("__of"), F.col(_DAY).alias("__on"), F.last("__end", ignorenulls=True).over(earlier).alias("__carried"))
    found = merged.join(carried, (F.col("__key") == F.col("__of")) & (F.col(_DAY) == F.col("__on"))).withColumn("__v", F.coalesce("__now", "__carried"))
    dated = found.select("__fact.*", *[F.col("__v")[v].alias(v) for v in values])
    undated = facts.where(F.col(at).isNull() | F.col(key).isNull())
    return dated.unionByName(undated.withColumns({v: nothing.cast(history.schema[v].dataType) for v in values}))
