"""Window operators that stay partitioned at any scale."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_total(df: DataFrame, keys: Sequence[str], value: str, total: str) -> DataFrame:
    """Add the group's sum of ``value`` to every row; NULL keys form one group.

    Computed as a partial/final hash aggregate joined back on the keys with
    NULL-safe equality, rather than a window over each group: a window would put a
    whole (possibly huge) group in one task, the aggregate never holds more than
    one row per group. The join is broadcast by adaptive execution only when the
    aggregated side is measured to be small.
    """
    sums = df.groupBy(*keys).agg(F.sum(value).alias(total))
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(sums[k])
        cond = c if cond is None else cond & c
    return df.join(sums, cond, "left").select(df["*"], sums[total])


def _outside_values(edges: DataFrame, names: list[str], within: int) -> DataFrame:
    """For every bucket the value before its first row (``__before``) and after its last (``__after``).

    A window orders only the last bucket column, inside the earlier ones; buckets
    at its ends look at their neighbours one level up. The top window holds one
    row per value of the first ordered column, however many buckets there are.
    """
    *outer, last = names
    w = Window.partitionBy(*outer).orderBy(F.col(last).asc_nulls_first())
    found = edges.select(*names, F.lag("__last").over(w).alias("__before"), F.lead("__first").over(w).alias("__after"))
    if len(outer) <= within:
        return found
    place = F.struct(last)
    whole = edges.groupBy(*outer).agg(F.min_by("__first", place).alias("__first"), F.max_by("__last", place).alias("__last"))
    above = _outside_values(whole, outer, within).toDF(*[f"__o{n}" for n in outer], "__earlier", "__later")
    same = reduce(and_, [F.col(n).eqNullSafe(F.col(f"__o{n}")) for n in outer])
    return found.join(above, same).select(
        *names,
        F.coalesce("__before", "__earlier").alias("__before"),
        F.coalesce("__after", "__later").alias("__after"),
    )


def ordered_neighbours(
    df: DataFrame,
    buckets: Sequence[Column],
    order: Sequence[Column],
    value: str,
    prev_name: str,
    next_name: str,
    default: Column,
    within: int = 0,
) -> DataFrame:
    """Previous and next ``value`` over the whole table in ``order``.

    With ``within`` = k, the first k bucket columns delimit independent
    sequences (for example a device): neighbours never cross them, and the edge
    table is windowed per sequence instead of as one ordered list.

    ``buckets`` (compared in sequence, NULL first) must be monotone in ``order``:
    all rows of an earlier bucket come before all rows of a later one. Rows are
    windowed within their bucket; the first and last row of each bucket get their
    outside neighbour from a small table of per-bucket edge values, whose size is
    the number of buckets, not the number of rows. Include a block of a unique
    order column in the buckets so that no bucket can grow with the data.
    ``default`` fills the neighbour of the very first and very last row only; a
    NULL neighbouring value stays NULL.
    """
    names = [f"__bucket{i}" for i in range(len(buckets))]
    pos, cnt = "__pos", "__cnt"
    framed = df.withColumns(dict(zip(names, buckets)))
    w = Window.partitionBy(*names).orderBy(*order)
    wall = Window.partitionBy(*names)
    inner = framed.withColumns(
        {
            pos: F.row_number().over(w),
            cnt: F.count(F.lit(1)).over(wall),
            "__lag": F.lag(value, 1).over(w),
            "__lead": F.lead(value, 1).over(w),
        }
    )
    # Values are wrapped in structs, so that a missing neighbour differs from a NULL one.
    wrapped = F.struct(F.col(value).alias("v"))
    edges = inner.where((F.col(pos) == 1) | (F.col(pos) == F.col(cnt))).groupBy(*names).agg(
        F.max_by(wrapped, F.when(F.col(pos) == 1, 1).otherwise(0)).alias("__first"),
        F.max_by(wrapped, F.when(F.col(pos) == F.col(cnt), 1).otherwise(0)).alias("__last"),
    )
    edges = _outside_values(edges, names, within).toDF(*[f"__e{n}" for n in names], "__before", "__after")
    # The edge table has one row per bucket; adaptive execution broadcasts it
    # when its measured size is small and shuffles it otherwise.
    cond = None
    for n in names:
        c = F.col(n).eqNullSafe(F.col(f"__e{n}"))
        cond = c if cond is None else cond & c
    joined = inner.join(edges, cond, "left")
    prev_v = (
        F.when(F.col(pos) > 1, F.col("__lag"))
        .when(F.col("__before").isNotNull(), F.col("__before.v"))
        .otherwise(default)
    )
    next_v = (
        F.when(F.col(pos) < F.col(cnt), F.col("__lead"))
        .when(F.col("__after").isNotNull(), F.col("__after.v"))
        .otherwise(default)
    )
    return joined.withColumns({prev_name: prev_v, next_name: next_v}).select(*df.columns, prev_name, next_name)


def ranks_by_value(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    tiebreak: str,
    block_size: int = 1 << 16,
) -> DataFrame:
    """Row number, rank and dense rank of ``value`` (descending, NULL last) within
    ``group``; the row number breaks ties by ``tiebreak`` (ascending, unique).

    No window ever holds a whole group: ranks come from a histogram of the
    distinct values per group (its window holds one row per distinct value), and
    the position among equal values from counts per block of ``tiebreak`` plus a
    window within one block, so even a group or a tie holding a third of all rows
    is spread over many tasks. Adds ``RowNum``, ``Rank`` and ``DenseRank``.
    """
    blk = "__blk"
    keyed = df.withColumn(blk, F.floor(F.col(tiebreak) / F.lit(block_size)))
    hist = keyed.groupBy(*group, value).agg(F.count(F.lit(1)).alias("__c"))
    by_value = Window.partitionBy(*group).orderBy(F.col(value).desc_nulls_last())
    above = Window.partitionBy(*group).orderBy(F.col(value).desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    hist = hist.select(
        *group,
        value,
        (F.coalesce(F.sum("__c").over(above), F.lit(0)) + 1).alias("__rank"),
        F.dense_rank().over(by_value).alias("__dense"),
    )
    blocks = keyed.groupBy(*group, value, blk).agg(F.count(F.lit(1)).alias("__bc"))
    before_block = Window.partitionBy(*group, value).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*group, value, blk, F.coalesce(F.sum("__bc").over(before_block), F.lit(0)).alias("__pre"))
    within = Window.partitionBy(*group, value, blk).orderBy(F.col(tiebreak).asc())
    ranked = keyed.withColumn("__in_block", F.row_number().over(within))

    def same(left_cols, right):
        cond = None
        for c in left_cols:
            e = ranked[c].eqNullSafe(right[c])
            cond = e if cond is None else cond & e
        return cond

    out = ranked.join(hist, same([*group, value], hist), "left").select(
        ranked["*"], hist["__rank"], hist["__dense"])
    out = out.join(blocks, same([*group, value, blk], blocks), "left").select(out["*"], blocks["__pre"])
    return out.select(
        *df.columns,
        (F.col("__rank") + F.col("__pre") + F.col("__in_block") - 1).cast("int").alias("RowNum"),
        F.col("__rank").cast("int").alias("Rank"),
        F.col("__dense").cast("int").alias("DenseRank"),
    )
