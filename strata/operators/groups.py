"""Groups of things that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import fresh_dir
from strata.sources.tables import write_and_read


def _towards_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang every node's neighbours (all smaller ones, or all larger ones) on the least of its neighbourhood."""
    seen = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo"))) if larger_only else edges
    seen = seen.select(F.col("hi").alias("node"), F.col("lo").alias("other"))
    least = seen.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("least"))
    moved = seen.where(F.col("other") > F.col("node")) if larger_only else seen
    hung = moved.join(least, "node").select(F.col("other").alias("hi"), F.col("least").alias("lo"))
    if not larger_only:
        hung = hung.unionByName(least.select(F.col("node").alias("hi"), F.col("least").alias("lo")))
    return hung.where(F.col("hi") != F.col("lo")).distinct()


def connected_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """For every node that a link joins to another one: ``node`` and ``least``, the smallest node of its group.

    Larger and smaller neighbours are hung on the least one in turn until nothing
    moves, so the number of passes grows with the logarithm of the longest chain.
    Every pass is a written table below the shared folder: a lost executor never
    sends the work back to the start. NULL ends and links of a node to itself join
    nothing; without links the result is empty.
    """
    spark = links.sparkSession
    ends = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    edges, state = write_and_read(ends, fresh_dir(spark, "links")), None
    while True:
        edges = write_and_read(_towards_least(_towards_least(edges, True), False), fresh_dir(spark, "links"))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select("lo").distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("least")).unionByName(roots.select(F.col("lo").alias("node"), F.col("lo").alias("least")))
