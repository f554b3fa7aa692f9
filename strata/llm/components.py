"""Connected components of a graph given as a table of links, by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import saved


def components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (long ``a``, long ``b``) the smallest node it can reach: ``node``, ``root``.

    Links are rewired in turn to the smallest neighbour, once among larger
    nodes and once among smaller ones, until every node hangs on its root. The
    number of passes grows with the logarithm of the longest chain. Each pass
    is written to the shared folder. Nodes with many links are aggregated
    before they are shuffled. No links give an empty result.
    """
    now, before = saved(links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links"), None
    while True:
        both = now.unionByName(now.selectExpr("b AS a", "a AS b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) AS m")
        up = both.where("b > a").join(least, "a").selectExpr("b AS a", "m AS b").distinct()
        root = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(root, "a").where("b <> m").selectExpr("b AS a", "m AS b")
        # Links that repeat here are merged by the next pass; the last pass has one for each node.
        now = saved(down.unionByName(root.selectExpr("a", "m AS b")), "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return now.selectExpr("a AS node", "b AS root").unionByName(now.selectExpr("b AS node", "b AS root").distinct())
