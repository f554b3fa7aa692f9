"""Exact top-k inner products with a bit-sliced index.

Vector components are quantised to integers. A block of rows is stored as one
bitmap per component and bit. A query's scores are the sum of its components
times these slices; the sum is formed for all rows of a block at once by
carry-save additions on the bitmaps. The best rows are then selected from the
most significant score bit downwards, and ties at the border go to the smaller
id. Queries and rows are dealt out in blocks of bounded size; every query meets
every block, and the few best rows of all blocks are merged per query.

Nulls and odd rows: vectors that are null, empty or hold null or non-finite
components take no part. Vectors are compared with those of equal length only.
Rows that repeat an id are separate candidates, except for queries of that id.
With fewer than k candidates all are returned; an empty table gives none.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.text import text_session

#: Stored rows are copied once per group of queries, so these groups are large; queries are few and are copied once per block of rows.
ROWS, QUERIES = 16_384, 4_096
BEST = "query_id long, vec_id long, score long"


def slices(values: np.ndarray, bits: int) -> np.ndarray:
    """Bitmaps of non-negative integers (rows x components), as components x bits x 64-row words."""
    padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.uint64)
    padded[: len(values)] = values
    planes = (padded.T[:, None, :] >> np.arange(bits, dtype=np.uint64)[:, None]) & np.uint64(1)
    return np.packbits(planes.astype(np.uint8), axis=2, bitorder="little").view("<u8")


def added(by_weight: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """Sum bitmaps, given by the power of two that they count; three of a kind become one and a carry."""
    out, weight = [], 0
    while weight <= max(by_weight, default=-1):
        parts = by_weight.pop(weight, [])
        if not parts:
            out.append(None)
            weight += 1
            continue
        maps = np.concatenate(parts)
        while len(maps) > 1:
            n = len(maps) // 3
            if n:
                a, b, c = maps[:n], maps[n : 2 * n], maps[2 * n : 3 * n]
                either = a ^ b
                carry, maps = (a & b) | (either & c), np.concatenate([either ^ c, maps[3 * n :]])
            else:
                carry, maps = maps[:1] & maps[1:], maps[:1] ^ maps[1:]
            by_weight.setdefault(weight + 1, []).append(carry)
        out.append(maps[0])
        weight += 1
    return out


def ones(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


def top_rows(score: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the k best rows; of equally good ones at the border, the first."""
    sure, open_ = np.zeros_like(allowed), allowed
    for bitmap in reversed(score):
        higher = open_ & bitmap if bitmap is not None else np.zeros_like(open_)
        if ones(sure) + ones(higher) > k:
            open_ = higher
        else:
            sure, open_ = sure | higher, open_ ^ higher
    numbers = lambda b: np.flatnonzero(np.unpackbits(b.view(np.uint8), bitorder="little"))
    chosen = numbers(sure)
    return np.concatenate([chosen, numbers(open_)[: k - len(chosen)]])


def best_of_block(k: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        rows = group[~group["is_query"]].sort_values("id", kind="stable")
        queries, found = group[group["is_query"]], []
        if not len(rows) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids, values = rows["id"].to_numpy(), np.stack(rows["v"].to_numpy()).astype(np.int64)
        low = values.min()
        bits = max(1, int(values.max() - low).bit_length())
        index = slices((values - low).astype(np.uint64), bits)
        for query_id, q in zip(queries["id"], np.stack(queries["v"].to_numpy()).astype(np.int64), strict=True):
            # A negative component adds the complement, which only shifts all scores by the same amount.
            by_weight: dict[int, list[np.ndarray]] = {}
            sizes = np.abs(q)
            for bit in range(int(sizes.max()).bit_length()):
                has = (sizes >> bit) & 1 == 1
                maps = np.concatenate([index[has & (q > 0)], ~index[has & (q < 0)]])
                for j in range(bits):
                    if len(maps):
                        by_weight.setdefault(bit + j, []).append(maps[:, j])
            others = np.zeros(index.shape[2] * 64, np.uint8)
            others[: len(ids)] = ids != query_id
            chosen = top_rows(added(by_weight), np.packbits(others, bitorder="little").view("<u8"), k)
            found.append(np.stack([np.full(len(chosen), query_id), ids[chosen], values[chosen] @ q]))
        return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["query_id", "vec_id", "score"])

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per query the k rows with the highest integer inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    A component x counts as ``floor(scale * x)``.
    """
    text_session(vectors.sparkSession)
    finite = F.forall(vector_col, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = F.transform(vector_col, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    rows = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), whole.alias("v"))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = -(-total // ROWS), -(-asking // QUERIES)
    own = F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))).alias("block")
    of = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(max(1, groups))).alias("group")
    every = lambda n, name: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, n) - 1).cast("long"))).alias(name)
    stored = rows.select(F.lit(False).alias("is_query"), "id", "v", own, every(groups, "group"))
    asked = rows.where("asks").select(F.lit(True).alias("is_query"), "id", "v", every(blocks, "block"), of)
    best = stored.unionByName(asked).groupBy("block", "group", F.size("v")).applyInPandas(best_of_block(k), BEST)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_k(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
