"""Rank all documents for every query text by weighted terms, with whole-number scores.

The index is partitioned by term: each term has an owner, rare terms the first and
frequent terms the last. Queries travel in bundles, one per block of documents.
At every owner a bundle meets the postings of that owner's terms, adds their
contributions to the sparse document scores that it carries, and moves on. After
the last owner each bundle gives its best documents, and the best of all blocks are
ranked. Bundles and blocks have a bounded size, and a term that every document
holds is spread over all blocks.

A term found in ``df`` of N documents weighs ``floor(1000 * ln((2N + 2) / (2 df + 1)))``.
Terms are runs of letters and digits; only ``A-Z`` are lower-cased. They are compared
by 64-bit hashes.

Nulls and odd rows: null texts and texts without terms are no documents. Rows that
repeat an id are ranked one by one, rows without an id after their equals. Repeated
rows of queries count once. Without documents or queries the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.text import ALPHANUMERIC, Words, broadcast_if_small, saved, text_session

#: Places of the table that tells which terms may occur in a query; bounds what every task is sent.
PLACES = 1 << 20
DOCS_A_BLOCK = 2000
QUERIES_A_BUNDLE = 500
#: Shares of all documents; a term found in more of them belongs to the next owner.
OWNER_LIMITS = (0.01, 0.1)
NO_ID = 2**63 - 1

COUNTED = "id long, n long, terms array<long>, counts array<int>"


def counted(wanted: np.ndarray | None = None):
    """Per text with terms their number ``n``, and each different term, if ``wanted`` at its place, with its occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column("text"), letters=ALPHANUMERIC)
            sizes = np.diff(words.first)
            text, term = np.repeat(np.arange(len(sizes)), sizes), words.hashes
            if wanted is not None:
                kept = wanted[term % np.uint64(PLACES)]
                text, term = text[kept], term[kept]
            order = np.lexsort((term, text))
            text, term = text[order], term[order]
            begins = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (term[1:] != term[:-1]))[: len(text)])
            times = np.diff(np.append(begins, len(text))).astype(np.int32)
            ends = np.searchsorted(text[begins], np.arange(len(sizes) + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in (term[begins].view(np.int64), times)]
            found = pa.record_batch([batch.column("id"), pa.array(sizes.astype(np.int64)), *lists], ["id", "n", "terms", "counts"])
            yield found.filter(pa.array(sizes > 0))

    return run


BUNDLES = "bundle long, block long, query long, terms array<long>, weights array<long>, rows array<long>, ids array<long>, scores array<long>"


def flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column and where each list begins and ends."""
    lists = column.combine_chunks()
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def served(best: int | None):
    """What an owner does for a bundle: add its terms' contributions; with ``best``, keep only so many documents per query."""

    def run(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        term, row, doc, gain = (postings.column(c).to_numpy().astype(np.int64) for c in ("term", "row", "id", "gain"))
        order = np.argsort(term, kind="stable")
        term, row, doc, gain = term[order], row[order], doc[order], gain[order]
        terms, term_at = flat(bundle.column("terms"))
        weights, _ = flat(bundle.column("weights"))
        rows, row_at = flat(bundle.column("rows"))
        ids, scores = flat(bundle.column("ids"))[0], flat(bundle.column("scores"))[0]

        met, first = np.unique(np.concatenate([row, rows]), return_index=True)
        names = np.concatenate([doc, ids])[first]
        slot, carried = np.searchsorted(met, row), np.searchsorted(met, rows)
        begins, ends = np.searchsorted(term, terms, "left"), np.searchsorted(term, terms, "right")
        kept, sums = [], []
        for q in range(bundle.num_rows):
            total = np.zeros(len(met), np.int64)
            total[carried[row_at[q] : row_at[q + 1]]] = scores[row_at[q] : row_at[q + 1]]
            for t in range(term_at[q], term_at[q + 1]):
                a, b = begins[t], ends[t]
                total[slot[a:b]] += weights[t] * gain[a:b]
            found = np.flatnonzero(total)
            if best is not None and len(found) > best:
                least = -np.partition(-total[found], best - 1)[best - 1]
                found = found[total[found] >= least]
                found = found[np.lexsort((met[found], names[found], -total[found]))[:best]]
            kept.append(found)
            sums.append(total[found])
        offsets = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in kept])]).astype(np.int32))
        at = np.concatenate([*kept, np.empty(0, np.int64)]).astype(np.int64)
        lists = {"rows": met[at], "ids": names[at], "scores": np.concatenate([*sums, np.empty(0, np.int64)]).astype(np.int64)}
        same = {c: bundle.column(c) for c in ("bundle", "block", "query", "terms", "weights")}
        return pa.table(same | {c: pa.ListArray.from_arrays(offsets, pa.array(v)) for c, v in lists.items()})

    return run


def ranked(docs: DataFrame, queries: DataFrame, best: int = 10, id_col: str = "doc_id", query_id_col: str = "item_id") -> DataFrame:
    """The ``best`` documents of every query with a score above 0: ``query_id``, ``rank``, ``doc_id``, ``score``.

    Both tables hold their texts in ``text``. Equal scores are ranked by id.
    """
    text_session(docs.sparkSession)
    asked = queries.select(F.col(query_id_col).alias("id"), "text").distinct()
    asked = saved(asked.mapInArrow(counted(), COUNTED).withColumn("query", F.monotonically_increasing_id()), "queries")
    places = asked.select(F.explode("terms").alias("term")).select(F.expr(f"term & {PLACES - 1}").alias("place")).distinct().toArrow()
    wanted = np.zeros(PLACES, bool)
    wanted[places["place"].to_numpy()] = True

    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), "text")
    index = saved(texts.mapInArrow(counted(wanted), COUNTED).withColumn("row", F.monotonically_increasing_id()), "term-counts")
    n_docs, n_terms = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    blocks = n_docs // DOCS_A_BLOCK + 1
    bundles = asked.count() // QUERIES_A_BUNDLE + 1

    length = F.expr(f"10 + (90 * n * {n_docs}L) div {n_terms}L")
    postings = index.select("row", "id", length.alias("m"), F.expr(f"pmod(xxhash64(row), {blocks}L)").alias("block"), F.explode(F.arrays_zip("terms", "counts")).alias("p")).select(
        "row", "id", "block", F.col("p.terms").alias("term"), F.expr("(1000000000L * p.counts) div (1000L * p.counts + 8L * m)").alias("gain"))
    held = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    owner = sum((F.col("df") > limit * n_docs).cast("int") for limit in OWNER_LIMITS)
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1)))
    uses = asked.select("query", F.expr(f"pmod(xxhash64(query), {bundles}L)").alias("bundle"), F.explode("terms").alias("term"))
    uses = saved(uses.join(held, "term").select("query", "bundle", "term", owner.alias("owner"), weight.alias("weight")), "query-terms")

    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    nothing = F.array().cast("array<long>")
    carried = None
    for k in range(len(OWNER_LIMITS) + 1):
        owned = uses.where(F.col("owner") == k)
        terms = owned.groupBy("bundle", "query").agg(F.collect_list(F.struct("term", "weight")).alias("t")).select("bundle", "query", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"))
        if carried is None:
            start = uses.select("bundle", "query").distinct().join(terms, ["bundle", "query"], "left").withColumn("block", every_block)
            carried = start.withColumns({c: nothing for c in ("rows", "ids", "scores")})
        else:
            carried = carried.drop("terms", "weights").join(terms, ["bundle", "query"], "left")
        arriving = carried.select("bundle", "block", "query", *[F.coalesce(c, nothing).alias(c) for c in ("terms", "weights")], "rows", "ids", "scores")
        stored = postings.join(broadcast_if_small(owned.select("term", "bundle").distinct()), "term").select(F.col("bundle").alias("to_bundle"), "block", "term", "row", "id", "gain")
        last = k == len(OWNER_LIMITS)
        carried = arriving.groupBy("bundle", "block").cogroup(stored.groupBy("to_bundle", "block")).applyInArrow(served(best if last else None), BUNDLES)

    found = carried.select("query", F.explode(F.arrays_zip("rows", "ids", "scores")).alias("f")).select("query", "f.*")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("scores"), "ids", "rows"))
    top = found.withColumn("rank", place).where(F.col("rank") <= best)
    return top.join(asked.select("query", F.col("id").alias("query_id")), "query").select(
        "query_id", "rank", F.nullif("ids", F.lit(NO_ID)).alias("doc_id"), F.col("scores").alias("score"))


def benchmark_search_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents nearest to every benchmark item."""
    found = ranked(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.withColumnRenamed("query_id", "item_id")
