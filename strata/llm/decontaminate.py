"""Find benchmark passages in documents, also lightly edited ones.

Windows as long as a benchmark item are cut from the text, at every place that
shares a five-word shingle with the item (a similar window must share one).
Each gets a 64-bit SimHash of its words. The items' fingerprints are indexed by
four blocks of 16 bits: two fingerprints within the radius of 15 bits differ by
at most three bits in some block, so looking up all blocks finds every item
within the radius. The weighted similarity of shingles then decides exactly.

Punctuation at both ends of words does not count. Items of fewer than five words
are found as the same words in a row, anywhere in a text.

Items are read in chunks of a fixed number, so what is sent to the tasks stays
bounded for a benchmark of any size.

Nulls and odd rows: texts without words contain nothing, and items without
words are never found. Repeated documents are reported repeatedly, repeated items
under each of their ids. An empty table on either side gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import Words, text_session

RADIUS, BLOCKS, BITS = 15, 4, 16
#: Items that are sent to the tasks at a time.
CHUNK = 2_000
#: Shared shingles that are turned into windows at a time; a text and an item that repeat the same words share very many.
SHARED = 1_000_000
FLIPS = np.array([sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(BITS), n)], np.uint64)
FOUND = "doc_id long, body long, item_id long, similarity double, first_word long, n_words long"


def simhash(words: np.ndarray) -> np.ndarray:
    """Fingerprints of equally long word sequences, one per row."""
    bits = np.unpackbits(words.astype("<u8").view(np.uint8).reshape(*words.shape, 8), axis=2)
    return np.packbits(2 * bits.sum(axis=1, dtype=np.int32) > words.shape[1], axis=1).view("<u8").ravel()


def blocks(prints: np.ndarray) -> np.ndarray:
    """Per fingerprint its four blocks, each marked with its number."""
    shifts = np.arange(BLOCKS, dtype=np.uint64) * np.uint64(BITS)
    return (prints[:, None] >> shifts) % np.uint64(1 << BITS) + (np.arange(BLOCKS, dtype=np.uint64) << np.uint64(BITS))


class Items:
    """A chunk of benchmark items: where their shingles stand, and their fingerprints by block."""

    def __init__(self, ids: list[int], texts: list[str]):
        words = Words(pa.array(texts, pa.string()), bare=True)
        shingles, first = words.shingles()
        self.ids, self.lengths = np.array(ids, np.int64), np.diff(words.first)
        self.shingles = [Counter(shingles[a:b].tolist()) for a, b in zip(first[:-1], first[1:], strict=True)]
        owner = np.repeat(np.arange(len(ids)), np.diff(first))
        order = np.argsort(shingles, kind="stable")
        self.keys, self.places, self.sizes = shingles[order], (np.arange(len(shingles)) - first[owner])[order], self.lengths[owner][order]
        self.prints = np.array([simhash(words.hashes[None, a:b])[0] if b > a else 0 for a, b in zip(words.first[:-1], words.first[1:], strict=True)], np.uint64)
        self.short = {}
        for size in range(1, 5):
            few = np.flatnonzero(self.lengths == size)
            if len(few):
                runs = words.runs(size)[words.first[few]]
                order = np.argsort(runs, kind="stable")
                self.short[size] = runs[order], few[order]
        near = blocks(self.prints)[:, :, None] ^ FLIPS
        order = np.argsort(near.ravel(), kind="stable")
        self.near, self.owner = near.ravel()[order], (order // (BLOCKS * len(FLIPS))).astype(np.int32)

    def windows(self, shingles: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Rows of text, first word and length: item-sized windows around shared shingles, each once."""
        a, b = (np.searchsorted(self.keys, shingles, side) for side in ("left", "right"))
        hits = np.flatnonzero(b > a)
        slices = np.cumsum((b - a)[hits]) // SHARED
        found = [np.empty((0, 3), np.int64)]
        for at in np.split(hits, np.flatnonzero(np.diff(slices)) + 1):
            many = (b - a)[at]
            entry = np.repeat(a[at] - np.cumsum(many) + many, many) + np.arange(many.sum())
            at = np.repeat(at, many)
            row = np.searchsorted(first, at, "right") - 1
            size = np.minimum(self.sizes[entry], counts[row])
            begin = np.clip(at - first[row] - self.places[entry], 0, counts[row] - size)
            found.append(np.unique(np.stack([row, begin, size], axis=1), axis=0))
        return np.unique(np.concatenate(found), axis=0)

    def short_runs(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Row of text, item, first word and length, wherever a text has all words of a short item in a row."""
        for size, (runs, items) in self.short.items():
            found = words.runs(size)
            at = np.flatnonzero(np.isin(found, runs))
            row = np.searchsorted(words.first, at, "right") - 1
            within = at + size <= words.first[row + 1]
            for i, r in zip(at[within].tolist(), row[within].tolist(), strict=True):
                a, b = (np.searchsorted(runs, found[i], side) for side in ("left", "right"))
                yield from ((r, int(item), i - int(words.first[r]), size) for item in items[a:b])

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a fingerprint's number and an item's, at most 15 bits apart."""
        looked_up = blocks(prints).ravel()
        a, b = (np.searchsorted(self.near, looked_up, side) for side in ("left", "right"))
        many = b - a
        item = self.owner[np.repeat(a - np.cumsum(many) + many, many) + np.arange(many.sum())]
        which = np.repeat(np.arange(len(looked_up)) // BLOCKS, many)
        which, item = np.unique(np.stack([which, item]), axis=1)
        close = np.bitwise_count(prints[which] ^ self.prints[item]) <= RADIUS
        return which[close], item[close]


def similarity(x: Counter, y: Counter) -> float:
    """Shared over total weight, where a shingle weighs as often as it occurs."""
    shared = sum(min(n, y[k]) for k, n in x.items())
    return shared / (x.total() + y.total() - shared)


def searched(items: Items, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column("text"), bare=True)
            shingles, first = words.shingles()
            found = items.windows(shingles, first, np.diff(words.first))
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            for size in np.unique(found[:, 2]):
                same = found[found[:, 2] == size]
                step = max(1, 50_000 // int(size))
                for part in (same[i : i + step] for i in range(0, len(same), step)):
                    prints = simhash(words.hashes[(words.first[part[:, 0]] + part[:, 1])[:, None] + np.arange(size)])
                    for which, item in zip(*items.within_radius(prints), strict=True):
                        row, begin, _ = (int(x) for x in part[which])
                        at = first[row] + begin
                        s = similarity(Counter(shingles[at : min(first[row + 1], at + max(1, size - 4))].tolist()), items.shingles[item])
                        if s >= threshold:
                            best[row, int(item)] = max(best.get((row, int(item)), (0.0, 0, 0)), (s, -begin, int(size)))
            for row, item, begin, size in items.short_runs(words):
                best[row, item] = max(best.get((row, item), (0.0, 0, 0)), (1.0, -begin, size))
            rows = list(best)
            taken = pa.array([r for r, _ in rows], pa.int64())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(taken), "body": batch.column("body").take(taken), "item_id": pa.array([items.ids[i] for _, i in rows], pa.int64()),
                "similarity": pa.array([v[0] for v in best.values()], pa.float64()), "first_word": pa.array([-v[1] for v in best.values()], pa.int64()), "n_words": pa.array([v[2] for v in best.values()], pa.int64()),
            })

    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item that it contains, with the most similar window.

    ``body`` is the text's hash and tells apart texts that share an id.
    """
    spark = text_session(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("body"), F.col(text_col).alias("text"))
    passages = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    chunks = max(1, -(-passages.count() // CHUNK))
    found = []
    for k in range(chunks):
        rows = passages.where(F.pmod(F.xxhash64("item_id"), F.lit(chunks)) == k).orderBy("item_id", "text").collect()
        if rows:
            found.append(texts.mapInArrow(searched(Items([r.item_id for r in rows], [r.text for r in rows]), threshold), FOUND))
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], FOUND)


def benchmark_matches_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages that training documents contain."""
    return benchmark_matches(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")).drop("body")
