"""Drop lines that several documents share, keeping them in one document only.

Line hashes are range-partitioned and sorted by document and position, so each
task streams over runs of equal lines and never holds a run in memory. The
range key includes the document: a line that a third of all documents share is
spread over many tasks, and the few runs that cross a border between tasks are
settled afterwards. The operator returns a compressed bitmap per document, not
text; :func:`apply_keep_bitmaps` cuts the texts.

Nulls and odd rows: a null or empty text is one empty line. Documents without
an id take no part and stay whole. Rows that repeat a document's id and text
are one document. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import saved, text_session

BLANK = b" \t\n\r\x0b\x0c"
LINES = "high long, low long, doc long, body long, position int"


def line_key(line: bytes, least_chars: int) -> bytes | None:
    """The line without outer white space and with ``A-Z`` lower-cased; None if it is too short to count."""
    key = line.strip(BLANK).lower()
    if len(key) < least_chars or len(key) < 4 * least_chars and len(key.decode()) < least_chars:
        return None
    return key


def hashed_lines(least_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, places, owners = [], [], []
            for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                for place, line in enumerate((text or b"").split(b"\n")):
                    if (key := line_key(line, least_chars)) is not None:
                        digests.append(hashlib.blake2b(key, digest_size=16).digest())
                        places.append(place)
                        owners.append(row)
            keys = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            owners = pa.array(owners, pa.int64())
            yield pa.record_batch({
                "high": np.ascontiguousarray(keys[:, 0]), "low": np.ascontiguousarray(keys[:, 1]),
                "doc": batch.column("doc").take(owners), "body": batch.column("body").take(owners),
                "position": pa.array(places, pa.int32()),
            })

    return run


def later_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From lines sorted by hash, document and position: those that are not in the hash's first document.

    ``state`` 0: certainly a later occurrence. The partition's first hash may
    have begun in an earlier partition, so its lines are passed on with state 1;
    state 2 tells where the partition's last hash began.
    """
    last, first_doc, settled = None, 0, False
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, doc = (batch.column(c).to_numpy() for c in ("high", "low", "doc"))
        new = np.ones(len(high), bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        new[0] = last != (high[0], low[0])
        run = np.cumsum(new)
        begins = np.concatenate([[first_doc], doc[new]])
        known = np.full(len(begins), True)
        known[0] = settled
        if last is None:
            known[1] = False
        state = np.where(known[run], 0, 1).astype(np.int32)
        out = np.flatnonzero((state == 1) | (doc != begins[run]))
        last, first_doc, settled = (high[-1], low[-1]), begins[run[-1]], bool(known[run[-1]])
        found = batch.take(pa.array(out))
        yield pa.record_batch([*found.columns, pa.array(state[out])], [*batch.schema.names, "state"])
    if last is not None and settled:
        yield pa.record_batch({"high": pa.array([last[0]], pa.int64()), "low": pa.array([last[1]], pa.int64()), "doc": pa.array([first_doc], pa.int64()),
                               "body": pa.array([0], pa.int64()), "position": pa.array([-1], pa.int32()), "state": pa.array([2], pa.int32())})


def packed(positions: pa.Array) -> pa.Array:
    """A zlib-compressed bitmap with a 1 for every line that stays; lines after its end stay too."""
    out = []
    for places in positions:
        places = places.values.to_numpy()
        keep = np.ones(places.max() // 8 * 8 + 8, np.uint8)
        keep[places] = 0
        out.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.array(out, pa.binary())


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 10) -> DataFrame:
    """One row per document that loses lines: ``doc``, ``body`` (hash of its text), ``keep`` (the bitmap).

    A line of at least ``least_chars`` characters that several documents hold
    stays in the one with the smallest id. Lines after the bitmap's end stay.
    """
    spark = text_session(docs.sparkSession)
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("body"), F.col(text_col).alias("text"))
    lines = texts.mapInArrow(hashed_lines(least_chars), LINES)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = lines.repartitionByRange(parts, "high", "low", "doc").sortWithinPartitions("high", "low", "doc", "position")
    later = saved(ordered.mapInArrow(later_occurrences, f"{LINES}, state int"), "later-lines")
    # At most two hashes per partition cross a border, so this table is bounded by the number of partitions.
    borders = later.where("state > 0").groupBy("high", "low").agg(F.min("doc").alias("first_doc"))
    crossing = later.where("state = 1").join(F.broadcast(borders), ["high", "low"]).where("doc <> first_doc")
    dropped = later.where("state = 0").select("doc", "body", "position").unionByName(crossing.select("doc", "body", "position"))
    return dropped.groupBy("doc", "body").agg(F.arrow_udf(packed, "binary")(F.collect_set("position")).alias("keep"))


def cut(texts: pa.Array, keeps: pa.Array) -> pa.Array:
    out, totals, gone = [], [], []
    for text, keep in zip(texts.cast(pa.binary()).to_pylist(), keeps.to_pylist(), strict=True):
        total, left = (text or b"").count(b"\n") + 1, None
        if keep is not None:
            lines = (text or b"").split(b"\n")
            bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)).tolist()
            left = [x for x, stays in zip(lines, bits) if stays] + lines[len(bits) :]
            text = b"\n".join(left)
        out.append(text)
        totals.append(total)
        gone.append(0 if left is None else total - len(left))
    return pa.StructArray.from_arrays([pa.array(out, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(gone, pa.int64())], ["text", "n_lines", "n_dropped"])


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and a struct ``__cut`` with the remaining text, ``n_lines`` and ``n_dropped``."""
    marks = bitmaps.select(F.col("doc").alias("__doc"), F.col("body").alias("__body"), F.col("keep").alias("__keep"))
    same = (F.col(id_col).cast("long") == F.col("__doc")) & (F.xxhash64(text_col) == F.col("__body"))
    joined = docs.join(marks, same, "left")
    return joined.withColumn("__cut", F.arrow_udf(cut, "text string, n_lines long, n_dropped long")(F.col(text_col), F.col("__keep"))).drop("__doc", "__body", "__keep")


def shared_lines_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many of its lines another document already holds, and a digest of what stays."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    done = apply_keep_bitmaps(docs, keep_bitmaps(docs))
    return done.select("doc_id", "__cut.n_lines", "__cut.n_dropped", F.sha2(F.coalesce("__cut.text", F.lit("")), 256).alias("kept_sha256"))
