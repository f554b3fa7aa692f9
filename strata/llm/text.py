"""Vectorised hashing of words and word shingles, for use inside Arrow tasks.

Words are runs of bytes other than ASCII white space; ``A-Z`` count as ``a-z``.
All hashes have 64 bits and are equal on every machine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import fresh_dir, use_job_settings

INK = np.ones(256, bool)
INK[[9, 10, 11, 12, 13, 32]] = False
#: Letters and digits: ASCII ones, and every byte of other characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: ASCII punctuation.
MARKS = np.zeros(256, bool)
MARKS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True

#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: Bytes that are hashed at a time; bounds the memory of one step.
SLICE = 1 << 18


def text_session(spark: SparkSession) -> SparkSession:
    """Job settings, and Arrow batches bounded by bytes, so that long texts do not pile up in a task."""
    use_job_settings(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))
    return spark


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back; a lost executor then costs no recomputation."""
    folder = fresh_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def broadcast_if_small(table: DataFrame, rows: int = 500_000) -> DataFrame:
    """Mark a saved table of narrow rows for a broadcast join if it has at most ``rows``; else both sides are shuffled."""
    return F.broadcast(table) if table.count() <= rows else table


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


CODES = mixed(LOWER.astype(np.uint64) * np.uint64(BASE) + np.uint64(1))
_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE ** i`` and its inverse for i < n."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            x = np.full(size, base, np.uint64)
            x[0] = 1
            _powers[name] = np.cumprod(x, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; a null text is empty."""
    column = column.fill_null("") if column.null_count else column
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def punctuation(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to punctuation: ASCII, typographic quotes and dashes, guillemets, CJK brackets."""
    marks = MARKS[data]
    for lead, second, least, most in ((0xE2, 0x80, 0x80, 0xBF), (0xE3, 0x80, 0x81, 0x9F)):
        at = np.flatnonzero(data[:-2] == lead)
        at = at[(data[at + 1] == second) & (data[at + 2] >= least) & (data[at + 2] <= most)]
        marks[at] = marks[at + 1] = marks[at + 2] = True
    at = np.flatnonzero(data[:-1] == 0xC2)
    at = at[np.isin(data[at + 1], (0xA1, 0xAB, 0xBB, 0xBF))]
    marks[at] = marks[at + 1] = True
    return marks


class Words:
    """Words of many texts at once: ``hashes``, byte spans ``start`` and ``end``, and per text its range in ``first``.

    With ``bare``, words lose the punctuation at both ends, unless they have nothing else.
    ``letters`` tells which bytes make up words.
    """

    def __init__(self, column: pa.Array, bare: bool = False, letters: np.ndarray = INK):
        self.data, self.offsets = data, offsets = utf8(column)
        ink = letters[data]
        opens, closes = np.ones(len(data) + 1, bool), np.ones(len(data) + 1, bool)
        opens[1:] = ~np.append(ink, False)[:-1]
        closes[:-1] = ~ink
        opens[offsets] = closes[offsets] = True
        self.start = np.flatnonzero(ink & opens[:-1])
        self.end = np.flatnonzero(ink & closes[1:]) + 1
        self.first = np.searchsorted(self.start, offsets)
        if bare and len(inner := np.flatnonzero(ink & ~punctuation(data))):
            a, b = np.searchsorted(inner, self.start), np.searchsorted(inner, self.end)
            self.start = np.where(b > a, inner[np.minimum(a, len(inner) - 1)], self.start)
            self.end = np.where(b > a, inner[b - 1] + 1, self.end)
        self.hashes = self._hashed()

    def _hashed(self) -> np.ndarray:
        out, i = np.empty(len(self.start), np.uint64), 0
        while i < len(out):
            at = self.start[i]
            j = max(i + 1, int(np.searchsorted(self.end, at + SLICE, "right")))
            up, down = powers(int(self.end[j - 1] - at) + 1)
            sums = np.zeros(len(up), np.uint64)
            np.cumsum(CODES[self.data[at : self.end[j - 1]]] * up[:-1], out=sums[1:], dtype=np.uint64)
            a, b = self.start[i:j] - at, self.end[i:j] - at
            out[i:j] = mixed((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64))
            i = j
        return out

    def runs(self, size: int) -> np.ndarray:
        """Hashes of the ``size`` words from each word on, also across texts."""
        n = max(0, len(self.hashes) - size + 1)
        return mixed(sum((self.hashes[k : k + n] * np.uint64(pow(BASE, 2 * k + 1, 1 << 64)) for k in range(size)), np.zeros(n, np.uint64)))

    def shingles(self, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, in text order, and per text its range.

        A text with fewer words is one run; a text without words has none.
        """
        h, counts = self.hashes, np.diff(self.first)
        whole = np.zeros(len(h) + size, np.uint64)
        for k in range(size):
            part = h[k:] * np.uint64(pow(BASE, 2 * k + 1, 1 << 64))
            whole[: len(part)] += part
        whole = mixed(whole)
        runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        first = np.concatenate([[0], np.cumsum(runs)])
        out = whole[np.repeat(self.first[:-1] - first[:-1], runs) + np.arange(first[-1])]
        for i in np.flatnonzero((counts > 0) & (counts < size)):
            few = h[self.first[i] : self.first[i + 1]]
            out[first[i]] = mixed((few * powers(size)[0][1 : len(few) + 1]).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(few)))[0]
        return out, first
