"""Score text quality with a regularised quadratic discriminant over document statistics.

Each class of labelled documents gets a mean and a covariance of transformed
statistics (lengths, character shares, repetition). The covariance is shrunk
towards its own diagonal. A score compares the two Gaussian log-densities, from
Mahalanobis distances through Cholesky factors that are computed once.

The class moments are sums that Spark adds up over all labelled documents, so
nothing is sampled; the driver sees two means and two small matrices. Language,
source and ids are never used.

Nulls and odd rows: a null text counts as empty; empty texts are scored like
any other. Labels other than 0 and 1, and labels without a document, are
ignored. Without labelled documents of both classes, fitting raises ValueError.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import Words, saved, text_session

STATISTICS = ("words", "word length", "spread of word length", "repeated words", "repeated runs", "upper case", "digits", "stops and commas", "symbols", "beyond ASCII", "line length", "white space")
GROUPS = np.zeros((256, 6), np.float32)
for group, codes in enumerate((range(65, 91), range(48, 58), b".,", [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,"], range(128, 256), b" \t\n\r\x0b\x0c")):
    GROUPS[list(codes), group] = 1


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of transformed statistics for every text; all are finite, also for empty texts."""
    words = Words(texts)
    runs, run_first = words.shingles()
    lengths = (words.end - words.start).astype(np.float64)
    out = np.zeros((len(texts), len(STATISTICS)))
    for i in range(len(texts)):
        (a, b), (c, d), (e, f) = words.first[i : i + 2], words.offsets[i : i + 2], run_first[i : i + 2]
        n, size = max(1, b - a), max(1, d - c)
        counts = np.bincount(words.data[c:d], minlength=256)
        upper, digits, stops, symbols, beyond, blank = counts @ GROUPS / size
        mean, spread = (lengths[a:b].mean(), lengths[a:b].std()) if b > a else (0, 0)
        again = 1 - len(np.unique(words.hashes[a:b])) / n
        runs_again = 1 - len(np.unique(runs[e:f])) / max(1, f - e)
        out[i] = (np.log1p(b - a), np.log1p(mean), np.log1p(spread), again, np.sqrt(runs_again), np.sqrt(upper), np.sqrt(digits), np.sqrt(stops), np.sqrt(symbols), np.sqrt(beyond), np.log1p(size / (1 + counts[10])), np.sqrt(blank))
    return out


#: For the calibration margins are cut here, which keeps its histogram small.
RANGE = 200.0


@dataclass
class Discriminant:
    """For each class its log prior less half the log determinant, its mean, and the inverse Cholesky factor."""

    offsets: list[float]
    means: np.ndarray
    whiteners: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, x: np.ndarray) -> np.ndarray:
        """The difference of the classes' log densities; positive speaks for class 1."""
        zero, one = (c - ((x - m) @ w.T) ** 2 @ np.full(len(m), 0.5) for c, m, w in zip(self.offsets, self.means, self.whiteners, strict=True))
        return one - zero

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The calibrated probability of class 1, from 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(x) + self.shift, -500, 500)))


def discriminant(moments: dict[int, tuple[float, np.ndarray, np.ndarray]], shrinkage: float) -> Discriminant:
    """From per class the count, the sum and the sum of outer products."""
    if set(moments) != {0, 1}:
        raise ValueError("labelled documents of both classes are needed")
    total = sum(n for n, _, _ in moments.values())
    means, whiteners, offsets = [], [], []
    for label in (0, 1):
        n, sums, products = moments[label]
        mean = sums / n
        cov = products / n - np.outer(mean, mean)
        cov = (1 - shrinkage) * cov + shrinkage * np.diag(np.diag(cov)) + 1e-4 * np.eye(len(mean))
        factor = np.linalg.cholesky(cov)
        means.append(mean)
        whiteners.append(np.linalg.inv(factor))
        offsets.append(float(np.log(n / total) - np.log(np.diag(factor)).sum()))
    return Discriminant(offsets, np.array(means), np.array(whiteners))


def calibrated(model: Discriminant, margins: np.ndarray, ones: np.ndarray, totals: np.ndarray) -> Discriminant:
    """Fit a logistic curve of the margin to the share of class 1, from a histogram of margins.

    Short clean texts vary more than one Gaussian allows for; the curve moves the border to where the classes part.
    """
    n1, n0 = ones.sum(), (totals - ones).sum()
    hits = ones * (n1 + 1) / (n1 + 2) + (totals - ones) / (n0 + 2)
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    beta = np.array([0.1, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -500, 500)))
        slope = x.T @ (hits - totals * p) - 1e-3 * beta
        step = np.linalg.solve((x * (totals * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
        beta = beta + step / max(1.0, np.abs(step).max())
    return replace(model, slope=float(max(beta[0], 1e-6)), shift=float(beta[1]))


def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and label: the count, the sum and the sum of outer products, in one list."""
    for batch in batches:
        x, y = np.array(batch.column("x").to_pylist()).reshape(batch.num_rows, -1), batch.column("label").to_numpy()
        found = [k for k in (0, 1) if (y == k).any()]
        sums = [np.concatenate([[(y == k).sum()], x[y == k].sum(axis=0), (x[y == k].T @ x[y == k]).ravel()]) for k in found]
        yield pa.record_batch({"label": pa.array(found, pa.int32()), "sums": pa.array(sums, pa.list_(pa.float64()))})


def as_lists(texts: pa.Array) -> pa.Array:
    return pa.array(list(statistics(texts)), pa.list_(pa.float64()))


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text", shrinkage: float = 0.05) -> Discriminant:
    """Learn from every document in ``labels`` (id and 0 or 1). Repeated labels count repeatedly.

    Without documents there is nothing to learn or to score; the model then gives 0.5.
    """
    text_session(docs.sparkSession)
    if docs.isEmpty():
        size = len(STATISTICS)
        return Discriminant([0.0, 0.0], np.zeros((2, size)), np.zeros((2, size, size)))
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    stats = docs.select(F.col(id_col).alias("id"), F.arrow_udf(as_lists, "array<double>")(text_col).alias("x"))
    rows = saved(stats.join(known, "id").select("label", "x"), "labelled-statistics")
    sums = rows.mapInArrow(summed, "label int, sums array<double>").select("label", F.posexplode("sums")).groupBy("label", "pos").agg(F.sum("col").alias("v")).orderBy("label", "pos").collect()
    size, moments = len(STATISTICS), {}
    for label in {r.label for r in sums}:
        v = np.array([r.v for r in sums if r.label == label])
        moments[label] = v[0], v[1 : size + 1], v[size + 1 :].reshape(size, size)
    model = discriminant(moments, shrinkage)
    margin = F.arrow_udf(lambda x: pa.array(np.round(np.clip(model.margins(np.array(x.to_pylist())), -RANGE, RANGE) * 4).astype(np.int64)), "long")
    bins = rows.select("label", margin("x").alias("bin")).groupBy("bin").agg(F.sum("label").alias("ones"), F.count("*").alias("n")).orderBy("bin").toPandas()
    return calibrated(model, bins["bin"].to_numpy(float) / 4, bins["ones"].to_numpy(float), bins["n"].to_numpy(float))


def quality_score(model: Discriminant, text_col: str = "text") -> Column:
    """The probability that a text is of class 1, as a column of any table with texts."""
    return F.arrow_udf(lambda texts: pa.array(model.scores(statistics(texts))), "double")(text_col)


#: A text at or above this score stays.
ACCEPTED = 0.3
HELD_OUT = "crc32(cast(doc_id AS string)) % 5 = 0"


def corpus_model(docs: DataFrame, sf_dir: str) -> Discriminant:
    """The model of the corpus; a fifth of the labels is held out to measure it."""
    labels = docs.sparkSession.read.parquet(f"{sf_dir}/labels.parquet").where(f"NOT {HELD_OUT}")
    return fit_quality(docs, labels)


def quality_scores_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score and whether it stays."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), quality_score(corpus_model(docs, sf_dir)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
