"""Mix sources to target weights by repeating each document a Poisson number of times.

A document's number of copies depends only on its id and text, its source's rate
and the seed, so a rerun after a lost executor gives the same corpus, and texts
without an id, or with the same one, are drawn apart. All of it is
DataFrame expressions; sources are counted before anything is joined, and a hot
source is an ordinary set of rows.

Nulls and odd rows: documents without a source form a source of their own, and
so do those with an empty one. Repeated rows get equal counts. Null and empty
texts have no length but are repeated like others. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A higher mean is drawn as a sum of independent counts with means up to this one.
LARGEST_MEAN = 32.0


def uniform(seed: int, *keys: Column) -> Column:
    """A number from 0 to below 1 that depends on the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) * F.lit(2.0**-53)


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.7, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Per source its mean number of copies, so that sources reach their shares of characters.

    ``weights`` gives target shares by source (in any unit; unnamed sources get
    none). By default a source's share is its size to the power ``smoothing``,
    which raises small sources. The expected total size stays the same.
    """
    sizes = docs.groupBy(F.col(source_col).alias("__source")).agg(F.greatest(F.sum(F.length(text_col)), F.lit(1)).cast("double").alias("size"))
    sizes = sizes.withColumn("size", F.coalesce("size", F.lit(1.0)))
    if weights is None:
        weight = F.pow("size", F.lit(smoothing))
    else:
        named = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else F.lit(None)
        weight = F.coalesce(named[F.col("__source")], F.lit(0.0)).cast("double") if weights else F.lit(0.0)
    sizes = sizes.withColumn("weight", weight)
    total = sizes.agg(F.sum("size").alias("all"), F.sum("weight").alias("shares"))
    return sizes.join(F.broadcast(total)).select("__source", F.coalesce(F.try_divide(F.col("weight") * F.col("all"), F.col("shares") * F.col("size")), F.lit(0.0)).alias("rate"))


def poisson_table(rates: DataFrame) -> DataFrame:
    """Add ``__draws`` and ``__cdf``: the number of draws, and the distribution function of each from 0 upwards."""
    drawn = rates.withColumn("__draws", F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN)).cast("int")).withColumn("m", F.col("rate") / F.col("__draws"))
    p = F.transform(F.sequence(F.lit(0), F.lit(int(LARGEST_MEAN * 4))), lambda k: F.when(k == 0, F.exp(-F.col("m"))).otherwise(F.exp(k * F.log("m") - F.col("m") - F.aggregate(F.sequence(F.lit(1), F.greatest(k, F.lit(1))), F.lit(0.0), lambda a, i: a + F.log(i.cast("double"))))))
    rising = F.aggregate("p", F.struct(F.lit(0.0).alias("sum"), F.array().cast("array<double>").alias("cdf")), lambda a, x: F.struct((a["sum"] + F.coalesce(x, F.lit(0.0))).alias("sum"), F.concat(a["cdf"], F.array(a["sum"] + F.coalesce(x, F.lit(0.0)))).alias("cdf")), lambda a: a["cdf"])
    # Past this point a double no longer tells the sum from 1.
    return drawn.withColumn("p", p).withColumn("__cdf", F.filter(rising, lambda c: c < 1 - 2.0**-52)).drop("p", "m")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.7, seed: int = 17, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The columns of ``docs``, with every row as often as drawn, in random order over all partitions."""
    table = poisson_table(source_rates(docs, weights, smoothing, source_col, text_col)).drop("rate")
    joined = docs.join(table, F.col(source_col).eqNullSafe(F.col("__source")))
    count = F.aggregate(F.sequence(F.lit(1), F.col("__draws")), F.lit(0), lambda n, draw: n + F.size(F.filter("__cdf", lambda c: c <= uniform(seed, F.col(id_col), F.col("__body"), draw))))
    copies = joined.withColumn("__body", F.xxhash64(text_col)).withColumn("__copies", count).where("__copies > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    place = F.xxhash64(F.lit(seed + 1), F.col(id_col), F.col("__body"), F.col("__copy"))
    return copies.withColumn("__place", place).repartition("__place").sortWithinPartitions("__place").select(*(docs[c] for c in docs.columns))


def mixed_sources_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus with its sources mixed to smoothed weights, shuffled."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
