"""Turn raw documents into a training corpus: filter, deduplicate, decontaminate and mix.

Every stage takes the documents that its predecessor kept and returns a
DataFrame with the same columns; :func:`run` writes each result as Parquet and
hands the reread table to the next stage, so a lost executor never costs more
than the stage at work. Rows without a ``doc_id`` are never dropped as copies
or as contaminated, since decisions are kept by id and hash of the text. Different
texts that share an id are different documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontaminate import benchmark_matches
from strata.llm.line_dedup import apply_keep_bitmaps, keep_bitmaps
from strata.llm.mixing import mix_sources
from strata.llm.ngram_join import near_duplicates
from strata.llm.quality import ACCEPTED, corpus_model, quality_score
from strata.session import fresh_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return docs.where(quality_score(corpus_model(docs, sf_dir)) >= ACCEPTED)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line that several documents share in one of them; ``n_chars`` follows the text."""
    done = apply_keep_bitmaps(docs, keep_bitmaps(docs))
    changed = F.col("__cut.n_dropped") > 0
    new = {"text": F.col("__cut.text"), "n_chars": F.when(changed, F.length("__cut.text")).otherwise(F.col("n_chars")).cast("long")}
    return done.select(*(new.get(c, F.col(c)).alias(c) for c in docs.columns))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the texts in ``dropped``, which holds their ids and hashes."""
    named = dropped.toDF("__id", "__body")
    return docs.join(named, (F.col("doc_id") == F.col("__id")) & (F.xxhash64("text") == F.col("__body")), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near copies, keep the document with the smallest id; of rows with equal id and text, keep one."""
    groups = near_duplicates(docs)
    if not groups.where("doc IS NOT NULL").groupBy("doc", "body").count().where("count > 1").isEmpty():
        once = docs.where("doc_id IS NOT NULL").withColumn("__body", F.xxhash64("text")).dropDuplicates(["doc_id", "__body"]).drop("__body")
        docs = once.unionByName(docs.where("doc_id IS NULL"))
    return without(docs, groups.where("doc <> component_id OR body <> component_body").select("doc", "body"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    found = benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(docs, found.select("doc_id", "body").distinct())


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources reach their target shares, and shuffle."""
    return mix_sources(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; each stage's result is a table in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
