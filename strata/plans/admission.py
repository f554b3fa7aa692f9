"""Strict loads: a landing file with a value that does not fit its declared type is refused whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import parse_exact_timestamp
from strata.plans.sales import typed_purchases
from strata.plans.telemetry import typed_readings
from strata.session import fresh_dir, use_job_settings
from strata.sources.tables import overwrite_table, source_table, write_and_read


def misfit(time: str, whole: str) -> Column:
    """Whether a landed line did not parse, or holds a malformed time or a number beyond 32 bits. NULL values fit."""
    bad_time = F.col(time).isNotNull() & parse_exact_timestamp(F.col(time)).isNull()
    too_large = F.col(whole).isNotNull() & F.col(whole).try_cast("int").isNull()
    return F.col("_corrupt_record").isNotNull() | bad_time | too_large


def judge_files(lines: DataFrame, fails: Column) -> DataFrame:
    """Per landing file: its lines, those that fail, and whether it may be loaded."""
    judged = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("line_count"), F.count_if(fails).alias("failed_lines"))
    return judged.withColumn("loaded", F.col("failed_lines") == 0)


def admitted(lines: DataFrame, judged: DataFrame) -> DataFrame:
    """The lines of all files that may be loaded. Only file names are joined, so one huge file can be split over tasks."""
    whole = judged.where("loaded").select(F.col("file_name").alias("__file"))
    return lines.join(whole, F.col("file_name").eqNullSafe(F.col("__file")), "left_semi")


def strict_landing_load_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the typed sales and telemetry tables from whole files only; returns the verdict on every file."""
    use_job_settings(spark)
    out = out or fresh_dir(spark, "strict_load")
    feeds = {
        "sales": (source_table(spark, folder, "purchases"), misfit("txn_timestamp", "quantity"), typed_purchases),
        "telemetry": (source_table(spark, folder, "readings"), misfit("timestamp", "battery_level"), typed_readings),
    }
    verdicts = []
    for feed, (lines, fails, typed) in feeds.items():
        judged = write_and_read(judge_files(lines, fails), f"{out}/files/{feed}")
        overwrite_table(typed(admitted(lines, judged), strict=True), f"{out}/{feed}")
        verdicts.append(judged.select(F.lit(feed).alias("feed"), "file_name", "line_count", "failed_lines", "loaded"))
    return verdicts[0].unionByName(verdicts[1])


#: Reference SQL (DuckDB) for the same verdicts.
STRICT_LOAD_SQL = r"""
WITH lines AS (
  SELECT 'sales' AS feed, file_name, _corrupt_record AS broken, txn_timestamp AS t, quantity AS n FROM purchases
  UNION ALL SELECT 'telemetry', file_name, _corrupt_record, "timestamp", battery_level FROM readings
), judged AS (
  SELECT feed, file_name, broken IS NOT NULL
    OR (t IS NOT NULL AND NOT (regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL))
    OR (n IS NOT NULL AND TRY_CAST(n AS INTEGER) IS NULL) AS fails
  FROM lines
)
SELECT feed, file_name, count(*) AS line_count, count(*) FILTER (fails) AS failed_lines, count(*) FILTER (fails) = 0 AS loaded
FROM judged GROUP BY 1, 2
"""
