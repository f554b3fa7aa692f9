"""The warehouse's own run log: per-job run counts and durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import use_job_settings
from strata.sources.tables import source_table


def run_log_stats(runs: DataFrame) -> DataFrame:
    """Per job: total runs, runs with status exactly 'Succeeded', and the mean
    duration over all runs that have one (any status)."""
    return runs.groupBy("pipeline_name").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count(F.when(F.col("status") == F.lit("Succeeded"), True)).alias("succeeded_runs"),
        F.avg("duration_seconds").alias("avg_duration_seconds"),
    )


def run_log_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    use_job_settings(spark)
    return run_log_stats(source_table(spark, folder, "job_runs"))


RUN_LOG_STATS_SQL = """
SELECT pipeline_name, count(*) AS total_runs, count(*) FILTER (WHERE status = 'Succeeded') AS succeeded_runs,
       avg(duration_seconds) AS avg_duration_seconds
FROM job_runs GROUP BY pipeline_name
"""
