"""Customer retention: who buys again in the months after the first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import month_of
from strata.plans.sales import SURVIVORS_SQL, survivors, valid_purchases
from strata.session import use_job_settings
from strata.sources.tables import source_table


def retention_cohorts(surviving: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: buyers of that month, beside the cohort's size.

    Sales shrink to one row per customer and buying month before anything else,
    so a customer with very many sales counts no more than another. Sales without
    a time are left out; months without buyers are absent.
    """
    months = surviving.where(F.col("txn_timestamp").isNotNull()).select("customer_id", month_of(F.col("txn_timestamp")).alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = months.withColumn("cohort_month", first).groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_since", size.alias("cohort_size"), "active_customers")


def customer_retention_cohorts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Retention of all buyers, known customers or not."""
    use_job_settings(spark)
    return retention_cohorts(survivors(valid_purchases(source_table(spark, folder, "purchases"))))


#: Reference SQL (DuckDB) for the same result.
RETENTION_COHORTS_SQL = f"""
WITH m AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', txn_timestamp) AS DATE) AS month FROM ({SURVIVORS_SQL}) s WHERE txn_timestamp IS NOT NULL
), c AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM m),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) AS active_customers
FROM c JOIN sizes USING (cohort_month) GROUP BY 1, 2
"""
