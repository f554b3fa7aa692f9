"""Which customers are likely to buy again soon, learnt from what earlier customers did."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.sales import survivors, valid_purchases
from strata.session import fresh_dir, use_job_settings
from strata.sources.tables import source_table, write_and_read

#: Start of the quarter to forecast.
CUTOFF = dt.datetime(2026, 10, 1)
#: Windows before the cutoff, in days, in which a customer's sales are counted apart.
RECENT_DAYS = (30, 90, 365)
FEATURES = ["sales", *[f"sales_{d}" for d in RECENT_DAYS], "days_since", "days_known"]


def known_by(valid: DataFrame, moment: dt.datetime) -> DataFrame:
    """The surviving sales as they stood at ``moment``, from rows landed before it."""
    return survivors(valid.where(F.col("landed_at") < F.lit(moment)))


def buying_habits(sales: DataFrame, moment: dt.datetime) -> DataFrame:
    """Per customer who bought before ``moment``: how often, how lately and since when, on log scales.

    Everything is a sum or an extreme, so a customer with very many sales is
    combined before the shuffle.
    """
    at = F.lit(moment)
    days = lambda t: (F.unix_timestamp(at) - F.unix_timestamp(t)) / 86400
    counted = [F.log1p(F.count_if(F.col("txn_timestamp") >= F.lit(moment - dt.timedelta(days=d)))).alias(f"sales_{d}") for d in RECENT_DAYS]
    return sales.where(F.col("txn_timestamp") < at).groupBy("customer_id").agg(
        F.log1p(F.count(F.lit(1))).alias("sales"), *counted,
        F.log1p(days(F.max("txn_timestamp"))).alias("days_since"), F.log1p(days(F.min("txn_timestamp"))).alias("days_known"))


def repeat_purchases(valid: DataFrame, cutoff: dt.datetime = CUTOFF, days: int = 92) -> DataFrame:
    """Each known customer's chance to buy within ``days`` from ``cutoff``.

    A logistic regression learns from the period of the same length that ends at
    the cutoff: from what was known of each customer when it began, and whether
    the customer bought in it. Rows that landed at the cutoff or later are never
    read. Without earlier customers to learn from everyone gets 0.5; if all of
    them, or none, bought, everyone gets their share, with one buyer and one
    non-buyer added. ``valid`` is read several times: give a written table.
    """
    spark, began = valid.sparkSession, cutoff - dt.timedelta(days=days)
    now = known_by(valid, cutoff)
    bought = now.where((F.col("txn_timestamp") >= F.lit(began)) & (F.col("txn_timestamp") < F.lit(cutoff))).select("customer_id").distinct().withColumn("__bought", F.lit(1.0))
    past = buying_habits(known_by(valid, began), began).join(bought, "customer_id", "left").withColumn("label", F.coalesce("__bought", F.lit(0.0)))
    learnt = write_and_read(past.select("label", *FEATURES), fresh_dir(spark, "past_customers"))
    customers = buying_habits(now, cutoff)
    seen, buyers = learnt.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if buyers in (0, seen):
        return customers.select("customer_id", F.lit((buyers + 1) / (seen + 2)).alias("buy_probability"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(maxIter=50, regParam=1e-4).fit(vectors.transform(learnt))
    return model.transform(vectors.transform(customers)).select("customer_id", vector_to_array("probability")[1].alias("buy_probability"))


def repeat_purchase_forecast_job(spark: SparkSession, folder: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Chance of every customer to buy in the quarter from ``cutoff``."""
    use_job_settings(spark)
    landed = valid_purchases(source_table(spark, folder, "purchases")).where(F.col("landed_at") < F.lit(cutoff))
    return repeat_purchases(write_and_read(landed, fresh_dir(spark, "valid_purchases")), cutoff)
