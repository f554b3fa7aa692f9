"""Customers over time: the dimension with history, sales seen with the profile of
their day, and sales that wait for their customer to become known.

Customer exports and the change feed both state profiles: an export as of its
landing time, a change as of its own time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import keep_latest
from strata.operators.history import as_of, versions
from strata.plans.sales import SURVIVORS_SQL, survivors, valid_purchases
from strata.session import fresh_dir, use_job_settings
from strata.sources.tables import source_table, write_and_read

PROFILE = ["name", "email", "country", "tier"]


def profile_statements(shoppers: DataFrame, changes: DataFrame) -> DataFrame:
    """One statement per customer and instant: ``customer_id``, ``at`` and the profile.

    A change counts before an export, a later change before an earlier one; among
    exports the order of the columns decides, so repeated rows change nothing.
    """
    exported = shoppers.select("customer_id", F.col("landed_at").alias("at"), *PROFILE, F.lit(None).cast("long").alias("change_id"), "file_name")
    changed = changes.select("customer_id", F.col("changed_at").alias("at"), *PROFILE, "change_id", F.lit(None).cast("string").alias("file_name"))
    order = [F.col(c).desc_nulls_last() for c in ("change_id", "file_name", "email", "country", "name", "tier")]
    return keep_latest(exported.unionByName(changed), ["customer_id", "at"], order).select("customer_id", "at", *PROFILE)


def customer_history(shoppers: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version of a customer's profile with the span in which it held."""
    return versions(profile_statements(shoppers, changes), "customer_id", "at", PROFILE)


def sales_with_profile(surviving: DataFrame, history: DataFrame) -> DataFrame:
    """Each sale with the version, country and tier that its customer had when it was made."""
    sold = surviving.select("txn_id", "customer_id", "amount", "txn_timestamp")
    return as_of(sold, history, "customer_id", "txn_timestamp", ["version", "country", "tier"])


def known_since(shoppers: DataFrame, changes: DataFrame) -> DataFrame:
    """When each customer id was first heard of, from either source."""
    heard = shoppers.select("customer_id", F.col("landed_at").alias("at")).unionByName(changes.select("customer_id", F.col("changed_at").alias("at")))
    return heard.groupBy("customer_id").agg(F.min("at").alias("known_at"))


def parked_sales(surviving: DataFrame, known: DataFrame) -> DataFrame:
    """Sales that landed before their customer was known, with the time of their release.

    ``released_at`` is NULL while the customer is still unknown.
    """
    joined = surviving.join(known, "customer_id", "left")
    waits = F.col("known_at").isNull() | (F.col("known_at") > F.col("landed_at"))
    return joined.where(waits).select("txn_id", "customer_id", "amount", "landed_at", F.col("known_at").alias("released_at"))


def release(waiting: DataFrame, known: DataFrame) -> DataFrame:
    """Look again at waiting sales once more customers are known; needs no other sales."""
    return parked_sales(waiting.drop("released_at"), known)


# --------------------------------------------------------------------------
# jobs


def _profiles(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    use_job_settings(spark)
    return source_table(spark, folder, "shoppers"), source_table(spark, folder, "profile_changes")


def customer_history_dimension_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the customer history table; returns it read back."""
    return write_and_read(customer_history(*_profiles(spark, folder)), out or fresh_dir(spark, "customer_history"))


def sales_with_profile_at_sale_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every surviving sale with the profile that held when it was made."""
    history = customer_history_dimension_job(spark, folder)
    return sales_with_profile(survivors(valid_purchases(source_table(spark, folder, "purchases"))), history)


def release_parked_sales_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the released sales and the waiting ones to two tables below ``out``; returns both together."""
    out = out or fresh_dir(spark, "parked_sales")
    known = known_since(*_profiles(spark, folder))
    surviving = survivors(valid_purchases(source_table(spark, folder, "purchases")))
    parked = write_and_read(parked_sales(surviving, known), f"{out}/parked")
    released = write_and_read(parked.where("released_at IS NOT NULL"), f"{out}/released")
    return released.unionByName(write_and_read(parked.where("released_at IS NULL"), f"{out}/waiting"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results.

CUSTOMER_HISTORY_SQL = """
WITH said AS (
  SELECT customer_id, make_timestamp(epoch_us(landed_at)) AS said_at, name, email, country, tier, NULL AS change_id, file_name FROM shoppers
  UNION ALL
  SELECT customer_id, make_timestamp(epoch_us(changed_at)), name, email, country, tier, change_id, NULL FROM profile_changes
), one AS (
  SELECT * FROM said QUALIFY row_number() OVER (PARTITION BY customer_id, said_at ORDER BY change_id DESC NULLS LAST,
    file_name DESC NULLS LAST, email DESC NULLS LAST, country DESC NULLS LAST, name DESC NULLS LAST, tier DESC NULLS LAST) = 1
), marked AS (
  SELECT *, row_number() OVER w AS n, lag(name) OVER w AS n0, lag(email) OVER w AS e0, lag(country) OVER w AS c0, lag(tier) OVER w AS t0
  FROM one WINDOW w AS (PARTITION BY customer_id ORDER BY said_at)
), kept AS (
  SELECT * FROM marked WHERE n = 1 OR name IS DISTINCT FROM n0 OR email IS DISTINCT FROM e0
    OR country IS DISTINCT FROM c0 OR tier IS DISTINCT FROM t0
)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, name, email, country, tier, said_at AS valid_from,
       lead(said_at) OVER w AS valid_to, lead(said_at) OVER w IS NULL AS is_current
FROM kept WINDOW w AS (PARTITION BY customer_id ORDER BY said_at)
"""

SALES_WITH_PROFILE_SQL = f"""
SELECT s.txn_id, s.customer_id, s.amount, s.txn_timestamp, h.version, h.country, h.tier
FROM ({SURVIVORS_SQL}) s LEFT JOIN ({CUSTOMER_HISTORY_SQL}) h
  ON s.customer_id = h.customer_id AND h.valid_from <= s.txn_timestamp AND (h.valid_to IS NULL OR s.txn_timestamp < h.valid_to)
"""

PARKED_SALES_SQL = f"""
WITH known AS (
  SELECT customer_id, make_timestamp(epoch_us(min(said_at))) AS said_at
  FROM (SELECT customer_id, landed_at AS said_at FROM shoppers UNION ALL SELECT customer_id, changed_at FROM profile_changes) GROUP BY 1
)
SELECT s.txn_id, s.customer_id, s.amount, s.landed_at, k.said_at AS released_at
FROM ({SURVIVORS_SQL}) s LEFT JOIN known k ON s.customer_id = k.customer_id
WHERE k.said_at IS NULL OR k.said_at > s.landed_at
"""
