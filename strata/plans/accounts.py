"""Customer accounts that probably belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import normalize_email
from strata.operators.groups import connected_groups
from strata.session import fresh_dir, use_job_settings
from strata.sources.tables import source_table, write_and_read


def linked_accounts(profiles: DataFrame) -> DataFrame:
    """Per ``customer_id`` of ``profiles``: the smallest id of its person and how many accounts that person has.

    Accounts that ever had the same ``email`` belong together, and so do accounts
    that a chain of others connects. Each address links its accounts to the
    smallest of them, so an address that very many accounts share gives one link
    per account and never a pair for every two. Missing and blank addresses link
    nothing. ``profiles`` is read twice: give a written table.
    """
    address = normalize_email(F.col("email"))
    held = profiles.select("customer_id", address.alias("address")).where(F.col("address") != "").distinct()
    owners = held.groupBy("address").agg(F.min("customer_id").alias("owner"))
    groups = connected_groups(held.join(owners, "address"), "customer_id", "owner")
    accounts = profiles.select("customer_id").distinct()
    people = accounts.join(groups, F.col("customer_id") == F.col("node"), "left").select("customer_id", F.coalesce("least", "customer_id").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("account_count"))
    return people.join(sizes, "person_id").select("customer_id", "person_id", "account_count")


def linked_customer_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts of the customer exports and the change feed, grouped by person."""
    use_job_settings(spark)
    stated = [source_table(spark, folder, name).select("customer_id", "email") for name in ("shoppers", "profile_changes")]
    return linked_accounts(write_and_read(stated[0].unionByName(stated[1]).distinct(), fresh_dir(spark, "accounts")))


#: Reference SQL (DuckDB) for the same result.
LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE p AS MATERIALIZED (
  SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address
  FROM (SELECT customer_id, email FROM shoppers UNION ALL SELECT customer_id, email FROM profile_changes)
), e AS MATERIALIZED (
  SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM p a JOIN p b USING (address) WHERE address <> ''
), reach(a, b) AS (
  SELECT DISTINCT customer_id, customer_id FROM p UNION SELECT r.a, e.b FROM reach r JOIN e ON r.b = e.a
)
SELECT a AS customer_id, min(b) AS person_id, count(*) AS account_count FROM reach GROUP BY 1
"""
