"""Customer master data: latest profiles, change-feed upserts, standardised fields
and country codes, schema evolution across export batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import parse_date_formats, trim_spaces
from strata.operators import evolve_union, keep_latest, upsert_latest
from strata.plans.sales import ENRICHED_SALES_SQL, daily_sales, enriched_from_raw
from strata.session import fresh_dir, use_job_settings
from strata.sources.tables import read_version, source_table, write_version

SHOPPER_COLUMNS = ["customer_id", "name", "email", "join_date", "country", "tier", "file_name", "landed_at"]
PROFILE_COLUMNS = ["customer_id", "name", "email", "country", "tier", "updated_at"]

#: Accepted spellings of a sign-up date, tried in this order.
JOIN_DATE_FORMATS = ["yyyy-MM-dd", "dd/MM/yyyy", "yyyy/MM/dd", "MM-dd-yyyy"]

def latest_export_order() -> list:
    return [
        F.col("landed_at").desc_nulls_last(),
        F.col("file_name").desc_nulls_last(),
        F.col("email").desc_nulls_last(),
        F.col("country").desc_nulls_last(),
        F.col("name").desc_nulls_last(),
        F.col("tier").desc_nulls_last(),
        F.col("join_date").desc_nulls_last(),
    ]


def latest_shopper_profile(shoppers: DataFrame) -> DataFrame:
    """The most recently exported row per customer id, values untouched."""
    return keep_latest(shoppers.select(*SHOPPER_COLUMNS), ["customer_id"], latest_export_order())


def latest_changes(changes: DataFrame) -> DataFrame:
    """One change per customer: exact repeats collapse, then the latest ``changed_at``,
    then the largest ``change_id`` wins."""
    return keep_latest(
        changes.dropDuplicates(),
        ["customer_id"],
        [F.col("changed_at").desc_nulls_last(), F.col("change_id").desc_nulls_last()],
    )


def upsert_profiles(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change feed to profiles (``PROFILE_COLUMNS``): changed customers take the change's
    values (NULLs included), new customers are inserted, others keep their values.

    Applying the same changes twice gives the same table.
    """
    current = target.select(*PROFILE_COLUMNS)
    incoming = latest_changes(changes).select(
        "customer_id", "name", "email", "country", "tier", F.col("changed_at").alias("updated_at")
    )
    return upsert_latest(current, incoming, ["customer_id"]).select(*PROFILE_COLUMNS)


def standardize_fields(shoppers: DataFrame) -> DataFrame:
    """Lower-case column names; ``join_date`` as an ISO date from any accepted spelling."""
    parsed = shoppers.withColumn("join_date", parse_date_formats(trim_spaces(F.col("join_date")), JOIN_DATE_FORMATS))
    return parsed.toDF(*[c.lower() for c in parsed.columns])


def _alias_codes(aliases: DataFrame) -> DataFrame:
    return aliases.select(F.lower(F.col("alias")).alias("__alias_key"), F.col("country_code"))


def standardize_country_codes(shoppers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each customer row with its trimmed country and the two-letter code of the
    alias equal to it ignoring case (NULL when none)."""
    trimmed = shoppers.select("customer_id", trim_spaces(F.col("country")).alias("country"))
    return (
        trimmed.join(_alias_codes(aliases), F.lower(trimmed["country"]) == F.col("__alias_key"), "left")
        .select("customer_id", "country", "country_code")
    )


def daily_sales_by_country_code(enriched: DataFrame, aliases: DataFrame) -> DataFrame:
    """The daily report grouped by standard country code instead of typed country."""
    coded = enriched.join(_alias_codes(aliases), F.lower(enriched["country"]) == F.col("__alias_key"), "left")
    report = daily_sales(coded.drop("country").withColumnRenamed("country_code", "country"))
    return report.withColumnRenamed("country", "country_code")


def evolve_batches(shoppers: DataFrame, cutoff: str = "2026-01-01 00:00:00") -> DataFrame:
    """Older exports (before ``cutoff``) lack ``tier``; combine them with newer ones."""
    before = F.col("landed_at") < F.lit(cutoff).cast("timestamp")
    older = shoppers.where(before).drop("tier")
    newer = shoppers.where(~before)
    return evolve_union(older, newer, order=shoppers.columns)


# --------------------------------------------------------------------------
# jobs


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_job_settings(spark)
    return source_table(spark, folder, name)


def latest_shopper_profile_job(spark, folder):
    """The latest exported row per customer id."""
    return latest_shopper_profile(_t(spark, folder, "shoppers"))


def upsert_customer_profiles_job(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Writes the latest profiles as version 0 of a profile table, then the merged
    profiles as a new version read from it; returns the merged version."""
    table = table or fresh_dir(spark, "customer_profiles")
    base = upsert_latest_base(_t(spark, folder, "shoppers"))
    write_version(base, table, "WRITE", {"source": "latest_shopper_profile"})
    current = read_version(spark, table)
    merged = upsert_profiles(current, _t(spark, folder, "profile_changes"))
    write_version(merged, table, "MERGE", {"keys": ["customer_id"], "source": "profile_changes"})
    return read_version(spark, table)


def upsert_latest_base(shoppers: DataFrame) -> DataFrame:
    """The profile table's starting point: latest export per customer."""
    latest = latest_shopper_profile(shoppers)
    return latest.select("customer_id", "name", "email", "country", "tier", F.col("landed_at").alias("updated_at"))


def standardize_shopper_fields_job(spark, folder):
    """Lower-case column names and ISO sign-up dates."""
    return standardize_fields(_t(spark, folder, "shoppers"))


def standardize_country_codes_job(spark, folder):
    """Two-letter country code per customer row."""
    return standardize_country_codes(_t(spark, folder, "shoppers"), _t(spark, folder, "country_aliases"))


def daily_sales_by_country_code_job(spark, folder):
    """Daily sales report by standard country code."""
    enriched = enriched_from_raw(_t(spark, folder, "purchases"), _t(spark, folder, "shoppers"))
    return daily_sales_by_country_code(enriched, _t(spark, folder, "country_aliases"))


def evolve_shopper_schema_job(spark, folder):
    """Older exports without tier combined with newer ones."""
    return evolve_batches(_t(spark, folder, "shoppers"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB).

LATEST_SHOPPER_PROFILE_SQL = """
SELECT customer_id, name, email, join_date, country, tier, file_name, landed_at FROM (
  SELECT customer_id, name, email, join_date, country, tier, file_name,
         make_timestamp(epoch_us(landed_at)) AS landed_at,
         row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC NULLS LAST, file_name DESC NULLS LAST,
             email DESC NULLS LAST, country DESC NULLS LAST, name DESC NULLS LAST, tier DESC NULLS LAST,
             join_date DESC NULLS LAST) AS rn
  FROM shoppers
) WHERE rn = 1
"""

UPSERT_CUSTOMER_PROFILES_SQL = f"""
WITH target AS ({LATEST_SHOPPER_PROFILE_SQL}),
changes AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM profile_changes)
  ) WHERE rn = 1
)
SELECT customer_id, name, email, country, tier, make_timestamp(epoch_us(changed_at)) AS updated_at FROM changes
UNION ALL
SELECT customer_id, name, email, country, tier, landed_at AS updated_at FROM target
WHERE customer_id NOT IN (SELECT customer_id FROM changes)
"""

STANDARDIZE_SHOPPER_FIELDS_SQL = r"""
SELECT customer_id, name, email,
       coalesce(
         CASE WHEN regexp_full_match(trim(join_date, ' '), '\d{4}-\d{2}-\d{2}')
              THEN CAST(try_strptime(trim(join_date, ' '), '%Y-%m-%d') AS DATE) END,
         CASE WHEN regexp_full_match(trim(join_date, ' '), '\d{2}/\d{2}/\d{4}')
              THEN CAST(try_strptime(trim(join_date, ' '), '%d/%m/%Y') AS DATE) END,
         CASE WHEN regexp_full_match(trim(join_date, ' '), '\d{4}/\d{2}/\d{2}')
              THEN CAST(try_strptime(trim(join_date, ' '), '%Y/%m/%d') AS DATE) END,
         CASE WHEN regexp_full_match(trim(join_date, ' '), '\d{2}-\d{2}-\d{4}')
              THEN CAST(try_strptime(trim(join_date, ' '), '%m-%d-%Y') AS DATE) END) AS join_date,
       country, tier, file_name, make_timestamp(epoch_us(landed_at)) AS landed_at
FROM shoppers
"""

STANDARDIZE_COUNTRY_CODES_SQL = """
SELECT s.customer_id, trim(s.country, ' ') AS country, a.country_code
FROM shoppers s LEFT JOIN country_aliases a ON lower(trim(s.country, ' ')) = lower(a.alias)
"""

EVOLVE_SHOPPER_SCHEMA_SQL = """
SELECT customer_id, name, email, join_date, country,
       CASE WHEN landed_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' THEN NULL ELSE tier END AS tier,
       file_name, make_timestamp(epoch_us(landed_at)) AS landed_at
FROM shoppers
"""

DAILY_SALES_BY_COUNTRY_CODE_SQL = f"""
SELECT CAST(e.txn_timestamp AS DATE) AS txn_date, a.country_code, round(sum(e.amount), 2) AS total_revenue,
       CAST(sum(e.quantity) AS BIGINT) AS total_quantity, count(*) AS transaction_count
FROM ({ENRICHED_SALES_SQL}) e LEFT JOIN country_aliases a ON lower(e.country) = lower(a.alias)
GROUP BY 1, 2
"""
