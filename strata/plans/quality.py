"""Quality gates on raw sales: quarantine with reasons, exact-duplicate removal,
schema enforcement of a landing batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import ROUTE, Rule, drop_exact_duplicates, enforce_schema, route_by_rules, split_by_rules
from strata.session import fresh_dir, use_job_settings
from strata.sources.schemas import RAW_PURCHASES
from strata.sources.tables import overwrite_table, read_table, source_table

RAW_PURCHASE_COLUMNS = [f.name for f in RAW_PURCHASES.fields]


def purchase_rules(known_customer: str = "__known_customer") -> tuple[Rule, list[Rule]]:
    """(exclusive corrupt-line rule, ordered value rules) for raw purchases.

    The orphan rule reads a boolean column ``known_customer`` that marks rows
    whose customer id appears in the customer exports.
    """
    amount = F.col("amount")
    return Rule("corrupt_line", F.col("_corrupt_record").isNotNull()), [
        Rule("null_txn_id", F.col("txn_id").isNull()),
        Rule("null_customer_id", F.col("customer_id").isNull()),
        Rule("null_quantity", F.col("quantity").isNull()),
        Rule("bad_amount", amount.isNull() | (amount <= 0)),
        Rule("orphan_customer", F.col("customer_id").isNotNull() & F.col(known_customer).isNull()),
    ]


def _marked(raw: DataFrame, shoppers: DataFrame) -> DataFrame:
    known = shoppers.select("customer_id").distinct().withColumn("__known_customer", F.lit(True))
    return raw.join(known, "customer_id", "left")


def route_purchases(raw: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Raw purchase rows with ``reasons`` and ``_route`` (good / quarantine), in one pass."""
    corrupt, rules = purchase_rules()
    return route_by_rules(_marked(raw, shoppers), rules, exclusive=corrupt).select(
        *RAW_PURCHASE_COLUMNS, "reasons", ROUTE)


def quarantine_purchases(raw: DataFrame, shoppers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good raw rows, quarantined raw rows with ``reasons``).

    Known customer ids are the distinct ids of the exports, joined on the id
    (a shuffle join, or a broadcast when adaptive execution measures them small).
    """
    corrupt, rules = purchase_rules()
    good, bad = split_by_rules(_marked(raw, shoppers), rules, exclusive=corrupt)
    return good.select(*RAW_PURCHASE_COLUMNS), bad.select(*RAW_PURCHASE_COLUMNS, "reasons")


def enforce_landing_schema(batch: DataFrame, declared=RAW_PURCHASES) -> DataFrame:
    """Accept the batch in the declared column order, or raise ``SchemaMismatch``."""
    return enforce_schema(batch, declared)


# --------------------------------------------------------------------------
# jobs


def quarantine_purchases_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the good-rows and quarantine tables in one pass (partitions
    ``_route=good`` and ``_route=quarantine`` of ``out``); returns the quarantine."""
    use_job_settings(spark)
    out = out or fresh_dir(spark, "purchases_quarantine")
    routed = route_purchases(source_table(spark, folder, "purchases"), source_table(spark, folder, "shoppers"))
    overwrite_table(routed, out, partition_by=[ROUTE])
    written = spark.read.schema(routed.schema).parquet(out)
    return written.where(F.col(ROUTE) == "quarantine").select(*RAW_PURCHASE_COLUMNS, "reasons")


def drop_exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    use_job_settings(spark)
    return drop_exact_duplicates(source_table(spark, folder, "purchases").select(*RAW_PURCHASE_COLUMNS))


def enforce_landing_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    use_job_settings(spark)
    return enforce_landing_schema(source_table(spark, folder, "purchases"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB).

_RAW_PURCHASES_SELECT = """txn_id, customer_id, product_id, quantity, amount, txn_timestamp, file_name,
       make_timestamp(epoch_us(landed_at)) AS landed_at, _corrupt_record"""

QUARANTINE_PURCHASES_SQL = f"""
SELECT * FROM (
  SELECT {_RAW_PURCHASES_SELECT},
         CASE WHEN _corrupt_record IS NOT NULL THEN ['corrupt_line'] ELSE list_filter([
           CASE WHEN txn_id IS NULL THEN 'null_txn_id' END,
           CASE WHEN customer_id IS NULL THEN 'null_customer_id' END,
           CASE WHEN quantity IS NULL THEN 'null_quantity' END,
           CASE WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount' END,
           CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers)
                THEN 'orphan_customer' END
         ], lambda x: x IS NOT NULL) END AS reasons
  FROM purchases
) WHERE len(reasons) > 0
"""

DROP_EXACT_DUPLICATES_SQL = f"""
SELECT DISTINCT {_RAW_PURCHASES_SELECT} FROM purchases
"""

ENFORCE_LANDING_SCHEMA_SQL = f"""
SELECT txn_id, customer_id, product_id, quantity, amount, txn_timestamp, file_name,
       make_timestamp(epoch_us(landed_at)) AS landed_at, _corrupt_record FROM purchases
"""
