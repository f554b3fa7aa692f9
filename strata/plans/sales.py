"""The sales job: raw purchases and customer exports -> enriched sales -> reports.

Layers:

* raw: ``purchases`` (one row per landed JSON line) and ``shoppers`` (one row per
  exported CSV row), both with ``file_name`` and ``landed_at``.
* cleaned: :func:`valid_purchases`, :func:`survivors` (one row per ``txn_id``),
  :func:`clean_shoppers`, and :func:`enriched_sales` (survivors joined to customers).
* reporting: :func:`daily_sales`, :func:`customer_spending` and the smaller reports.

Each ``*_job(spark, folder, ...)`` reads the named tables from ``folder`` and
returns a DataFrame; those that must persist a table take an output folder
(default: a fresh folder below ``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import (
    EXACT_TIMESTAMP,
    day_of,
    month_of,
    normalize_email,
    parse_exact_timestamp,
    safe_divide,
    sorted_set_summary,
    trim_spaces,
    value_segment,
    yyyymmdd_key,
)
from strata.operators import keep_latest, key_violations, one_row
from strata.operators.sketches import approx_distinct
from strata.session import fresh_dir, use_job_settings
from strata.sources.tables import source_table, write_and_read

ENRICHED_COLUMNS = [
    "txn_id",
    "customer_id",
    "product_id",
    "quantity",
    "amount",
    "txn_timestamp",
    "landed_at",
    "file_name",
    "customer_name",
    "customer_email",
    "join_date",
    "country",
]

VALID_COLUMNS = ENRICHED_COLUMNS[:8]


# --------------------------------------------------------------------------
# cleaned layer


def typed_purchases(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Sales rows with typed columns; values that do not parse are NULL, or fail the job if ``strict``."""
    quantity = F.col("quantity")
    return raw.select(
        "txn_id",
        "customer_id",
        "product_id",
        (quantity.cast("int") if strict else quantity.try_cast("int")).alias("quantity"),
        "amount",
        parse_exact_timestamp(F.col("txn_timestamp"), EXACT_TIMESTAMP, strict).alias("txn_timestamp"),
        "landed_at",
        "file_name",
    )


def valid_purchases(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Typed sales rows that have a transaction, a customer, a quantity and a positive amount.

    The sale time parses only in the exact form ``yyyy-MM-dd HH:mm:ss``; other text
    gives a NULL time but keeps the row, or fails the job if ``strict``. NaN amounts
    pass (NaN sorts above every number), zero or negative quantities pass,
    unparseable lines fail (no txn_id).
    """
    return typed_purchases(raw, strict).where(
        F.col("txn_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("quantity").isNotNull()
        & (F.col("amount") > 0)
    )


# Newest delivery first; the remaining columns make the survivor unique.
def survivor_order() -> list:
    return [
        F.col("landed_at").desc_nulls_last(),
        F.col("file_name").desc_nulls_last(),
        F.col("amount").desc_nulls_last(),
        F.col("quantity").desc_nulls_last(),
        F.col("txn_timestamp").desc_nulls_last(),
        F.col("customer_id").desc_nulls_last(),
        F.col("product_id").desc_nulls_last(),
    ]


def survivors(valid: DataFrame) -> DataFrame:
    """One row per ``txn_id``: the latest delivery of each transaction.

    Validation comes first, so a newer invalid row never displaces an older valid one.
    """
    return keep_latest(valid, ["txn_id"], survivor_order())


def clean_shoppers(shoppers: DataFrame) -> DataFrame:
    """Customer rows with trimmed name and country and a normalised email.

    Repeated rows and ids are kept; ``join_date`` stays text.
    """
    return shoppers.select(
        "customer_id",
        trim_spaces(F.col("name")).alias("customer_name"),
        normalize_email(F.col("email")).alias("customer_email"),
        "join_date",
        trim_spaces(F.col("country")).alias("country"),
    )


def enriched_sales(surviving: DataFrame, customers: DataFrame) -> DataFrame:
    """Each surviving sale joined to every cleaned customer row with its id.

    Sales of unknown customers drop out; a repeated customer id repeats the sale.
    The join is planned by adaptive execution: broadcast when the customer side is
    measured small, otherwise a shuffle join with skewed ids split.
    """
    return surviving.join(customers, "customer_id", "inner").select(*ENRICHED_COLUMNS)


def enriched_from_raw(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    return enriched_sales(survivors(valid_purchases(purchases)), clean_shoppers(shoppers))


# --------------------------------------------------------------------------
# reports


def daily_sales(enriched: DataFrame) -> DataFrame:
    """Revenue, units and transactions per (UTC date, country), by date then revenue."""
    return (
        enriched.groupBy(day_of(F.col("txn_timestamp")).alias("txn_date"), "country")
        .agg(
            F.round(F.sum("amount"), 2).alias("total_revenue"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.count(F.lit(1)).alias("transaction_count"),
        )
    )


def daily_sales_sorted(report: DataFrame) -> DataFrame:
    return report.orderBy(F.col("txn_date").asc_nulls_first(), F.col("total_revenue").desc())


SPENDING_KEYS = ["customer_name", "customer_email", "country"]


def customer_spending(enriched: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Spend, units and transactions per customer identity (name, email, country by default).

    Different ids with the same identity merge; that is the report's definition.
    """
    keys = keys or SPENDING_KEYS
    return enriched.groupBy(*keys).agg(
        F.round(F.sum("amount"), 2).alias("total_spent"),
        F.sum("quantity").cast("bigint").alias("items_purchased"),
        F.count(F.lit(1)).alias("total_transactions"),
    )


def top_customers(spending: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` identities with the largest spend (NaN largest), ranked 1..k.

    ``orderBy().limit(k)`` runs as a per-partition top-k followed by one merge of
    at most k rows per partition; the ranking then numbers those k rows.
    """
    order = [
        F.col("total_spent").desc(),
        F.col("customer_name").asc_nulls_last(),
        F.col("customer_email").asc_nulls_last(),
        F.col("country").asc_nulls_last(),
    ]
    top = spending.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("spend_rank"),
        "customer_name",
        "customer_email",
        "country",
        "total_spent",
    )


def sales_by_tier(surviving: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Total, mean and count of surviving sales per tier as typed (unrounded)."""
    joined = surviving.join(shoppers.select("customer_id", "tier"), "customer_id", "inner")
    return joined.groupBy("tier").agg(
        F.sum("amount").alias("total_sales"),
        F.avg("amount").alias("avg_sales"),
        F.count(F.lit(1)).alias("transaction_count"),
    )


def spend_by_customer_name(enriched: DataFrame) -> DataFrame:
    """Unrounded spend per cleaned customer name; customers without sales are absent."""
    return enriched.groupBy("customer_name").agg(F.sum("amount").alias("total_spent"))


def revenue_per_unit(surviving: DataFrame) -> DataFrame:
    """Unit price of each surviving sale; NULL for a zero quantity."""
    return surviving.select(
        "txn_id",
        "amount",
        "quantity",
        safe_divide(F.col("amount"), F.col("quantity").cast("double")).alias("unit_price"),
    )


def customer_product_sets(surviving: DataFrame) -> DataFrame:
    """Per customer id: sorted distinct products, their number, first and last."""
    s = sorted_set_summary(F.col("product_id"))
    return surviving.groupBy("customer_id").agg(
        s["set"].alias("products"),
        s["size"].alias("product_count"),
        s["first"].alias("first_product"),
        s["last"].alias("last_product"),
    )


def orphan_customer_ids(surviving: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Customer ids named by surviving sales but absent from every export, with volume."""
    orphans = surviving.join(shoppers.select("customer_id"), "customer_id", "left_anti")
    return orphans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("amount").alias("total_amount"),
        F.min("txn_timestamp").alias("first_sale"),
        F.max("txn_timestamp").alias("last_sale"),
    )


def monthly_active_customers(surviving: DataFrame) -> DataFrame:
    """Distinct buying customers per calendar month (orphan ids count)."""
    dated = surviving.where(F.col("txn_timestamp").isNotNull())
    return dated.groupBy(month_of(F.col("txn_timestamp")).alias("month")).agg(
        F.countDistinct("customer_id").alias("active_customers")
    )


def approx_monthly_active_customers(surviving: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of :func:`monthly_active_customers`."""
    dated = surviving.where(F.col("txn_timestamp").isNotNull())
    return dated.groupBy(month_of(F.col("txn_timestamp")).alias("month")).agg(
        approx_distinct(F.col("customer_id"), relative_sd).alias("active_customers_approx")
    )


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Per UTC landing date: rows with a parseable sale time, how many landed more
    than a day after the sale, and the largest delay in days."""
    ts = parse_exact_timestamp(F.col("txn_timestamp"))
    rows = raw.select(
        day_of(F.col("landed_at")).alias("landed_date"),
        F.datediff(day_of(F.col("landed_at")), day_of(ts)).alias("delay_days"),
    ).where(F.col("delay_days").isNotNull())
    return rows.groupBy("landed_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("delay_days") > 1, True)).alias("late_rows"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
    )


def customer_key_violations(shoppers: DataFrame) -> DataFrame:
    return key_violations(shoppers, ["customer_id"])


def customer_value_segment(shoppers: DataFrame) -> DataFrame:
    return shoppers.select("customer_id", "tier", value_segment(F.col("tier")).alias("segment"))


def quality_breakdown(raw: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Account for every raw sales row as corrupt, invalid, duplicate, orphan or kept.

    Five counts over the raw, valid and surviving rows (survivors matched against
    the distinct customer ids) run as merged scalar subqueries; the categories
    are their differences, so they add up to ``raw_rows`` by construction.
    """
    valid = valid_purchases(raw).withColumn("__valid", F.lit(True))
    surv = survivors(valid).withColumn("__survivor", F.lit(True))
    known = shoppers.select("customer_id").distinct().withColumn("__known", F.lit(True))
    surv_flag = surv.join(known, "customer_id", "left")
    return one_row(
        raw.sparkSession,
        raw_rows=raw.select(F.count(F.lit(1))),
        corrupt_rows=raw.select(F.count("_corrupt_record")),
        valid_rows=valid.select(F.count(F.lit(1))),
        survivor_rows=surv_flag.select(F.count(F.lit(1))),
        kept_rows=surv_flag.select(F.count("__known")),
    ).select(
        "raw_rows",
        "corrupt_rows",
        (F.col("raw_rows") - F.col("corrupt_rows") - F.col("valid_rows")).alias("invalid_rows"),
        (F.col("valid_rows") - F.col("survivor_rows")).alias("duplicate_rows"),
        (F.col("survivor_rows") - F.col("kept_rows")).alias("orphan_rows"),
        "kept_rows",
    )


def reconciliation(shoppers: DataFrame, raw: DataFrame, enriched: DataFrame) -> DataFrame:
    """Row counts per layer; success when raw sales are at least the enriched rows."""
    return one_row(
        raw.sparkSession,
        raw_customers=shoppers.select(F.count(F.lit(1))),
        raw_sales=raw.select(F.count(F.lit(1))),
        silver_sales=enriched.select(F.count(F.lit(1))),
    ).select(
        "raw_customers",
        "raw_sales",
        F.col("raw_sales").alias("bronze_sales"),
        "silver_sales",
        (F.col("raw_sales") >= F.col("silver_sales")).alias("success"),
    )


def star_schema(enriched: DataFrame) -> dict[str, DataFrame]:
    """A sales fact keyed by natural keys plus customer, product and date dimensions."""
    fact = enriched.select(
        "txn_id",
        "customer_id",
        "product_id",
        yyyymmdd_key(F.col("txn_timestamp")).alias("date_key"),
        "quantity",
        "amount",
    )
    customers = enriched.select("customer_id", "customer_name", "customer_email", "country", "join_date").distinct()
    products = enriched.select("product_id").distinct()
    dates = (
        enriched.select(day_of(F.col("txn_timestamp")).alias("date"))
        .distinct()
        .select(
            yyyymmdd_key(F.col("date").cast("timestamp")).alias("date_key"),
            "date",
            F.year("date").alias("year"),
            F.month("date").alias("month"),
            F.dayofmonth("date").alias("day"),
        )
    )
    return {"fact": fact, "customers": customers, "products": products, "dates": dates}


# --------------------------------------------------------------------------
# jobs over the named tables of a folder


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    use_job_settings(spark)
    return [source_table(spark, folder, n) for n in names]


def valid_purchases_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw sales that pass the validity rules."""
    (raw,) = _tables(spark, folder, "purchases")
    return valid_purchases(raw)


def clean_shoppers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows with trimmed fields and normalised emails."""
    (shoppers,) = _tables(spark, folder, "shoppers")
    return clean_shoppers(shoppers)


def enriched_sales_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Builds and writes the enriched sales table; returns it read back."""
    raw, shoppers = _tables(spark, folder, "purchases", "shoppers")
    out = out or fresh_dir(spark, "enriched_sales")
    return write_and_read(enriched_from_raw(raw, shoppers), out)


def daily_sales_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the daily sales report; returns it read back in report order."""
    raw, shoppers = _tables(spark, folder, "purchases", "shoppers")
    out = out or fresh_dir(spark, "daily_sales")
    report = daily_sales(enriched_from_raw(raw, shoppers))
    return daily_sales_sorted(write_and_read(daily_sales_sorted(report), out))


def customer_spending_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the customer spending report; returns it read back, largest spend first."""
    raw, shoppers = _tables(spark, folder, "purchases", "shoppers")
    out = out or fresh_dir(spark, "customer_spending")
    report = customer_spending(enriched_from_raw(raw, shoppers)).orderBy(F.col("total_spent").desc())
    return write_and_read(report, out).orderBy(F.col("total_spent").desc())


def top_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five customer identities with the largest spend."""
    raw, shoppers = _tables(spark, folder, "purchases", "shoppers")
    return top_customers(customer_spending(enriched_from_raw(raw, shoppers)))


def sales_by_tier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sales totals, means and counts per tier as typed."""
    raw, shoppers = _tables(spark, folder, "purchases", "shoppers")
    return sales_by_tier(survivors(valid_purchases(raw)), shoppers).orderBy(F.col("total_sales").desc())


def spend_by_customer_name_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded spend per cleaned customer name."""
    raw, shoppers = _tables(spark, folder, "purchases", "shoppers")
    return spend_by_customer_name(enriched_from_raw(raw, shoppers)).orderBy(F.col("total_spent").desc())


def revenue_per_unit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unit price of each surviving sale."""
    (raw,) = _tables(spark, folder, "purchases")
    return revenue_per_unit(survivors(valid_purchases(raw)))


def customer_product_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct products per customer id."""
    (raw,) = _tables(spark, folder, "purchases")
    return customer_product_sets(survivors(valid_purchases(raw)))


def orphan_customer_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids of surviving sales missing from the exports."""
    raw, shoppers = _tables(spark, folder, "purchases", "shoppers")
    return orphan_customer_ids(survivors(valid_purchases(raw)), shoppers)


def monthly_active_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buying customers per month."""
    (raw,) = _tables(spark, folder, "purchases")
    return monthly_active_customers(survivors(valid_purchases(raw)))


def approx_monthly_active_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the monthly active customers."""
    (raw,) = _tables(spark, folder, "purchases")
    return approx_monthly_active_customers(survivors(valid_purchases(raw)))


def late_arrival_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Late-landing sales per landing date."""
    (raw,) = _tables(spark, folder, "purchases")
    return late_arrival_report(raw)


def customer_key_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids exported on more than one row."""
    (shoppers,) = _tables(spark, folder, "shoppers")
    return customer_key_violations(shoppers)


def customer_value_segment_job(spark: SparkSession, folder: str) -> DataFrame:
    """High-Value / Standard-Value label per customer row."""
    (shoppers,) = _tables(spark, folder, "shoppers")
    return customer_value_segment(shoppers)


def sales_quality_breakdown_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw sales row counted as corrupt, invalid, duplicate, orphan or kept."""
    raw, shoppers = _tables(spark, folder, "purchases", "shoppers")
    return quality_breakdown(raw, shoppers)


def sales_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per sales layer and the success flag."""
    raw, shoppers = _tables(spark, folder, "purchases", "shoppers")
    return reconciliation(shoppers, raw, enriched_from_raw(raw, shoppers))


def sales_star_schema_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the fact and its three dimensions below ``out``; returns the fact."""
    raw, shoppers = _tables(spark, folder, "purchases", "shoppers")
    out = out or fresh_dir(spark, "sales_star")
    enriched = write_and_read(enriched_from_raw(raw, shoppers), f"{out}/enriched_sales")
    parts = star_schema(enriched)
    for name in ("customers", "products", "dates"):
        write_and_read(parts[name], f"{out}/dim_{name}")
    return write_and_read(parts["fact"], f"{out}/fact_sales")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results, over views named like the tables.

VALID_PURCHASES_SQL = r"""
SELECT txn_id, customer_id, product_id, CAST(quantity AS INTEGER) AS quantity, amount,
       CASE WHEN regexp_full_match(txn_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(txn_timestamp, '%Y-%m-%d %H:%M:%S') END AS txn_timestamp,
       make_timestamp(epoch_us(landed_at)) AS landed_at, file_name
FROM purchases
WHERE txn_id IS NOT NULL AND customer_id IS NOT NULL AND quantity IS NOT NULL AND amount > 0
"""

SURVIVORS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY landed_at DESC NULLS LAST,
      file_name DESC NULLS LAST, amount DESC NULLS LAST, quantity DESC NULLS LAST,
      txn_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST) AS rn
  FROM ({VALID_PURCHASES_SQL}) v
) WHERE rn = 1
"""

CLEAN_SHOPPERS_SQL = """
SELECT customer_id, trim(name, ' ') AS customer_name, lower(trim(email, ' ')) AS customer_email,
       join_date, trim(country, ' ') AS country
FROM shoppers
"""

ENRICHED_SALES_SQL = f"""
SELECT s.txn_id, s.customer_id, s.product_id, s.quantity, s.amount, s.txn_timestamp, s.landed_at,
       s.file_name, c.customer_name, c.customer_email, c.join_date, c.country
FROM ({SURVIVORS_SQL}) s JOIN ({CLEAN_SHOPPERS_SQL}) c ON s.customer_id = c.customer_id
"""

DAILY_SALES_SQL = f"""
SELECT CAST(txn_timestamp AS DATE) AS txn_date, country, round(sum(amount), 2) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS transaction_count
FROM ({ENRICHED_SALES_SQL}) e GROUP BY 1, 2
"""

CUSTOMER_SPENDING_SQL = f"""
SELECT customer_name, customer_email, country, round(sum(amount), 2) AS total_spent,
       CAST(sum(quantity) AS BIGINT) AS items_purchased, count(*) AS total_transactions
FROM ({ENRICHED_SALES_SQL}) e GROUP BY 1, 2, 3
"""

TOP_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_name ASC NULLS LAST,
           customer_email ASC NULLS LAST, country ASC NULLS LAST) AS INTEGER) AS spend_rank,
       customer_name, customer_email, country, total_spent
FROM ({CUSTOMER_SPENDING_SQL}) s
ORDER BY spend_rank LIMIT 5
"""

SALES_BY_TIER_SQL = f"""
SELECT h.tier, sum(s.amount) AS total_sales, avg(s.amount) AS avg_sales, count(*) AS transaction_count
FROM ({SURVIVORS_SQL}) s JOIN shoppers h ON s.customer_id = h.customer_id
GROUP BY h.tier
"""

SPEND_BY_CUSTOMER_NAME_SQL = f"""
SELECT customer_name, sum(amount) AS total_spent FROM ({ENRICHED_SALES_SQL}) e GROUP BY 1
"""

REVENUE_PER_UNIT_SQL = f"""
SELECT txn_id, amount, quantity,
       CASE WHEN quantity = 0 THEN NULL ELSE amount / CAST(quantity AS DOUBLE) END AS unit_price
FROM ({SURVIVORS_SQL}) s
"""

CUSTOMER_PRODUCT_SETS_SQL = f"""
SELECT customer_id, products, CAST(len(products) AS INTEGER) AS product_count,
       products[1] AS first_product, products[len(products)] AS last_product
FROM (
  SELECT customer_id,
         coalesce(list_sort(list_distinct(list(product_id) FILTER (WHERE product_id IS NOT NULL))),
                  CAST([] AS VARCHAR[])) AS products
  FROM ({SURVIVORS_SQL}) s GROUP BY customer_id
)
"""

ORPHAN_CUSTOMER_IDS_SQL = f"""
SELECT customer_id, count(*) AS sales, sum(amount) AS total_amount,
       min(txn_timestamp) AS first_sale, max(txn_timestamp) AS last_sale
FROM ({SURVIVORS_SQL}) s
WHERE customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
SELECT CAST(date_trunc('month', txn_timestamp) AS DATE) AS month, count(DISTINCT customer_id) AS active_customers
FROM ({SURVIVORS_SQL}) s WHERE txn_timestamp IS NOT NULL GROUP BY 1
"""

LATE_ARRIVAL_REPORT_SQL = r"""
SELECT landed_date, count(*) AS row_count, count(*) FILTER (WHERE delay_days > 1) AS late_rows,
       CAST(max(delay_days) AS INTEGER) AS max_delay_days
FROM (
  SELECT CAST(make_timestamp(epoch_us(landed_at)) AS DATE) AS landed_date,
         date_diff('day', CAST(try_strptime(txn_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE),
                   CAST(make_timestamp(epoch_us(landed_at)) AS DATE)) AS delay_days
  FROM purchases
  WHERE regexp_full_match(txn_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(txn_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
) GROUP BY 1
"""

CUSTOMER_KEY_VIOLATIONS_SQL = """
SELECT customer_id, sum(n)::BIGINT AS row_count, count(*) AS distinct_rows
FROM (SELECT customer_id, count(*) AS n FROM shoppers GROUP BY ALL_COLUMNS_PLACEHOLDER) d
GROUP BY customer_id HAVING sum(n) >= 2 OR customer_id IS NULL
""".replace(
    "GROUP BY ALL_COLUMNS_PLACEHOLDER",
    "GROUP BY customer_id, name, email, join_date, country, tier, file_name, landed_at",
)

CUSTOMER_VALUE_SEGMENT_SQL = """
SELECT customer_id, tier,
       CASE WHEN tier = 'Premium' THEN 'High-Value' ELSE 'Standard-Value' END AS segment
FROM shoppers
"""

SALES_QUALITY_BREAKDOWN_SQL = f"""
WITH v AS ({VALID_PURCHASES_SQL}), s AS ({SURVIVORS_SQL})
SELECT (SELECT count(*) FROM purchases) AS raw_rows,
       (SELECT count(_corrupt_record) FROM purchases) AS corrupt_rows,
       (SELECT count(*) FROM purchases) - (SELECT count(_corrupt_record) FROM purchases)
         - (SELECT count(*) FROM v) AS invalid_rows,
       (SELECT count(*) FROM v) - (SELECT count(*) FROM s) AS duplicate_rows,
       (SELECT count(*) FROM s WHERE customer_id NOT IN (SELECT customer_id FROM shoppers)) AS orphan_rows,
       (SELECT count(*) FROM s WHERE customer_id IN (SELECT customer_id FROM shoppers)) AS kept_rows
"""

SALES_RECONCILIATION_SQL = f"""
SELECT (SELECT count(*) FROM shoppers) AS raw_customers,
       (SELECT count(*) FROM purchases) AS raw_sales,
       (SELECT count(*) FROM purchases) AS bronze_sales,
       (SELECT count(*) FROM ({ENRICHED_SALES_SQL}) e) AS silver_sales,
       (SELECT count(*) FROM purchases) >= (SELECT count(*) FROM ({ENRICHED_SALES_SQL}) e) AS success
"""

SALES_STAR_FACT_SQL = f"""
SELECT txn_id, customer_id, product_id,
       CAST(strftime(CAST(txn_timestamp AS DATE), '%Y%m%d') AS INTEGER) AS date_key, quantity, amount
FROM ({ENRICHED_SALES_SQL}) e
"""
