"""Month-end closing: revenue as the books had it, and what has changed since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import month_of
from strata.operators import keep_latest
from strata.plans.sales import SURVIVORS_SQL, VALID_PURCHASES_SQL, survivor_order, valid_purchases
from strata.session import use_job_settings
from strata.sources.tables import source_table

#: Full days of the next month before a month's books close.
DAYS_OPEN = 2


def month_end_close(valid: DataFrame, days_open: int = DAYS_OPEN) -> DataFrame:
    """Per month: revenue at closing time, later sales, corrections, and revenue as known now.

    A delivery that lands while month M is the last one still open is in the books
    of M and of every later month, until a newer delivery of its transaction
    replaces it. So each transaction needs one row per such month at most: these
    are picked first, however often a transaction was sent again, and comparing
    each with the next one tells which books hold it. Sales without a time belong
    to no month, but they do replace older deliveries. NaN amounts count as 0.
    """
    landed = F.trunc(F.to_date(F.col("landed_at") - F.expr(f"INTERVAL {days_open} DAYS")), "month")
    sent = keep_latest(valid.withColumn("__books", landed), ["txn_id", "__books"], survivor_order())
    sale = Window.partitionBy("txn_id")
    replaced = F.lead("__books").over(sale.orderBy("__books"))
    month = month_of(F.col("txn_timestamp"))
    placed = sent.select("txn_id", month.alias("month"), "__books", replaced.alias("__replaced"), F.nanvl("amount", F.lit(0.0)).alias("__amount"))
    closed = (F.col("__books") <= F.col("month")) & (F.col("__replaced").isNull() | (F.col("__replaced") > F.col("month")))
    marked = placed.withColumns({"__closed": closed, "__current": F.col("__replaced").isNull()})
    # A current sale is late if the books of its own month closed without it.
    booked = F.max("__closed").over(Window.partitionBy("txn_id", "month"))
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("__amount"))), F.lit(0.0))
    sums = marked.withColumn("__booked", booked).where(F.col("month").isNotNull() & (F.col("__closed") | F.col("__current"))).groupBy("month").agg(
        total(F.col("__closed")).alias("closed"),
        total(F.col("__current") & ~F.col("__booked")).alias("late"),
        total(F.col("__current")).alias("current"),
    )
    return sums.select(
        "month",
        F.round("closed", 2).alias("closed_revenue"),
        F.round("late", 2).alias("late_revenue"),
        F.round(F.col("current") - F.col("closed") - F.col("late"), 2).alias("corrected_revenue"),
        F.round("current", 2).alias("current_revenue"),
    )


def month_end_close_job(spark: SparkSession, folder: str) -> DataFrame:
    """Closed against current revenue of every month."""
    use_job_settings(spark)
    return month_end_close(valid_purchases(source_table(spark, folder, "purchases")))


#: Reference SQL (DuckDB): every month's books are rebuilt from the rows that had landed by then.
#: NaN is told by its text, since isnan() is folded to false after a filter on the same column.
MONTH_END_CLOSE_SQL = f"""
WITH v AS MATERIALIZED ({VALID_PURCHASES_SQL}),
m AS (SELECT DISTINCT CAST(date_trunc('month', txn_timestamp) AS DATE) AS month FROM v WHERE txn_timestamp IS NOT NULL),
books AS (
  SELECT * FROM (
    SELECT m.month, v.*, row_number() OVER (PARTITION BY m.month, txn_id ORDER BY landed_at DESC NULLS LAST,
      file_name DESC NULLS LAST, amount DESC NULLS LAST, quantity DESC NULLS LAST,
      txn_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST) AS rn
    FROM m JOIN v ON v.landed_at < m.month + INTERVAL 1 MONTH + INTERVAL 2 DAY
  ) WHERE rn = 1 AND date_trunc('month', txn_timestamp) = month
),
cur AS (SELECT CAST(date_trunc('month', txn_timestamp) AS DATE) AS month, * FROM ({SURVIVORS_SQL}) s WHERE txn_timestamp IS NOT NULL),
sums AS (
  SELECT month, sum(closed) AS closed, sum(late) AS late, sum(cur) AS cur FROM (
    SELECT month, CASE WHEN amount::VARCHAR = 'nan' THEN 0 ELSE amount END AS closed, 0 AS late, 0 AS cur FROM books
    UNION ALL
    SELECT c.month, 0, CASE WHEN c.amount::VARCHAR = 'nan' OR b.txn_id IS NOT NULL THEN 0 ELSE c.amount END,
           CASE WHEN c.amount::VARCHAR = 'nan' THEN 0 ELSE c.amount END
    FROM cur c LEFT JOIN books b ON b.month = c.month AND b.txn_id = c.txn_id
  ) GROUP BY 1
)
SELECT month, round(closed, 2) AS closed_revenue, round(late, 2) AS late_revenue,
       round(cur - closed - late, 2) AS corrected_revenue, round(cur, 2) AS current_revenue
FROM sums
"""
