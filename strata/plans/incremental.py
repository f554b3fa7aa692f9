"""Incremental loads: as-of snapshots, run-partitioned raw appends, daily merges
into enriched sales, range backfills of reports, and the write history of a table.

None of these rewrite more than they must:

* a raw append writes the folder of its run only;
* the daily sales merge writes the folder of its day only;
* a backfill writes the rows of its range only.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import keep_latest, replace_range, snapshot_as_of
from strata.plans import sales, telemetry
from strata.session import fresh_dir, use_job_settings
from strata.sources.tables import (
    gathered,
    overwrite_table,
    read_table,
    read_version,
    record_write,
    replace_partitions,
    source_table,
    write_and_read,
    write_history,
    write_version,
)

# --------------------------------------------------------------------------
# as-of snapshot


def purchases_as_of(raw: DataFrame, at: str) -> DataFrame:
    """The deduplicated valid sales as they stood after every load up to ``at``."""
    return sales.survivors(sales.valid_purchases(snapshot_as_of(raw, "landed_at", F.lit(at).cast("timestamp"))))


# --------------------------------------------------------------------------
# run-partitioned raw appends

RUN = "_run_id"
#: Small loads that run side by side.
LOADS_AT_ONCE = 8


def run_id_of(landed_at) -> F.Column:
    """A load run is one UTC landing date, named yyyyMMdd."""
    return F.date_format(F.col(landed_at), "yyyyMMdd")


def append_run(raw_run: DataFrame, table: str, run_id: str) -> None:
    """Write one run's rows to its own folder of the append-only raw table; a retried run replaces only that."""
    stamped = raw_run.withColumns({"_ingestion_timestamp": F.current_timestamp(), "_source_file_path": F.col("file_name")})
    overwrite_table(stamped, f"{table}/{RUN}={run_id}")


def in_order(tasks: list, work) -> Iterator:
    """Run ``work`` on every task, a few at a time, and give the tasks back in order as they are done.

    Small loads leave most of a cluster idle; running several at once fills it.
    """
    with ThreadPoolExecutor(LOADS_AT_ONCE) as pool:
        for task, _ in zip(tasks, pool.map(work, tasks), strict=True):
            yield task


def _next_history_version(spark: SparkSession, table: str) -> int:
    from strata.sources.tables import _list_names

    names = [n for n in _list_names(spark, f"{table}/_history") if n.endswith(".json")]
    return len(names)


def landed_on(day: _dt.date, column: str = "landed_at") -> F.Column:
    """Rows that landed on one UTC date, as a range test the Parquet scan can use."""
    start = _dt.datetime.combine(day, _dt.time())
    return (F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(start + _dt.timedelta(days=1)))


def landing_days(raw: DataFrame, column: str = "landed_at") -> list[_dt.date]:
    """The UTC landing dates present, in order: one row per date, bounded by the calendar."""
    return sorted(r[0] for r in raw.select(F.to_date(column).alias("d")).distinct().collect())


def load_runs(raw: DataFrame, table: str, runs: list[str] | None = None) -> list[str]:
    """Append every run of ``raw`` (or the given ones); returns the runs.

    Runs are recorded in the table's history in date order, each once it is complete.

    Each run reads only its own landing date (a range filter pushed to the scan).
    """
    days = landing_days(raw)
    chosen = [d for d in days if runs is None or d.strftime("%Y%m%d") in runs]
    version = _next_history_version(raw.sparkSession, table)
    for day in in_order(chosen, lambda day: append_run(raw.where(landed_on(day)), table, day.strftime("%Y%m%d"))):
        run_id = day.strftime("%Y%m%d")
        record_write(raw.sparkSession, table, version, "APPEND", {"run_id": run_id}, f"{table}/{RUN}={run_id}")
        version += 1
    return [d.strftime("%Y%m%d") for d in chosen]


# --------------------------------------------------------------------------
# daily merge into enriched sales

BLOCK = "_txn_block"
MATCHED = "_has_customer"


def _blocked(df: DataFrame, block_size: int) -> DataFrame:
    return df.withColumn(BLOCK, F.floor(F.col("txn_id") / F.lit(block_size)).cast("bigint"))


def _store_rows(surviving: DataFrame, customers: DataFrame) -> DataFrame:
    """Every survivor joined to its customer rows; survivors without a customer are
    kept once with ``_has_customer`` false, so a block never becomes empty."""
    joined = surviving.join(customers.withColumn(MATCHED, F.lit(True)), "customer_id", "left")
    rows = joined.select(*sales.ENRICHED_COLUMNS, F.coalesce(F.col(MATCHED), F.lit(False)).alias(MATCHED), BLOCK)
    # Sorted by sale time inside each file, so date filters can skip row groups.
    return gathered(rows, [BLOCK]).sortWithinPartitions(BLOCK, "txn_timestamp")


def enriched_view(store: DataFrame) -> DataFrame:
    """The enriched sales table held by a merge store."""
    return store.where(F.col(MATCHED)).select(*sales.ENRICHED_COLUMNS)


class SalesMergeStore:
    """Enriched sales kept incrementally, partitioned by blocks of ``txn_id``.

    ``txn_id`` rises with time, so a day's new sales fill the newest blocks and
    late corrections touch a few recent ones; a merge rewrites only those. The
    block size bounds both the rewrite per merge and the number of partition
    folders: choose it near the number of sales in a few days.
    """

    def __init__(self, spark: SparkSession, path: str, customers: DataFrame, block_size: int = 1_000_000):
        self.spark, self.path, self.customers, self.block_size = spark, path, customers, block_size

    def initial_load(self, valid: DataFrame) -> None:
        rows = _store_rows(_blocked(sales.survivors(valid), self.block_size), self.customers)
        rows.write.mode("overwrite").partitionBy(BLOCK).parquet(f"{self.path}/data")
        self._record("WRITE", {"mode": "initial"})

    def _record(self, operation: str, parameters: dict) -> None:
        """Append the write to the store's history; versions continue across runs."""
        version = _next_history_version(self.spark, self.path)
        record_write(self.spark, self.path, version, operation, parameters, f"{self.path}/data")

    def _has_data(self) -> bool:
        from strata.sources.tables import _hadoop_fs

        fs, p = _hadoop_fs(self.spark, f"{self.path}/data")
        return fs.exists(p) and any(st.getPath().getName().startswith(BLOCK) for st in fs.listStatus(p))

    def table(self) -> DataFrame:
        return read_table(self.spark, f"{self.path}/data")

    def touched_blocks(self, valid_batch: DataFrame) -> list[int]:
        """Block ids a batch touches: a handful of small integers."""
        return [r[0] for r in _blocked(valid_batch, self.block_size).select(BLOCK).distinct().collect()]

    def blocks(self, ids: list[int]) -> DataFrame:
        """Stored rows of the given blocks only (partition pruning)."""
        return self.table().where(F.col(BLOCK).isin(ids))

    def merge(self, valid_batch: DataFrame, label: str, touched: list[int] | None = None) -> None:
        """Merge one batch of valid sales; replaying the same batch changes nothing."""
        batch = _blocked(valid_batch, self.block_size)
        touched = self.touched_blocks(valid_batch) if touched is None else touched
        if not touched:
            return
        if not self._has_data():
            stored_rows = _store_rows(keep_latest(batch.select(*sales.VALID_COLUMNS, BLOCK), ["txn_id"],
                                                  sales.survivor_order()), self.customers)
            stored_rows.write.mode("overwrite").partitionBy(BLOCK).parquet(f"{self.path}/data")
            self._record("WRITE", {"batch": label})
            return
        stored = self.table().where(F.col(BLOCK).isin(touched))
        # A stored survivor appears once per matching customer row, every copy with
        # the same survivor columns, so ranking the union keeps one of them.
        merged = keep_latest(stored.select(*sales.VALID_COLUMNS, BLOCK).unionByName(
            batch.select(*sales.VALID_COLUMNS, BLOCK)), ["txn_id"], sales.survivor_order())
        # The new blocks are staged first: they are computed from the blocks they replace.
        replace_partitions(_store_rows(merged, self.customers), f"{self.path}/data", [BLOCK],
                           reads_target=True)
        self._record("MERGE", {"batch": label, "blocks": touched})


DAY = "_merged_day"


class DailySalesTable:
    """Enriched sales that grow by one merge, and one readable version, per landing day.

    A merge writes the day's valid sales, deduplicated and joined to customers,
    to the day's own folder: it reads and rewrites nothing older, and a repeated
    merge replaces its own folder. Reading a version takes the folders up to its
    day and keeps each transaction's newest valid row.
    """

    def __init__(self, spark: SparkSession, path: str, customers: DataFrame):
        self.spark, self.path, self.customers = spark, path, customers

    def merge(self, valid_batch: DataFrame, day: int, customers: DataFrame | None = None) -> None:
        """Add one day, named yyyyMMdd; 0 names the initial load.

        ``customers`` may hold the batch's own customers only; by default all are joined.
        """
        known = self.customers if customers is None else customers
        joined = sales.survivors(valid_batch).join(known.withColumn(MATCHED, F.lit(True)), "customer_id", "left")
        rows = joined.select(*sales.ENRICHED_COLUMNS, F.coalesce(F.col(MATCHED), F.lit(False)).alias(MATCHED))
        overwrite_table(rows, f"{self.path}/data/{DAY}={day}")

    def as_of(self, day: int | None = None) -> DataFrame:
        """The enriched table after the merge of ``day``; by default after the latest."""
        stored = read_table(self.spark, f"{self.path}/data")
        if day is not None:
            stored = stored.where(F.col(DAY) <= day)
        # A sale has a row per matching customer row, all of equal rank.
        newest = F.rank().over(Window.partitionBy("txn_id").orderBy(*sales.survivor_order()))
        return enriched_view(stored.withColumn("__rank", newest).where("__rank = 1"))


def _split_by_day(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with a folder per day, so that a day's merge reads its own rows and no others."""
    overwrite_table(gathered(rows, [DAY]), path, partition_by=[DAY])
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def daily_incremental_load(raw: DataFrame, shoppers: DataFrame, path: str, start: str) -> DataFrame:
    """Enriched sales over rows landed before ``start``, then one merge per later
    UTC landing date. Returns the enriched table.

    The later rows and the customers they name are split by day once. Otherwise
    every merge would read all sales and shuffle all customers again.
    """
    spark = raw.sparkSession
    customers = write_and_read(sales.clean_shoppers(shoppers), f"{path}/customers")
    table, start_ts = DailySalesTable(spark, path, customers), F.lit(start).cast("timestamp")
    version = _next_history_version(spark, path)
    table.merge(sales.valid_purchases(raw.where(F.col("landed_at") < start_ts)), 0)
    record_write(spark, path, version, "WRITE", {"before": start}, f"{path}/data/{DAY}=0")
    landed = raw.where(F.col("landed_at") >= start_ts).withColumn(DAY, run_id_of("landed_at").cast("int"))
    later = _split_by_day(landed, f"{path}/landed")
    buyers = _split_by_day(customers.join(later.select(DAY, "customer_id").distinct(), "customer_id"), f"{path}/buyers")
    name = lambda day: int(day.strftime("%Y%m%d"))
    of = lambda rows, day: rows.where(F.col(DAY) == name(day)).drop(DAY)
    merge = lambda day: table.merge(sales.valid_purchases(of(later, day)), name(day), of(buyers, day))
    for day in in_order(landing_days(later), merge):
        version += 1
        record_write(spark, path, version, "MERGE", {"day": str(day)}, f"{path}/data/{DAY}={name(day)}")
    return table.as_of()


# --------------------------------------------------------------------------
# backfills of report tables


def report_table(spark: SparkSession, table: str, column: str) -> DataFrame:
    """A report after its latest write.

    A backfill holds the rows of its range only and hides older rows of that
    range; a full write hides everything before it.
    """
    report = None
    for write in write_history(spark, table).orderBy("version").collect():
        rows = read_table(spark, write.path)
        if write.operation == "BACKFILL":
            start, end = (F.lit(write.operationParameters[k]).cast(rows.schema[column].dataType) for k in ("start", "end"))
            rows = replace_range(report, rows, column, start, end)
        report = rows
    return report


def backfill_report(table: str, fresh: DataFrame, column: str, start: str, end: str) -> DataFrame:
    """Replace a report's rows of ``column`` in ``[start, end)`` by those of ``fresh``.

    Dates or hours with no data left disappear. Only the range is written.
    """
    write_version(fresh, table, "BACKFILL", {"start": start, "end": end})
    return report_table(fresh.sparkSession, table, column)


# --------------------------------------------------------------------------
# jobs


def purchases_as_of_job(spark: SparkSession, folder: str, at: str = "2026-01-01 00:00:00") -> DataFrame:
    use_job_settings(spark)
    return purchases_as_of(source_table(spark, folder, "purchases"), at)


def append_raw_runs_job(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Loads every run in date order, retries the latest run, returns the table."""
    use_job_settings(spark)
    table = table or fresh_dir(spark, "raw_sales_runs")
    raw = source_table(spark, folder, "purchases")
    runs = load_runs(raw, table)
    if runs:
        load_runs(raw, table, runs=[runs[-1]])
    return read_table(spark, table).select(*raw.columns, F.col(RUN).cast("string").alias(RUN), "_ingestion_timestamp", "_source_file_path")


def daily_incremental_sales_load_job(spark: SparkSession, folder: str, path: str | None = None,
                                     start: str = "2026-01-01 00:00:00") -> DataFrame:
    use_job_settings(spark)
    path = path or fresh_dir(spark, "enriched_incremental")
    return daily_incremental_load(source_table(spark, folder, "purchases"), source_table(spark, folder, "shoppers"),
                                  path, start)


def backfill_daily_sales_job(spark: SparkSession, folder: str, table: str | None = None,
                             start: str = "2026-03-01", end: str = "2026-04-01") -> DataFrame:
    """Builds the daily report, backfills ``[start, end)`` from the current enriched
    sales, and returns the backfilled rows."""
    use_job_settings(spark)
    table = table or fresh_dir(spark, "daily_sales_report")
    enriched = sales.enriched_from_raw(source_table(spark, folder, "purchases"),
                                       source_table(spark, folder, "shoppers"))
    write_version(sales.daily_sales(enriched), table, "WRITE", {"report": "daily_sales"})
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    fresh = sales.daily_sales(enriched.where((F.to_date("txn_timestamp") >= lo) & (F.to_date("txn_timestamp") < hi)))
    out = backfill_report(table, fresh, "txn_date", start, end)
    return out.where((F.col("txn_date") >= lo) & (F.col("txn_date") < hi))


def backfill_hourly_device_stats_job(spark: SparkSession, folder: str, table: str | None = None,
                                     start: str = "2025-07-01 00:00:00",
                                     end: str = "2025-07-08 00:00:00") -> DataFrame:
    use_job_settings(spark)
    table = table or fresh_dir(spark, "hourly_stats_report")
    # The cleaned table is written once; the report and the backfill both read it.
    cleaned = write_and_read(telemetry.telemetry_cleaned(source_table(spark, folder, "readings")),
                             f"{table}_cleaned")
    write_version(telemetry.hourly_device_stats(cleaned), table, "WRITE", {"report": "hourly_device_stats"})
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    # A plain range on the column (start's hour to end rounded up to an hour)
    # reaches the Parquet scan; the hour test then makes it exact.
    first_hour = _dt.datetime.fromisoformat(start).replace(minute=0, second=0, microsecond=0)
    end_dt = _dt.datetime.fromisoformat(end)
    past_last = end_dt.replace(minute=0, second=0, microsecond=0)
    if past_last < end_dt:
        past_last += _dt.timedelta(hours=1)
    ts = F.col("timestamp")
    in_range = ((ts >= F.lit(first_hour)) & (ts < F.lit(past_last))
                & (F.date_trunc("hour", ts) >= lo) & (F.date_trunc("hour", ts) < hi))
    fresh = telemetry.hourly_device_stats(cleaned.where(in_range))
    out = backfill_report(table, fresh, "hour", start, end)
    return out.where((F.col("hour") >= lo) & (F.col("hour") < hi))


def table_write_history_job(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Writes a versioned survivors table three times (as of a date, merged with the
    later loads, compacted) and lists its history."""
    use_job_settings(spark)
    table = table or fresh_dir(spark, "sales_survivors")
    raw = source_table(spark, folder, "purchases")
    cut = "2026-01-01 00:00:00"
    write_version(purchases_as_of(raw, cut), table, "WRITE", {"as_of": cut})
    current = read_version(spark, table)
    later = sales.valid_purchases(raw.where(F.col("landed_at") > F.lit(cut).cast("timestamp")))
    merged = keep_latest(current.unionByName(later), ["txn_id"], sales.survivor_order())
    write_version(merged, table, "MERGE", {"keys": ["txn_id"], "after": cut})
    write_version(read_version(spark, table).hint("rebalance"), table, "OPTIMIZE", {"files": "sized by the session"})
    return write_history(spark, table)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB).

PURCHASES_AS_OF_SQL = sales.SURVIVORS_SQL.replace(
    "WHERE txn_id IS NOT NULL",
    "WHERE landed_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND txn_id IS NOT NULL",
)

BACKFILL_DAILY_SALES_SQL = f"""
SELECT * FROM ({sales.DAILY_SALES_SQL}) d
WHERE txn_date >= DATE '2026-03-01' AND txn_date < DATE '2026-04-01'
"""

BACKFILL_HOURLY_DEVICE_STATS_SQL = f"""
SELECT * FROM ({telemetry.HOURLY_DEVICE_STATS_SQL}) h
WHERE hour >= TIMESTAMP '2025-07-01 00:00:00' AND hour < TIMESTAMP '2025-07-08 00:00:00'
"""

