"""Queries without reference SQL, checked against exact versions and their laws."""

import math

from pyspark.sql import functions as F

from strata.plans import incremental, sales, telemetry


def test_approx_active_customers_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    approx = {r.month: r.active_customers_approx for r in sales.approx_monthly_active_customers_job(spark, folder).collect()}
    exact = {r.month: r.active_customers for r in sales.monthly_active_customers_job(spark, folder).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_approx_quantiles_within_one_percent_rank(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.01/readings.parquet")
    cleaned = telemetry.telemetry_cleaned(raw).withColumn("day", F.to_date("timestamp"))
    q = telemetry.daily_temperature_quantiles(telemetry.telemetry_cleaned(raw))
    ranks = cleaned.join(q, ["device_id", "day"]).groupBy("device_id", "day", "readings").agg(
        F.count(F.when(F.col("temperature_c") < F.col("temp_p50"), 1)).alias("lt50"),
        F.count(F.when(F.col("temperature_c") <= F.col("temp_p50"), 1)).alias("le50"),
        F.count(F.when(F.col("temperature_c") < F.col("temp_p95"), 1)).alias("lt95"),
        F.count(F.when(F.col("temperature_c") <= F.col("temp_p95"), 1)).alias("le95"),
        F.count(F.lit(1)).alias("n"),
    ).collect()
    assert ranks
    for r in ranks:
        assert r.n == r.readings
        tol = max(1.0, 0.01 * r.n)
        for p, lt, le in ((0.5, r.lt50, r.le50), (0.95, r.lt95, r.le95)):
            target = math.ceil(p * r.n)
            assert lt + 1 - tol <= target <= le + tol


def test_append_runs_retry_changes_only_its_run(spark, data_root, scratch):
    raw = spark.read.parquet(f"{data_root}/sf0.001/purchases.parquet")
    table = f"{scratch}/runs"
    runs = incremental.load_runs(raw, table)
    def snapshot():
        df = spark.read.parquet(table).drop("_ingestion_timestamp")
        return sorted(repr(tuple(r)) for r in df.collect())

    before = snapshot()
    assert len(before) == raw.count()
    incremental.load_runs(raw, table, runs=[runs[len(runs) // 2]])
    assert snapshot() == before
    assert spark.read.parquet(table).select("_run_id").distinct().count() == len(runs)


def test_purchases_as_of_law(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/purchases.parquet")
    early = {r.txn_id for r in incremental.purchases_as_of(raw, "2025-09-01 00:00:00").select("txn_id").collect()}
    later = {r.txn_id for r in incremental.purchases_as_of(raw, "2026-06-01 00:00:00").select("txn_id").collect()}
    full = {r.txn_id for r in incremental.purchases_as_of(raw, "2100-01-01 00:00:00").select("txn_id").collect()}
    every = {r.txn_id for r in sales.survivors(sales.valid_purchases(raw)).select("txn_id").collect()}
    assert early <= later <= full and full == every


def test_write_history_lists_every_write(spark, data_root, scratch):
    hist = incremental.table_write_history_job(spark, f"{data_root}/sf0.001", f"{scratch}/hist").collect()
    assert [(h.version, h.operation) for h in hist] == [(2, "OPTIMIZE"), (1, "MERGE"), (0, "WRITE")]


def test_daily_merges_equal_full_rebuild_on_every_day(spark, data_root, scratch):
    raw = spark.read.parquet(f"{data_root}/sf0.001/purchases.parquet")
    shoppers = spark.read.parquet(f"{data_root}/sf0.001/shoppers.parquet")
    out = incremental.daily_incremental_load(raw, shoppers, f"{scratch}/inc", "2026-11-15 00:00:00")
    full = sales.enriched_from_raw(raw, shoppers)

    def bag(df):
        return sorted(repr(tuple(r)) for r in df.select(*sales.ENRICHED_COLUMNS).collect())

    merged = bag(out)
    assert merged == bag(full)
    # replaying a day's merge changes nothing
    table = incremental.DailySalesTable(spark, f"{scratch}/inc", sales.clean_shoppers(shoppers))
    day = incremental.landing_days(raw)[-3]
    name = int(day.strftime("%Y%m%d"))
    table.merge(sales.valid_purchases(raw.where(incremental.landed_on(day))), name)
    assert bag(table.as_of()) == merged
    # an earlier version stays readable
    until = raw.where(F.to_date("landed_at") <= F.lit(day))
    assert bag(table.as_of(name)) == bag(sales.enriched_from_raw(until, shoppers))
