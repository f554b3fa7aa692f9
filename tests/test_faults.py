"""Loads that meet nothing to write, are interrupted, or are told to overwrite their input. All rows are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata.functions.numeric import rounded_mean
from strata.plans import incremental, quality, sales, telemetry
from strata.sources.tables import SelfOverwriteError, overwrite_table

READINGS = "device_id string, timestamp string, temperature_f double, humidity double, battery_level long, file_name string, landed_at timestamp, _corrupt_record string"
SALES = "txn_id long, customer_id long, product_id string, quantity long, amount double, txn_timestamp string, file_name string, landed_at timestamp, _corrupt_record string"
SHOPPERS = "customer_id long, name string, email string, join_date string, country string, tier string, file_name string, landed_at timestamp"


def reading(time, level=50, day=1):
    return ("DEV-1", time, 70.0, 50.0, level, f"f{day}", dt.datetime(2025, 3, day), None)


def sale(amount, time, day):
    return (1, 7, "P", 1, amount, time, f"f{day}", dt.datetime(2025, 3, day), None)


@pytest.fixture()
def shoppers(spark):
    return spark.createDataFrame([(7, "Ann", "a@example.com", "2024-01-01", "France", "Premium", "f", dt.datetime(2025, 1, 1))], SHOPPERS)


@pytest.mark.parametrize("spell", [lambda p: p, lambda p: f"file:{p}", lambda p: f"file://{p}", os.path.relpath])
def test_a_table_is_never_overwritten_by_a_plan_that_reads_it(spark, tmp_path, spell):
    path = f"{tmp_path}/t"
    spark.range(5).write.parquet(path)
    with pytest.raises(SelfOverwriteError):
        overwrite_table(spark.read.parquet(spell(path)).where("id > 2"), spell(path))
    assert spark.read.parquet(path).count() == 5


def test_quarantine_of_clean_rows_is_empty(spark, tmp_path, shoppers):
    spark.createDataFrame([reading("2025-03-01 10:00:00")], READINGS).write.parquet(f"{tmp_path}/readings.parquet")
    spark.createDataFrame([sale(5.0, "2025-03-01 10:00:00", 1)], SALES).write.parquet(f"{tmp_path}/purchases.parquet")
    shoppers.write.parquet(f"{tmp_path}/shoppers.parquet")
    for job in (quality.quarantine_purchases_job, telemetry.quarantine_readings_job):
        found = job(spark, str(tmp_path))
        assert found.columns[-1] == "reasons" and found.count() == 0


def test_faulty_levels_are_no_battery_swaps(spark):
    levels = [50, -1, 49, None, 20, -1, 95, 94]
    rows = [("DEV-1", dt.datetime(2025, 3, 1, hour), level) for hour, level in enumerate(levels)]
    found = telemetry.battery_swaps(spark.createDataFrame(rows, "device_id string, timestamp timestamp, battery_level int"))
    assert [(r.swaps, r.max_level_after_swap) for r in found.collect()] == [(1, 95)]


@pytest.mark.parametrize("values, mean", [([0.004, 0.006], 0.01), ([0.004, 0.004], 0.0), ([1.005], 1.01), ([-1.005], -1.01), ([1.0, 2.0, 2.0], 1.67), ([None, float("nan")], None)])
def test_means_are_rounded_once(spark, values, mean):
    assert spark.createDataFrame([(v,) for v in values], "v double").agg(rounded_mean(F.col("v"))).first()[0] == mean


def test_a_daily_merge_reads_only_its_own_customers(spark, scratch, monkeypatch):
    shoppers = spark.createDataFrame([(i, f"N{i}", None, "2024-01-01", "France", "Premium", "f", dt.datetime(2025, 1, 1)) for i in range(50)], SHOPPERS)
    rows = [(day * 10 + i, customer, "P", 1, 5.0, "2025-03-01 10:00:00", f"f{day}", dt.datetime(2025, 3, day), None)
            for day, bought in {1: [1, 2], 2: [3, 3, 99], 3: [4, None]}.items() for i, customer in enumerate(bought)]
    read, merge = {}, incremental.DailySalesTable.merge

    def noted(table, batch, day, customers=None):
        read[day] = sorted(r.customer_id for r in (table.customers if customers is None else customers).collect())
        merge(table, batch, day, customers)

    monkeypatch.setattr(incremental.DailySalesTable, "merge", noted)
    raw = spark.createDataFrame(rows, SALES)
    out = incremental.daily_incremental_load(raw, shoppers, f"{scratch}/daily", "2025-03-02 00:00:00")
    assert read == {0: list(range(50)), 20250302: [3], 20250303: [4]}
    full = sales.enriched_from_raw(raw, shoppers)
    assert sorted(map(repr, out.collect())) == sorted(map(repr, full.select(*out.columns).collect()))


def test_a_daily_load_without_later_sales(spark, scratch, shoppers):
    raw = spark.createDataFrame([sale(5.0, "2025-03-01 10:00:00", 1)], SALES)
    assert incremental.daily_incremental_load(raw, shoppers, f"{scratch}/daily", "2025-04-01 00:00:00").count() == 1
