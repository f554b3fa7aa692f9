"""Backfills, refreshes, streamed hours and reading options on small rows made up for the test."""

import datetime as dt
import json
import os

import pytest

from strata.plans import incremental, sales, telemetry
from strata.sources.schemas import RAW_READINGS
from strata.sources.tables import write_version

from test_files_and_streams import _local


def reading(ts, t=77.0, h=50.0, b=50, dev="D"):
    return json.dumps({"device_id": dev, "timestamp": ts, "temperature_f": t, "humidity": h, "battery_level": b})


def test_backfill_changes_only_its_range(spark, scratch):
    def rows(*days):
        return spark.createDataFrame([(dt.date(2026, m, d), v) for m, d, v in days], "txn_date date, total_revenue double")

    def on_disk(folder):
        return {(f, os.stat(f"{folder}/{f}").st_mtime_ns) for f in os.listdir(folder)}

    table = f"{scratch}/report"
    write_version(rows((2, 28, 1.0), (3, 1, 99.0), (3, 5, 99.0), (4, 1, 99.0)), table, "WRITE")
    before = on_disk(f"{_local(table)}/v000000")
    once = incremental.backfill_report(table, rows((3, 1, 5.0)), "txn_date", "2026-03-01", "2026-04-01")
    assert {(r[0].month, r[0].day): r[1] for r in once.collect()} == {(2, 28): 1.0, (3, 1): 5.0, (4, 1): 99.0}
    assert on_disk(f"{_local(table)}/v000000") == before
    assert spark.read.parquet(f"{table}/v000001").count() == 1
    emptied = incremental.backfill_report(table, rows((1, 1, 1.0)).limit(0), "txn_date", "2026-03-01", "2026-03-02")
    assert {(r[0].month, r[0].day): r[1] for r in emptied.collect()} == {(2, 28): 1.0, (4, 1): 99.0}


def test_reading_bounds_and_strict_parsing(spark):
    at = dt.datetime(2025, 3, 1)
    rows = [("D", "2025-03-01 10:00:00", 77.0, 50.0, 50, "f", at, None), ("D", "2025-03-01T10:00:00", 20.0, 50.0, 50, "f", at, None)]
    raw = spark.createDataFrame(rows, RAW_READINGS)
    assert telemetry.valid_readings(raw).count() == 1
    assert telemetry.valid_readings(raw, temperature_f=(-50.0, 77.0)).count() == 0
    assert telemetry.valid_readings(raw, humidity=(50.0, 50.0)).count() == 1
    assert telemetry.valid_readings(spark.createDataFrame(rows[:1], RAW_READINGS), strict=True).count() == 1
    with pytest.raises(Exception, match="not of the form"):
        telemetry.valid_readings(raw, strict=True).collect()


def test_star_dimensions_hold_each_key_of_the_fact_once(spark, data_root):
    tables = [spark.read.parquet(f"{data_root}/sf0.001/{x}.parquet") for x in ("purchases", "shoppers")]
    star = sales.star_schema(sales.enriched_from_raw(*tables))
    facts = star["fact"].collect()
    for name, key in (("products", "product_id"), ("dates", "date_key")):
        keys = [r[key] for r in star[name].collect()]
        assert len(keys) == len(set(keys)) and set(keys) == {f[key] for f in facts}
    assert all(r.date_key == int(r.date.strftime("%Y%m%d")) == r.year * 10_000 + r.month * 100 + r.day for r in star["dates"].collect() if r.date)
    assert {r.customer_id for r in star["customers"].collect()} == {f.customer_id for f in facts}
