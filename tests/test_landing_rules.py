"""Strict loads, column profiles, device reports and exact times. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from helpers import rows
from strata.functions import parse_exact_timestamp
from strata.operators.profiling import profile_columns
from strata.plans.admission import admitted, judge_files, misfit
from strata.plans.cohorts import retention_cohorts
from strata.plans.devices import battery_forecast, temperature_outliers
from strata.plans.sales import valid_purchases
from strata.plans.telemetry import valid_readings

LINES = "file_name string, txn_timestamp string, quantity long, _corrupt_record string"


def test_a_line_break_after_a_time_is_no_exact_time(spark):
    times = spark.createDataFrame([("2025-01-01 00:00:00",), ("2025-01-01 00:00:00\n",), ("2025-01-01 00:00:00 ",), ("2025-02-30 00:00:00",)], "t string")
    assert [r[0] is not None for r in times.select(parse_exact_timestamp(F.col("t"))).collect()] == [True, False, False, False]


def test_sales_and_readings_refuse_a_line_break_after_the_time(spark):
    sale = spark.sql("SELECT 1L txn_id, 1L customer_id, 'p' product_id, 1L quantity, 1D amount, '2025-01-01 00:00:00\\n' txn_timestamp, now() landed_at, 'f' file_name")
    assert valid_purchases(sale).first().txn_timestamp is None
    reading = spark.sql("SELECT 'd' device_id, '2025-01-01 00:00:00\\n' timestamp, 70D temperature_f, 50D humidity, 50L battery_level, now() landed_at, 'f' file_name")
    assert valid_readings(reading).count() == 0


def test_one_bad_line_refuses_its_file_until_it_is_mended(spark):
    good = [("a", "2025-01-01 00:00:00", 1, None), ("a", None, None, None), ("b", "2025-01-01 00:00:00", 1, None)]
    bad = [("b", "2025-01-01T00:00:00", 2**40, None), ("c", None, None, "{"), ("d", None, 2**31, None)]
    lines = spark.createDataFrame(good + bad, LINES)
    judged = judge_files(lines, misfit("txn_timestamp", "quantity"))
    assert rows(judged) == [("a", 2, 0, True), ("b", 2, 1, False), ("c", 1, 1, False), ("d", 1, 1, False)]
    assert rows(admitted(lines, judged).select("file_name")) == [("a",), ("a",)]
    mended = spark.createDataFrame(good, LINES)
    assert admitted(mended, judge_files(mended, misfit("txn_timestamp", "quantity"))).count() == 3


@pytest.mark.parametrize("values, kind", [
    (["1", "-20", None], "int"), (["1", "3000000000"], "bigint"), (["1", "2.5"], "double"), (["1", "99999999999999999999"], "double"),
    (["2025-01-31"], "date"), (["2025-01-31", "2025-02-30"], "string"), (["2025-01-31 10:00:00"], "timestamp"), (["true", "false"], "boolean"),
    (["1", " 2"], "string"), (["1", "true"], "string"), ([None, ""], "string"), (["1\n"], "string"),
])
def test_one_unfitting_value_changes_the_type(spark, values, kind):
    table = spark.createDataFrame([(v,) for v in values], "c string")
    present = [v for v in values if v]
    assert rows(profile_columns(table)) == [("c", kind, len(values) - len(present), len(set(present)))]


def test_profile_of_an_empty_table(spark):
    assert rows(profile_columns(spark.createDataFrame([], "a string, b string"))) == [("a", "string", 0, 0), ("b", "string", 0, 0)]


def levels(spark, device, values):
    data = [(device, i * 86400, v) for i, v in enumerate(values)]
    return spark.createDataFrame(data, "device_id string, s long, battery_level int").select("device_id", F.timestamp_seconds("s").alias("timestamp"), "battery_level")


def test_forecast_follows_the_latest_battery(spark):
    cleaned = levels(spark, "swapped", [50, 40, 100, 95, None, 85]).union(levels(spark, "even", [60, 60, 60])).union(levels(spark, "once", [80])).union(levels(spark, "rising", [50, 55]))
    got = {r.device_id: (r.readings, r.drain_per_day, r.days_left) for r in battery_forecast(cleaned).collect()}
    assert got["swapped"] == (3, pytest.approx(5), pytest.approx(14))
    assert got["even"] == (3, 0.0, None)
    assert got["once"] == (1, None, None)
    assert got["rising"] == (2, pytest.approx(-5), None)


def test_a_reading_exactly_at_the_limit_is_no_outlier(spark):
    # One value apart from n - 1 equal ones lies sqrt(n - 1) deviations away: exactly 3 for ten readings.
    data = [(d, i, 20.1 if i else 31.7) for d, n in (("ten", 10), ("eleven", 11)) for i in range(n)] + [("equal", i, 0.07) for i in range(30)]
    cleaned = spark.createDataFrame(data, "device_id string, s long, temperature_c double").select("device_id", F.timestamp_seconds("s").alias("timestamp"), "temperature_c")
    found = temperature_outliers(cleaned).collect()
    assert [(r.device_id, r.temperature_c) for r in found] == [("eleven", 31.7)]
    assert found[0].deviation == pytest.approx(10**0.5)


def test_cohorts_count_each_buyer_once_a_month(spark):
    sales = spark.createDataFrame([(1, "2025-01-31"), (1, "2025-01-01"), (1, "2025-03-01"), (2, "2025-01-15"), (3, "2025-03-31"), (4, None)], "customer_id long, d string")
    got = rows(retention_cohorts(sales.select("customer_id", F.col("d").cast("timestamp").alias("txn_timestamp"))))
    assert [(str(m), *rest) for m, *rest in got] == [("2025-01-01", 0, 2, 2), ("2025-01-01", 2, 2, 1), ("2025-03-01", 0, 1, 1)]
