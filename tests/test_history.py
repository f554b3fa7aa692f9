"""Profile history, sales seen through it, and sales waiting for their customer. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import rows
from strata.operators.history import as_of
from strata.plans.history import customer_history, known_since, parked_sales, release, sales_with_profile

EXPORT = "customer_id long, name string, email string, country string, tier string, file_name string, landed_at timestamp"
CHANGE = "change_id long, customer_id long, name string, email string, country string, tier string, changed_at timestamp"
SALE = "txn_id long, customer_id long, amount double, txn_timestamp timestamp, landed_at timestamp"


def day(n, hour=0):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=n, hours=hour)


@pytest.fixture(scope="module")
def history(spark):
    exports = spark.createDataFrame([
        (1, "Ann", "a@x", "DE", "Standard", "f1", day(0)),
        (1, "Ann", "a@x", "DE", "Standard", "f1", day(0)),
        (1, "Ann", "a@x", "FR", "Standard", "f2", day(5)),
        (2, None, None, None, None, "f1", day(0)),
    ], EXPORT)
    changes = spark.createDataFrame([
        (7, 1, "Ann", "a@x", "US", "Standard", day(5)),  # the same instant as the second export: the change counts
        (8, 1, "Ann", "a@x", "IT", "Standard", day(5)),  # and of two changes the later one
        (9, 1, "Ann", "a@x", "IT", "Standard", day(6)),  # states nothing new
        (10, 1, "Ann", "a@x", "DE", "Standard", day(9)),  # an old value returns
        (11, 2, None, None, None, None, day(3)),
    ], CHANGE)
    return customer_history(exports.union(exports), changes.union(changes))


def test_versions_follow_changes_only(history):
    got = [tuple(r) for r in history.select("customer_id", "version", "country", "valid_from", "valid_to", "is_current").orderBy("customer_id", "version").collect()]
    assert got == [
        (1, 1, "DE", day(0), day(5), False),
        (1, 2, "IT", day(5), day(9), False),
        (1, 3, "DE", day(9), None, True),
        (2, 1, None, day(0), None, True),
    ]


def test_sales_see_the_profile_of_their_time(spark, history):
    sales = spark.createDataFrame([
        (1, 1, 5.0, day(-1), day(1)), (2, 1, 5.0, day(0), day(1)), (3, 1, 5.0, day(4, 23), day(9)), (4, 1, 5.0, day(5), day(9)),
        (5, 1, 5.0, day(300), day(301)), (6, 3, 5.0, day(5), day(9)), (7, 1, 5.0, None, day(9)), (8, 2, 5.0, day(2), day(9)),
    ], SALE)
    got = {r.txn_id: (r.version, r.country) for r in sales_with_profile(sales, history).collect()}
    assert got == {1: (None, None), 2: (1, "DE"), 3: (1, "DE"), 4: (2, "IT"), 5: (3, "DE"), 6: (None, None), 7: (None, None), 8: (1, None)}


def test_one_customer_with_most_sales_is_spread_over_tasks(spark, history):
    sales = spark.range(20_000).select(
        F.col("id").alias("txn_id"), F.lit(1).cast("long").alias("customer_id"), F.lit(1.0).alias("amount"),
        F.timestamp_seconds(F.lit(1735689600) + F.col("id") * 1000).alias("txn_timestamp"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = as_of(sales, history, "customer_id", "txn_timestamp", ["version"])
        per_task = [r["count"] for r in found.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(per_task) == 20_000
    assert len(per_task) > 3 and max(per_task) < 10_000


def test_parked_sales_are_released_when_the_customer_arrives(spark):
    exports = spark.createDataFrame([(1, "A", "a", "DE", "S", "f", day(0)), (2, "B", "b", "DE", "S", "f", day(5))], EXPORT)
    changes = spark.createDataFrame([(1, 2, "B", "b", "DE", "S", day(4))], CHANGE)
    sales = spark.createDataFrame([(1, 1, 1.0, day(0), day(0)), (2, 2, 2.0, day(1), day(1)), (3, 2, 2.0, day(4), day(4)), (4, 3, 3.0, day(1), day(2))], SALE)
    parked = parked_sales(sales, known_since(exports, changes))
    assert rows(parked.select("txn_id", "released_at")) == [(2, day(4)), (4, None)]

    # The next run looks at waiting sales only.
    later = changes.union(spark.createDataFrame([(2, 3, "C", "c", "DE", "S", day(8))], CHANGE))
    assert rows(release(parked.where("released_at IS NULL"), known_since(exports, later)).select("txn_id", "released_at")) == [(4, day(8))]
