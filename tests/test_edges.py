"""Edge cases on small rows built here; every row is made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.operators import SchemaMismatch, enforce_schema, evolve_union, key_violations
from strata.plans import customers, sales, staff, telemetry
from strata.sources.schemas import RAW_PURCHASES, RAW_READINGS, STAFF

T0 = dt.datetime(2025, 3, 1, 2, 0)
T1 = dt.datetime(2025, 3, 2, 2, 0)
NAN = float("nan")


def purchases(spark, rows):
    return spark.createDataFrame(rows, RAW_PURCHASES)


def readings(spark, rows):
    return spark.createDataFrame(rows, RAW_READINGS)


def p(txn, cust=1, qty=1, amount=10.0, ts="2025-03-01 10:00:00", file="f1", landed=T0, corrupt=None):
    return (txn, cust, "PROD-0001", qty, amount, ts, file, landed, corrupt)


def test_valid_purchases_rules(spark):
    rows = [
        p(1), p(None), p(3, cust=None), p(4, qty=None), p(5, amount=None), p(6, amount=0.0), p(7, amount=-1.0),
        p(8, amount=0.01), p(9, amount=NAN), p(10, qty=0), p(11, qty=-1), p(12, ts=None), p(13, ts="2025-03-01T10:00:00"),
        p(14, ts="2025-02-30 10:00:00"), p(15, ts="2025-03-01 10:00:00.5"),
        (None, None, None, None, None, None, "f1", T0, '{"txn_id": 16,,'),
    ]
    out = {r.txn_id: r for r in sales.valid_purchases(purchases(spark, rows)).collect()}
    assert sorted(out) == [1, 8, 9, 10, 11, 12, 13, 14, 15]
    assert out[12].txn_timestamp is None and out[13].txn_timestamp is None and out[14].txn_timestamp is None
    assert out[15].txn_timestamp is None
    assert out[1].txn_timestamp == dt.datetime(2025, 3, 1, 10, 0)


def test_survivor_rule_newest_valid_wins(spark):
    rows = [
        p(1, amount=10.0, landed=T0, file="a"),
        p(1, amount=20.0, landed=T1, file="b"),  # newer correction wins
        p(2, amount=10.0, landed=T0, file="a"),
        p(2, amount=-5.0, landed=T1, file="b"),  # newer but invalid: never displaces
        p(3, amount=10.0, landed=T0, file="a"),
        p(3, amount=30.0, landed=T0, file="a"),  # same delivery: largest amount
    ]
    df = purchases(spark, rows)
    got = {r.txn_id: r.amount for r in sales.survivors(sales.valid_purchases(df)).collect()}
    assert got == {1: 20.0, 2: 10.0, 3: 30.0}
    # independent of partitioning
    again = {r.txn_id: r.amount for r in sales.survivors(sales.valid_purchases(df.repartition(5))).collect()}
    assert again == got


def test_unknown_and_repeated_customers(spark):
    raw = purchases(spark, [p(1, cust=1), p(2, cust=2), p(3, cust=99)])
    shoppers = spark.createDataFrame(
        [(1, " Ann ", " ANN@Example.COM ", "2024-01-01", " UK ", "Premium", "c1", T0),
         (1, "Ann", "ann@example.com", "2024-01-01", "UK", "Premium", "c2", T1),
         (2, "Bo", "bo@x", "2024-01-01", "UK", "Standard", "c1", T0)],
        "customer_id bigint, name string, email string, join_date string, country string, tier string, "
        "file_name string, landed_at timestamp",
    )
    enriched = sales.enriched_from_raw(raw, shoppers)
    assert sorted(r.txn_id for r in enriched.collect()) == [1, 1, 2]
    spend = {r.customer_name: r.total_spent for r in sales.customer_spending(enriched).collect()}
    assert spend == {"Ann": 20.0, "Bo": 10.0}
    emails = {r.customer_email for r in enriched.collect()}
    assert emails == {"ann@example.com", "bo@x"}


def r(dev="DEV-1", ts="2025-03-01 10:00:00", t=77.0, h=50.0, b=50, file="f1", landed=T0, corrupt=None):
    return (dev, ts, t, h, b, file, landed, corrupt)


def test_valid_readings_bounds(spark):
    rows = [r(t=-50.0), r(t=150.0), r(t=NAN), r(t=None), r(h=-0.1), r(h=100.1), r(h=None), r(h=NAN),
            r(ts="2025-03-01 10:00:01", t=-49.9), r(ts="2025-03-01 10:00:02", t=149.9),
            r(ts="2025-03-01 10:00:03", h=0.0), r(ts="2025-03-01 10:00:04", h=100.0),
            r(dev=None), r(ts="2025-03-24T08:30:00Z"), r(ts="2025-03-01 10:00:05", b=None),
            r(ts="2025-03-01 10:00:06", b=-1)]
    got = telemetry.valid_readings(readings(spark, rows)).collect()
    assert len(got) == 6


def test_celsius_conversion(spark):
    rows = [r(ts=f"2025-03-01 10:00:0{i}", t=t) for i, t in enumerate([-49.9, 32.0, 77.0, 149.9])]
    got = sorted(x.temperature_c for x in telemetry.telemetry_cleaned(readings(spark, rows)).collect())
    assert got == [-45.5, 0.0, 25.0, 65.5]


def test_hour_boundary_and_rounding(spark):
    rows = [r(ts="2025-03-01 10:59:59", t=32.0, h=10.0), r(ts="2025-03-01 11:00:00", t=32.0, h=10.0),
            r(ts="2025-03-01 11:15:00", t=32.018, h=10.01)]
    stats = telemetry.hourly_device_stats(telemetry.telemetry_cleaned(readings(spark, rows))).collect()
    assert len(stats) == 2
    eleven = [s for s in stats if s.hour.hour == 11][0]
    # temperatures 0.00 and 0.01 C: the mean 0.005 rounds half away from zero
    assert eleven.avg_temp_c == 0.01 and eleven.readings_count == 2
    assert eleven.avg_humidity == 10.01  # mean 10.005


def test_alerts_battery(spark):
    rows = [r(ts=f"2025-03-01 10:00:0{i}", b=b) for i, b in enumerate([14, -1, 15, None])]
    alerts = telemetry.maintenance_alerts(telemetry.telemetry_cleaned(readings(spark, rows))).collect()
    assert sorted(a.battery_level for a in alerts) == [-1, 14]


def staff_df(spark, rows):
    return spark.createDataFrame(rows, STAFF)


def test_salary_rank_ties(spark):
    d = dt.date(2020, 1, 1)
    df = staff_df(spark, [(1, "A", "A", 10, Decimal("100"), d, 50), (2, "B", "B", 10, Decimal("100"), d, 50),
                          (3, "C", "C", 10, Decimal("90"), d, 50), (4, "D", "D", None, Decimal("1"), d, 50)])
    got = {x.EmployeeID: (x.RowNum, x.SalaryRank, x.SalaryDenseRank) for x in staff.salary_ranks(df).collect()}
    assert got == {1: (1, 1, 1), 2: (2, 1, 1), 3: (3, 3, 2)}


def test_neighbours_keep_null_salary_and_defaults(spark):
    rows = [(1, "A", "A", 10, Decimal("100"), None, 1), (2, "B", "B", 10, None, dt.date(2020, 1, 1), 1),
            (3, "C", "C", 10, Decimal("300"), dt.date(2020, 1, 1), 1), (4, "D", "D", 10, Decimal("400"),
                                                                        dt.date(2021, 5, 1), 1)]
    got = {x.EmployeeID: (x.PrevHiredEmployeeSalary, x.NextHiredEmployeeSalary)
           for x in staff.hire_order_neighbours(staff_df(spark, rows)).collect()}
    assert got == {1: (Decimal("0.00"), None), 2: (Decimal("100.00"), Decimal("300.00")),
                   3: (None, Decimal("400.00")), 4: (Decimal("300.00"), Decimal("0.00"))}


def test_key_violations_counts_distinct_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c")], "id bigint, v string")
    got = [(x.id, x.row_count, x.distinct_rows) for x in key_violations(df, ["id"]).collect()]
    assert got == [(1, 3, 2)]


def test_enforce_schema_rejects_and_accepts(spark):
    good = spark.createDataFrame([], RAW_PURCHASES)
    assert enforce_schema(good, RAW_PURCHASES).columns == [f.name for f in RAW_PURCHASES.fields]
    bad = good.withColumn("amount", F.col("amount").cast("string")).withColumn("extra", F.lit(1)).drop("txn_id")
    with pytest.raises(SchemaMismatch) as err:
        enforce_schema(bad, RAW_PURCHASES)
    assert len(err.value.problems) == 3


def test_evolve_union_fills_added_column(spark):
    older = spark.createDataFrame([(1, "x")], "id bigint, name string")
    newer = spark.createDataFrame([(2, "y", "Premium")], "id bigint, name string, tier string")
    got = sorted(evolve_union(older, newer, ["id", "name", "tier"]).collect())
    assert [tuple(x) for x in got] == [(1, "x", None), (2, "y", "Premium")]


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, "A", "a@x", "UK", "Premium", T0), (2, "B", "b@x", "UK", None, T0)],
                                   "customer_id bigint, name string, email string, country string, tier string, "
                                   "updated_at timestamp")
    changes = spark.createDataFrame(
        [(10, 2, "B2", None, "DE", "Standard", T1), (10, 2, "B2", None, "DE", "Standard", T1),
         (11, 3, "C", "c@x", "FR", None, T1)],
        "change_id bigint, customer_id bigint, name string, email string, country string, tier string, "
        "changed_at timestamp")
    once = customers.upsert_profiles(target, changes)
    twice = customers.upsert_profiles(once, changes)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    got = {x.customer_id: (x.name, x.email) for x in once.collect()}
    assert got == {1: ("A", "a@x"), 2: ("B2", None), 3: ("C", "c@x")}


def test_join_date_formats(spark):
    df = spark.createDataFrame([(1, " 2024-02-29 "), (2, "31/01/2024"), (3, "2024/01/31"), (4, "01-31-2024"),
                                (5, "unknown"), (6, "2023-02-29"), (7, "1/2/2024")],
                               "CustomerID bigint, join_date string")
    got = {x.customerid: x.join_date for x in customers.standardize_fields(df).collect()}
    assert got == {1: dt.date(2024, 2, 29), 2: dt.date(2024, 1, 31), 3: dt.date(2024, 1, 31),
                   4: dt.date(2024, 1, 31), 5: None, 6: None, 7: None}


def test_load_staff_table_refuses_bad_rows(spark, scratch):
    d = dt.date(2020, 1, 1)
    repeated = staff_df(spark, [(1, "A", "A", 10, Decimal("1"), d, 1), (1, "B", "B", 10, Decimal("1"), d, 1)])
    with pytest.raises(staff.KeyViolation):
        staff.load_typed_table(spark, repeated, "staff_repeated", f"{scratch}/a")
    long_name = staff_df(spark, [(1, "x" * 51, "A", 10, Decimal("1"), d, 1)])
    with pytest.raises(Exception):
        staff.load_typed_table(spark, long_name, "staff_long", f"{scratch}/b").collect()
    ok = staff_df(spark, [(1, "x" * 50, "A", 10, Decimal("1"), d, 1)])
    assert staff.load_typed_table(spark, ok, "staff_ok", f"{scratch}/c").count() == 1


def test_ranks_by_value_equal_plain_windows_with_tiny_blocks(spark):
    import random

    from pyspark.sql import Window

    from strata.operators.windows import ranks_by_value

    rnd = random.Random(7)
    rows = [(i, rnd.choice([1, 2, 3]), rnd.choice([None, Decimal("10"), Decimal("20"), Decimal("30")]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "id bigint, grp int, v decimal(10,2)")
    got = {r.id: (r.RowNum, r.Rank, r.DenseRank) for r in ranks_by_value(df, ["grp"], "v", "id", 4).collect()}
    w = Window.partitionBy("grp").orderBy(F.col("v").desc_nulls_last())
    wr = Window.partitionBy("grp").orderBy(F.col("v").desc_nulls_last(), F.col("id"))
    want = {r.id: (r.a, r.b, r.c) for r in df.select(
        "id", F.row_number().over(wr).alias("a"), F.rank().over(w).alias("b"), F.dense_rank().over(w).alias("c")
    ).collect()}
    assert got == want


def test_ordered_neighbours_equal_plain_lag_lead(spark):
    import random

    from pyspark.sql import Window

    from strata.operators.windows import ordered_neighbours

    rnd = random.Random(11)
    rows = [(i, rnd.choice([None, dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2021, 3, 3)]),
             rnd.choice([None, 1.0, 2.0, 3.5])) for i in range(200)]
    df = spark.createDataFrame(rows, "id bigint, d date, v double")
    order = [F.col("d").asc_nulls_first(), F.col("id").asc()]
    got = {r.id: (r.p, r.n) for r in ordered_neighbours(
        df, [F.col("d"), F.floor(F.col("id") / 8)], order, "v", "p", "n", F.lit(0.0)).collect()}
    w = Window.orderBy(*order)
    want = {r.id: (r.p, r.n) for r in df.select(
        "id", F.lag("v", 1, 0.0).over(w).alias("p"), F.lead("v", 1, 0.0).over(w).alias("n")).collect()}
    assert got == want


def test_array_and_record_helpers(spark):
    from strata.functions import (append_item, distinct_items, field_of, first_item, last_item, map_with,
                                  squared_items, with_field)

    df = spark.createDataFrame([([3, 1, 3], {"a": "1"})], "xs array<int>, m map<string,string>")
    r = df.select(
        append_item(F.col("xs"), F.lit(5)).alias("app"), first_item(F.col("xs")).alias("f"),
        last_item(F.array().cast("array<int>")).alias("empty_last"), distinct_items(F.col("xs")).alias("d"),
        squared_items(F.col("xs")).alias("sq"),
        field_of(with_field(F.struct(F.lit(1).alias("a")), "b", F.lit(2)), "b").alias("b"),
        map_with(F.col("m"), F.lit("a"), F.lit("2")).alias("m2"),
    ).first()
    assert r.app == [3, 1, 3, 5] and r.f == 3 and r.empty_last is None and r.d == [3, 1]
    assert r.sq == [9, 1, 9] and r.b == 2 and r.m2 == {"a": "2"}


def test_ordered_neighbours_within_sequences(spark):
    import random

    from pyspark.sql import Window

    from strata.operators.windows import ordered_neighbours

    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", "c"]), dt.datetime(2025, 1, rnd.randint(1, 4), rnd.randint(0, 23)), float(i))
            for i in range(150)]
    df = spark.createDataFrame(rows, "dev string, ts timestamp, v double").dropDuplicates(["dev", "ts"])
    order = [F.col("dev").asc(), F.col("ts").asc()]
    got = {(r.dev, r.ts): (r.p, r.n) for r in ordered_neighbours(
        df, [F.col("dev"), F.to_date("ts")], order, "v", "p", "n", F.lit(-1.0), within=1).collect()}
    w = Window.partitionBy("dev").orderBy("ts")
    want = {(r.dev, r.ts): (r.p, r.n) for r in df.select(
        "dev", "ts", F.lag("v", 1, -1.0).over(w).alias("p"), F.lead("v", 1, -1.0).over(w).alias("n")).collect()}
    assert got == want
