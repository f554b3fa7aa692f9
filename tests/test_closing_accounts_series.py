"""Month-end closing, linked accounts, even series and purchase forecasts. All rows are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import rows
from strata.operators.groups import connected_groups
from strata.plans.accounts import linked_accounts
from strata.plans.closing import month_end_close
from strata.plans.forecast import repeat_purchases
from strata.plans.series import device_slots, filled_series

SALE = "txn_id long, customer_id long, product_id string, quantity int, amount double, txn_timestamp timestamp, landed_at timestamp, file_name string"


def sale(txn, amount, sold, landed, customer=1):
    return txn, customer, "P", 1, amount, sold, landed, "f"


def test_closed_books_keep_what_they_held(spark):
    jan, day = dt.datetime(2025, 1, 10), dt.datetime
    sales = [
        sale(1, 10.0, jan, jan),
        sale(1, 12.0, jan, day(2025, 2, 2, 23, 59, 59)),  # still in the books of January
        sale(1, 15.0, jan, day(2025, 2, 3)),  # corrects them
        sale(2, 7.0, jan, day(2025, 4, 1)),  # late
        sale(3, 5.0, jan, jan),
        sale(3, 5.0, day(2025, 3, 1), day(2025, 3, 5)),  # moves to March, whose books are open
        sale(4, 3.0, jan, jan),
        sale(4, 3.0, None, day(2025, 2, 20)),  # now of no month
        sale(5, float("nan"), jan, jan),
    ]
    got = rows(month_end_close(spark.createDataFrame(sales * 2, SALE)))
    assert got == [(dt.date(2025, 1, 1), 20.0, 7.0, -5.0, 22.0), (dt.date(2025, 3, 1), 5.0, 0.0, 0.0, 5.0)]
    # Whatever lands after a close leaves its closed revenue alone.
    more = [*sales, sale(1, 99.0, jan, day(2025, 6, 1)), sale(9, 50.0, jan, day(2025, 2, 3))]
    assert [r[:2] for r in rows(month_end_close(spark.createDataFrame(more, SALE)))] == [r[:2] for r in got]


def test_accounts_are_linked_through_chains(spark):
    chain = [(i, f"{c}@x") for i in range(1, 60) for c in (i, i + 1)]
    others = [(100, " A@Y "), (101, "a@y"), (102, None), (103, ""), (104, "  "), (105, "b@y"), (105, "b@y")]
    got = {r[0]: r[1:] for r in rows(linked_accounts(spark.createDataFrame(chain + others, "customer_id long, email string")))}
    assert {got[i] for i in range(1, 60)} == {(1, 59)}
    assert [got[i] for i in range(100, 106)] == [(100, 2), (100, 2), (102, 1), (103, 1), (104, 1), (105, 1)]


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_groups_equal_a_search(spark, seed):
    r = random.Random(seed)
    links = [(r.randrange(150), r.randrange(150)) for _ in range(90)] + [(3, None), (7, 7)]
    least = {x: x for pair in links if None not in pair and pair[0] != pair[1] for x in pair}
    for _ in least:
        for a, b in links:
            if a in least and b in least:
                least[a] = least[b] = min(least[a], least[b])
    assert sorted(map(tuple, connected_groups(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())) == sorted(least.items())


def test_short_gaps_are_filled_on_a_line(spark):
    at = lambda h, m: dt.datetime(2025, 1, 1) + dt.timedelta(hours=h, minutes=m)
    readings = [
        ("a", at(23, 1), 10.0, 40.0), ("a", at(23, 14), 20.0, 50.0),
        ("a", at(24, 15), 40.0, 20.0),  # four empty slots before it, over midnight
        ("a", at(25, 45), 50.0, 20.0),  # five: not filled
        ("b", at(23, 30), 1.0, 2.0),
    ]
    cleaned = spark.createDataFrame(readings, "device_id string, timestamp timestamp, temperature_c double, humidity double")
    got = rows(filled_series(device_slots(cleaned)))
    assert got == [
        ("a", at(23, 0), 15.0, 45.0, 2), ("a", at(23, 15), 20.0, 40.0, 0), ("a", at(23, 30), 25.0, 35.0, 0),
        ("a", at(23, 45), 30.0, 30.0, 0), ("a", at(24, 0), 35.0, 25.0, 0), ("a", at(24, 15), 40.0, 20.0, 1),
        ("a", at(25, 45), 50.0, 20.0, 1), ("b", at(23, 30), 1.0, 2.0, 1),
    ]


def test_forecast_ranks_regular_buyers_first_and_ignores_later_rows(spark):
    cutoff = dt.datetime(2026, 10, 1)
    made = []
    for customer in range(60):
        start, every = (5, 20) if customer % 2 else (100, 400)
        for n, days in enumerate(range(start + customer, 600, every)):
            sold = cutoff - dt.timedelta(days=days)
            made.append(sale(customer * 1000 + n, 9.0, sold, sold, customer))
    first = rows(repeat_purchases(spark.createDataFrame(made, SALE), cutoff))
    assert len(first) == 60 and all(0 <= p <= 1 for _, p in first)
    regular, rare = ([p for c, p in first if c % 2 == odd] for odd in (1, 0))
    assert sum(regular) / 30 > sum(rare) / 30 + 0.3
    later = [sale(10**6 + c, 1.0, cutoff - dt.timedelta(days=1), cutoff, c) for c in range(0, 60, 2)]
    assert dict(rows(repeat_purchases(spark.createDataFrame(made + later, SALE), cutoff))) == pytest.approx(dict(first), abs=1e-3)


def test_forecast_without_a_past_to_learn_from(spark):
    cutoff = dt.datetime(2026, 10, 1)
    new = spark.createDataFrame([sale(1, 9.0, dt.datetime(2026, 9, 1), dt.datetime(2026, 9, 1))], SALE)
    assert rows(repeat_purchases(new, cutoff)) == [(1, 0.5)]
    assert rows(repeat_purchases(new.where(F.lit(False)), cutoff)) == []


def test_empty_tables_give_empty_reports(spark):
    sales = spark.createDataFrame([], SALE)
    cleaned = spark.createDataFrame([], "device_id string, timestamp timestamp, temperature_c double, humidity double")
    profiles = spark.createDataFrame([], "customer_id long, email string")
    for report in (month_end_close(sales), filled_series(device_slots(cleaned)), linked_accounts(profiles)):
        assert rows(report) == []
