"""Properties: survivor choice is independent of partitioning and idempotent; the
sales breakdown accounts for every row. Generated rows are made up for the test."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.plans import sales
from strata.sources.schemas import RAW_PURCHASES

T0 = dt.datetime(2025, 1, 1)

row = st.tuples(
    st.integers(1, 6),                                      # txn_id
    st.sampled_from([1, 2, None]),                          # customer_id
    st.sampled_from(["P1", "P2", None]),                    # product_id
    st.sampled_from([1, 2, 0, None]),                       # quantity
    st.sampled_from([5.0, 7.5, -1.0, 0.0, float("nan"), None]),  # amount
    st.sampled_from(["2025-01-01 10:00:00", "2025-01-02 10:00:00", "bad", None]),
    st.sampled_from(["a", "b"]),                            # file_name
    st.integers(0, 2),                                      # landing hour offset
)


def _df(spark, rows):
    data = [(t, c, p, q, a, ts, f, T0 + dt.timedelta(hours=h), None) for t, c, p, q, a, ts, f, h in rows]
    return spark.createDataFrame(data, RAW_PURCHASES)


def _bag(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_survivors_independent_of_partitioning_and_idempotent(spark, rows):
    df = _df(spark, rows)
    once = sales.survivors(sales.valid_purchases(df))
    assert _bag(once) == _bag(sales.survivors(sales.valid_purchases(df.repartition(7))))
    assert _bag(sales.survivors(once)) == _bag(once)
    assert once.select("txn_id").distinct().count() == once.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_breakdown_accounts_for_every_row(spark, data_root, folder):
    b = sales.sales_quality_breakdown_job(spark, f"{data_root}/{folder}").first()
    assert b.raw_rows == b.corrupt_rows + b.invalid_rows + b.duplicate_rows + b.orphan_rows + b.kept_rows
    assert min(b.corrupt_rows, b.invalid_rows, b.duplicate_rows, b.orphan_rows, b.kept_rows) >= 0
