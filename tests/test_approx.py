"""Approximate and sampling operators checked against exact answers."""

from __future__ import annotations

import bisect
from collections import Counter

import pytest

from ledgerlake.operators import approx
from ledgerlake.operators.staging import stg_orders, stg_payments
from ledgerlake.sources.raw import RawTables


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return RawTables.load(spark, f"{data_root}/sf0.01")


def test_distinct_customers_within_five_percent(raw):
    orders = stg_orders(raw.orders)
    rows = orders.where("order_date is not null").selectExpr("trunc(order_date, 'month') AS m", "customer_id").collect()
    truth: dict = {}
    for r in rows:
        truth.setdefault(r.m, set())
        if r.customer_id is not None:
            truth[r.m].add(r.customer_id)
    got = {r.month: r.approx_customers for r in approx.approx_distinct_customers_by_month(orders).collect()}
    assert set(got) == set(truth)
    for m, ids in truth.items():
        assert abs(got[m] - len(ids)) <= 0.05 * len(ids), (m, got[m], len(ids))


def test_quantiles_are_input_values_within_rank_band(raw):
    pays = stg_payments(raw.payments)
    values = sorted(r.amount for r in pays.where("amount is not null").collect())
    n = len(values)
    out = approx.approx_amount_quantiles(pays).collect()
    assert sorted(r.quantile for r in out) == [0.5, 0.9, 0.99]
    for r in out:
        lo, hi = bisect.bisect_left(values, r.amount) + 1, bisect.bisect_right(values, r.amount)
        assert hi >= lo, "not an input value"
        assert hi >= (r.quantile - 0.01) * n and lo <= (r.quantile + 0.01) * n


def test_no_quantiles_for_no_values(spark):
    empty = spark.createDataFrame([], "payment_id bigint, order_id bigint, payment_method string, amount decimal(18,2)")
    assert approx.approx_amount_quantiles(empty).count() == 0


def test_heavy_hitters_match_exact_shares(raw):
    orders = stg_orders(raw.orders)
    ids = [r.customer_id for r in orders.where("customer_id is not null").collect()]
    shares = {k: v / len(ids) for k, v in Counter(ids).items()}
    got = {r.customer_id: r.share for r in approx.heavy_hitter_customers(orders).collect()}
    for k, s in shares.items():
        if s >= 0.01:
            assert k in got and abs(got[k] - s) <= 0.1 * s
        if s < 0.009:
            assert k not in got


def test_heavy_hitters_with_a_tiny_sketch(spark):
    # Made-up order rows: one customer with 30% of rows, the rest spread thinly.
    rows = [(i, 7 if i % 10 < 3 else 1000 + i, None, None) for i in range(20_000)]
    orders = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, order_date date, status string")
    got = {r.customer_id: r.share for r in approx.heavy_hitter_customers(orders, tracked=200).collect()}
    assert set(got) == {7} and abs(got[7] - 0.3) <= 0.03


def test_stratified_sample_sizes_and_reproducibility(raw):
    pays = stg_payments(raw.payments)
    sizes = Counter(r.payment_method for r in pays.select("payment_method").collect())
    a = approx.stratified_payment_sample(pays, 0.01, seed=3)
    b = approx.stratified_payment_sample(pays, 0.01, seed=3)
    rows_a = sorted(map(tuple, a.collect()), key=repr)
    assert rows_a == sorted(map(tuple, b.collect()), key=repr)
    got = Counter(r[2] for r in rows_a)
    for method, n in sizes.items():
        lo, hi = approx.sample_size_bounds(n, 0.01)
        assert lo <= got.get(method, 0) <= hi, method
    all_rows = Counter(map(tuple, pays.collect()))
    assert all(Counter(rows_a)[r] <= all_rows[r] for r in set(rows_a))


def test_stratified_sample_of_a_hot_stratum(spark):
    # Made-up payments: a third of all rows in one method.
    rows = [(i, i, "hot" if i % 3 == 0 else f"m{i % 7}", None) for i in range(30_000)]
    pays = spark.createDataFrame(rows, "payment_id bigint, order_id bigint, payment_method string, amount decimal(18,2)")
    got = Counter(r.payment_method for r in approx.stratified_sample(pays, "payment_method", 0.05, 1).collect())
    assert got["hot"] == 500


def test_stratified_sample_of_equal_rows_is_never_short(spark):
    # Made-up payments: rows that are equal in every column share one place in the order.
    pays = spark.createDataFrame([(1, 1, "a", None)] * 400 + [(k, k, "b", None) for k in range(50)],
                                 "payment_id bigint, order_id bigint, payment_method string, amount decimal(18,2)")
    for seed in range(3):
        got = Counter(r.payment_method for r in approx.stratified_sample(pays, "payment_method", 0.1, seed).collect())
        assert got == {"a": 40, "b": 5}


def test_rows_of_a_stratum_are_not_brought_together(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = session.range(1000).selectExpr("id", "if(id < 900, 'a', 'b') AS kind")  # made-up rows
    sample = approx.stratified_sample(rows, "kind", 0.1)
    assert "SortMergeJoin" not in sample._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.kind for r in sample.collect()) == ["a"] * 90 + ["b"] * 10
