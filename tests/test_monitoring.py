"""Monitoring reports on small, hand-worked shops. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake.operators import monitoring
from ledgerlake.plans import jobs
from tests.conftest import d, money, rows
from tests.test_merge import EVENTS

FACT = "order_id long, customer_id long, order_date date, status string, amount decimal(28,2)"


def test_shares_drift_from_their_trailing_mean(spark):
    months = {"2023-01-05": (3, 1), "2023-03-09": (1, 1), "2024-03-01": (4, 0), "2024-04-30": (0, 1)}
    payments = [(d(day), method) for day, counts in months.items() for method, n in zip(("coupon", "gift_card"), counts) for _ in range(n)]
    payments += [(None, "coupon"), (d("2023-01-01"), "Coupon"), (d("2023-02-01"), None)]
    got = monitoring.payment_method_drift(spark.createDataFrame(payments, "order_date date, payment_method string"))
    assert got.count() == 16
    coupon = {r.month.isoformat()[:7]: (r.n_payments, r.share, r.trailing_mean, r.is_drift) for r in got.where("payment_method = 'coupon'").collect()}
    assert coupon == {"2023-01": (3, 0.75, None, False), "2023-03": (1, 0.5, 0.75, True),
                      "2024-03": (4, 1.0, 0.5, True), "2024-04": (0, 0.0, 1.0, True)}


def test_backlog_follows_the_highest_version_of_each_day(spark):
    def event(event_id, order_id, version, status, day, hour=0):
        at = dt.datetime(2024, 1, day, hour)
        return event_id, order_id, 1, d("2024-01-01"), status, "delete" if status is None else "update", version, at, at

    events = [event(1, 1, 1, "placed", 1), event(2, 1, 3, "shipped", 2), event(3, 1, 2, "returned", 3),
              event(4, 2, 1, "placed", 2), event(5, 2, 2, None, 4), event(6, 3, 1, "placed", 5, 1), event(7, 3, 2, "completed", 5, 2)]
    got = monitoring.daily_order_backlog(spark.createDataFrame(events, EVENTS))
    day = "2024-01-0{}".format
    assert rows(got) == [(d(day(1)), "placed", 1), (d(day(2)), "placed", 1), (d(day(2)), "shipped", 1), (d(day(3)), "placed", 1),
                         (d(day(3)), "shipped", 1), (d(day(4)), "shipped", 1), (d(day(5)), "completed", 1), (d(day(5)), "shipped", 1)]


def test_orders_get_the_profile_of_their_day(spark):
    def version(change_id, name, start, end):
        return change_id, 7, name, "Li", None, start, end

    noon, midnight = dt.datetime(2024, 1, 2, 12), dt.datetime(2024, 1, 4)
    history = spark.createDataFrame([version(1, "Ann", noon, noon), version(2, "Anna", noon, midnight), version(3, None, midnight, None)],
                                    "change_id long, customer_id long, first_name string, last_name string, email string, "
                                    "valid_from timestamp, valid_to timestamp")
    orders = [(k, 7, d(f"2024-01-0{k}"), "placed", money("1.00")) for k in (1, 2, 3, 4)] + [(5, None, d("2024-01-03"), "placed", None), (6, 7, None, "placed", None)]
    got = monitoring.orders_with_profile_at_order(spark.createDataFrame(orders, FACT), history)
    assert rows(got, "order_id", "profile_change_id", "first_name") == [
        (1, None, None), (2, 2, "Anna"), (3, 2, "Anna"), (4, 3, None), (5, None, None), (6, None, None)]


def test_fact_changes_compare_rows_as_multisets(spark):
    def fact(*orders):
        return spark.createDataFrame([(i, 1, d("2024-01-01"), status, money(amount)) for i, status, amount in orders], FACT)

    before = fact((1, "placed", "1.00"), (2, "placed", "2.00"), (3, None, "3.00"), (4, "placed", "4.00"), (4, "placed", "4.00"))
    after = fact((1, "placed", "1.00"), (3, "placed", "3.50"), (4, "placed", "4.00"), (5, "placed", "5.00"))
    assert rows(monitoring.order_fact_changes(before, after)) == [
        (2, "removed", 1, 0, money("2.00"), money("0.00"), None), (3, "changed", 1, 1, money("3.00"), money("3.50"), ["status", "amount"]),
        (4, "changed", 2, 1, money("8.00"), money("4.00"), []), (5, "added", 0, 1, money("0.00"), money("5.00"), None)]


@pytest.mark.parametrize("name", ["payment_method_drift", "daily_order_backlog", "orders_with_profile_at_order"])
def test_jobs_run_on_the_sample_tables(spark, sf_small, name):
    assert getattr(jobs, name)(spark, sf_small).count() > 0


def test_fact_changes_shuffle_each_row_once(spark):
    fact = spark.range(10).selectExpr("id AS order_id", "'placed' AS status", "CAST(id AS decimal(28,2)) AS amount")  # made-up orders
    changes = monitoring.order_fact_changes(fact, fact.where("order_id > 0"))
    assert changes._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [(r.order_id, r.change) for r in changes.collect()] == [(0, "removed")]
