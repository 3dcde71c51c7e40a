"""Reports over a shop small enough to work them out by hand."""

from __future__ import annotations

import pytest

from ledgerlake.operators import analytics, hygiene, intermediate
from ledgerlake.plans.models import build_models
from tests.conftest import d, money, raw_tables, rows

# A made-up shop. Order 14 has no customer and order 15 no date; payment 104 is for an unknown order.
CUSTOMERS = [(1, "Ann", "Li", "a@x.org"), (2, "Bo", "Ek", "b@x"), (3, "Cy", None, None), (4, "Di", "Ox", " A@X.org")]
ORDERS = [(10, 1, d("2024-01-05"), "completed"), (11, 1, d("2024-02-10"), "returned"), (12, 2, d("2024-02-10"), "completed"),
          (13, 2, d("2024-02-12"), "placed"), (14, None, d("2024-02-12"), "placed"), (15, 1, None, "placed")]
PAYMENTS = [(100, 10, "credit_card", 1000), (101, 10, "coupon", 500), (102, 11, "credit_card", 2000), (103, 12, "gift_card", 12345),
            (104, 99, "coupon", 70), (105, 13, "coupon", None), (106, 10, "credit_card", -100)]
JAN, FEB = d("2024-01-01"), d("2024-02-01")
JAN5, FEB10, FEB12 = d("2024-01-05"), d("2024-02-10"), d("2024-02-12")


@pytest.fixture(scope="module")
def shop(spark):
    return build_models(raw_tables(spark, CUSTOMERS, ORDERS, PAYMENTS), as_of="2025-01-01 00:00:00")


def test_every_payment_keeps_its_row_and_gets_its_order(shop):
    found = rows(intermediate.payments_with_customer(shop["stg_payments"], shop["stg_orders"]), "payment_id", "amount", "customer_id", "order_date", "status")
    assert found == [
        (100, money("10.00"), 1, JAN5, "completed"), (101, money("5.00"), 1, JAN5, "completed"), (102, money("20.00"), 1, FEB10, "returned"),
        (103, money("123.45"), 2, FEB10, "completed"), (104, money("0.70"), None, None, None), (105, None, 2, FEB12, "placed"),
        (106, money("-1.00"), 1, JAN5, "completed")]


REPORTS = {
    "monthly_revenue_by_method": ("fct_orders", [
        (JAN, 1, money("9.00"), money("5.00"), money("0.00"), money("0.00"), money("14.00")),
        (FEB, 4, money("20.00"), money("0.00"), money("0.00"), money("123.45"), money("143.45")),
        (None, 1, *[money("0.00")] * 5)]),
    "status_by_month": ("fct_orders", [
        (None, "placed", 1, money("0.00")), (JAN, "completed", 1, money("14.00")), (FEB, "completed", 1, money("123.45")),
        (FEB, "placed", 2, money("0.00")), (FEB, "returned", 1, money("20.00"))]),
    "customer_cohort_retention": ("stg_orders", [(JAN, 0, 1, 1), (JAN, 1, 1, 1), (FEB, 0, 1, 1)]),
    "ltv_by_cohort": ("dim_customers", [(JAN, 1, money("34.00"), 34.0), (FEB, 1, money("123.45"), 123.45)]),
    "customer_rfm_scores": ("dim_customers", [(1, 326, 3, money("34.00"), 1, 3, 1), (2, 324, 2, money("123.45"), 3, 1, 3)]),
    "top_customers_by_ltv": ("dim_customers", [(1, 2, money("123.45"), 2), (2, 1, money("34.00"), 3)]),
    "days_between_orders": ("stg_orders", [(1, 1, 36.0, 36), (2, 1, 2.0, 2)]),
    "daily_orders_running_total": ("fct_orders", [
        (JAN5, 1, money("14.00"), money("14.00")), (FEB10, 2, money("143.45"), money("157.45")), (FEB12, 2, money("0.00"), money("157.45"))]),
    "return_rate_by_method": ("fct_orders", [("bank_transfer", 0, 0, None), ("coupon", 1, 0, 0.0), ("credit_card", 2, 1, 0.5), ("gift_card", 1, 0, 0.0)]),
    "split_payment_orders": ("stg_payments", [(10, 2, 3, money("14.00"))]),
    "payment_amount_histogram": ("stg_payments", [
        ("0-10", 2, money("5.70")), ("10-100", 2, money("30.00")), ("100-1000", 1, money("123.45")), ("negative", 1, money("-1.00")), ("null", 1, None)]),
    "new_vs_returning_customers": ("stg_orders", [(JAN5, 1, 0), (FEB10, 1, 1), (FEB12, 0, 1)]),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report(shop, name):
    table, expected = REPORTS[name]
    assert rows(getattr(analytics, name)(shop[table])) == sorted(expected, key=repr)


def test_hygiene_reports(spark, shop):
    orders, payments = shop["stg_orders"], shop["stg_payments"]
    orphans = hygiene.orphan_payments(payments, orders)
    assert rows(orphans) == [(104, 99, "coupon", money("0.70"))]
    assert rows(hygiene.unpaid_orders(orders, payments), "order_id") == [(14,), (15,)]
    assert rows(hygiene.payment_total_reconciliation(payments, shop["fct_orders"], orphans)) == [
        (money("158.15"), money("157.45"), money("0.70"), money("0.00"), True)]
    repeated = raw_tables(spark, [*CUSTOMERS, CUSTOMERS[0], (2, "Bo", "Ek", "z@x")], ORDERS, PAYMENTS)
    assert rows(hygiene.raw_duplicate_report(repeated.as_dict())) == [
        ("raw_customers", 1, 2, 1, "exact"), ("raw_customers", 2, 2, 2, "conflict")]
    assert rows(hygiene.customer_email_issues(shop["stg_customers"].withColumnRenamed("customer_id", "id")), "customer_id", "issue") == [
        (1, "shared"), (2, "invalid"), (3, "null"), (4, "shared")]
