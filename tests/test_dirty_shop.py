"""A tiny shop with every awkward case: missing email, unknown status and method, an orphan
payment, a repeated payment id, a null amount, an order with no date and an unpaid order.

All rows are made up for this test; the expected rows were worked out by hand.
"""

from __future__ import annotations

import pytest

from ledgerlake.operators import checks
from ledgerlake.plans.models import build_models
from tests.conftest import d, money, raw_tables, rows, sorted_rows

AS_OF = "2025-01-01 00:00:00"


@pytest.fixture(scope="module")
def shop(spark):
    customers = [(1, "Ada", "Ash", "ada@example.com"), (2, "Bo", "Birch", "bo@example.com"),
                 (3, "Cy", "Cedar", None)]
    orders = [(10, 1, d("2020-01-01"), "completed"), (11, 1, d("2020-01-05"), "returned"),
              (12, 2, d("2020-01-07"), "placed"), (13, 9, None, "lost")]
    payments = [(100, 10, "credit_card", 1234), (101, 10, "credit_card", 66), (102, 10, "coupon", 0),
                (103, 11, "gift_card", 500), (104, 11, "crypto", 250), (105, 99, "bank_transfer", 700),
                (105, 13, "coupon", None)]
    return build_models(raw_tables(spark, customers, orders, payments), as_of=AS_OF)


def test_customer_orders(shop):
    assert rows(shop["customer_orders"]) == sorted_rows([
        (1, d("2020-01-01"), d("2020-01-05"), 2), (2, d("2020-01-07"), d("2020-01-07"), 1), (9, None, None, 1)])


def test_customer_payments(shop):
    assert rows(shop["customer_payments"]) == sorted_rows([
        (1, money("20.50")), (9, None), (None, money("7.00"))])


def test_order_payments(shop):
    z = money("0.00")
    assert rows(shop["order_payments"]) == sorted_rows([
        (10, money("13.00"), z, z, z, money("13.00")),
        (11, z, z, z, money("5.00"), money("7.50")),
        (13, z, None, z, z, None),
        (99, z, z, money("7.00"), z, money("7.00")),
    ])


def test_dim_customers_keeps_nulls(shop):
    assert rows(shop["dim_customers"]) == sorted_rows([
        (1, "Ada", "Ash", "ada@example.com", d("2020-01-01"), d("2020-01-05"), 2, money("20.50")),
        (2, "Bo", "Birch", "bo@example.com", d("2020-01-07"), d("2020-01-07"), 1, None),
        (3, "Cy", "Cedar", None, None, None, None, None),
    ])


def test_fct_orders_zero_fills(shop):
    z = money("0.00")
    assert rows(shop["fct_orders"]) == sorted_rows([
        (10, 1, d("2020-01-01"), "completed", money("13.00"), z, z, z, money("13.00")),
        (11, 1, d("2020-01-05"), "returned", z, z, z, money("5.00"), money("7.50")),
        (12, 2, d("2020-01-07"), "placed", z, z, z, z, z),
        (13, 9, None, "lost", z, z, z, z, z),
    ])


def test_row_count_check(shop):
    assert rows(shop["row_count_check"].drop("insert_date")) == [(4, 3, 0, 1, "FAIL: Null dates found")]


def test_status_distribution(shop):
    q = money("25.00")
    assert rows(shop["status_distribution"].drop("insert_date")) == sorted_rows([
        ("completed", 1, q, money("13.00"), "PASS"), ("lost", 1, q, money("0.00"), "PASS"),
        ("placed", 1, q, money("0.00"), "PASS"), ("returned", 1, q, money("7.50"), "PASS"),
    ])


def test_exactly_five_tests_fail(shop):
    suite = checks.check_suite(shop)
    assert suite.count() == 20
    failed = rows(suite.where("status = 'fail'"), "table_name", "column_name", "check_name", "failures")
    assert failed == sorted_rows([
        ("customer_payments", "customer_id", "not_null", 1),
        ("fct_orders", "customer_id", "relationships", 1),
        ("stg_orders", "status", "accepted_values", 1),
        ("stg_payments", "payment_id", "unique", 1),
        ("stg_payments", "payment_method", "accepted_values", 1),
    ])


def test_key_and_null_tests_share_one_read(spark, shop):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    fact = shop["fct_orders"]
    checks.check_suite(shop | {"fct_orders": fact.mapInArrow(counted, fact.schema)}).collect()
    assert computed.value == 2 * 4  # once for those tests, once for the relationship


def test_check_details(shop):
    assert rows(checks.check_unique(shop)) == [("stg_payments", "payment_id", 105, 2)]
    assert rows(checks.check_accepted_values(shop)) == sorted_rows([
        ("stg_orders", "status", "lost", 1), ("stg_payments", "payment_method", "crypto", 1)])
    assert rows(checks.check_relationships(shop)) == [("fct_orders", "customer_id", 9, 1)]
    nulls = dict(((t, c), n) for t, c, n in rows(checks.check_not_null(shop)))
    assert len(nulls) == 9 and nulls[("customer_payments", "customer_id")] == 1
    assert sum(nulls.values()) == 1
