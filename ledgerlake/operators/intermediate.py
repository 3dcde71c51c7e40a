"""Intermediate layer: order history, payments per customer and payment split per order."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import exact_sum
from ledgerlake.operators.skew import salted_join
from ledgerlake.settings import PAYMENT_METHODS


def payments_with_customer(stg_payments: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Every payment with its order's columns; payments of unknown orders keep nulls.

    A payment pairs with every order row of its order_id. An order holding a
    large share of all payments is salted over several tasks (see
    ``operators.skew``).
    """
    orders = stg_orders.select("order_id", "customer_id", "order_date", "status")
    return salted_join(stg_payments, orders, "order_id", "left").select(
        "payment_id", "order_id", "payment_method", "amount", "customer_id", "order_date", "status"
    )


def order_totals(stg_payments: DataFrame) -> DataFrame:
    """Sum of payment amounts per order id (null order ids form one group)."""
    return stg_payments.groupBy("order_id").agg(exact_sum(F.col("amount")).alias("order_total"))


def customer_orders(stg_orders: DataFrame) -> DataFrame:
    """First and latest order date and number of orders per customer, all statuses."""
    return stg_orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("most_recent_order"),
        F.count("order_id").alias("number_of_orders"),
    )


def customer_payments(stg_payments: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Total paid per customer, each payment attributed to its order's customer.

    Equal to grouping payments_with_customer by customer, but payments are summed
    per order first, so a hot order is combined map-side and the join sees one
    row per order. Payments of unknown orders, or of orders without a customer,
    land in the null-customer row.
    """
    owners = stg_orders.select("order_id", "customer_id")
    attributed = order_totals(stg_payments).join(owners, on="order_id", how="left")
    return attributed.groupBy("customer_id").agg(exact_sum(F.col("order_total")).alias("total_amount"))


def order_payments(stg_payments: DataFrame, methods: Sequence[str] = PAYMENT_METHODS) -> DataFrame:
    """Payment split per order: one conditional sum per method plus the total.

    Methods match exactly. A payment of another method adds 0, so a method
    column is null only when all of the order's payments are of that method
    and have null amounts. Written as conditional sums, not ``pivot``, which
    would give null for an unused method.
    """
    amount = F.col("amount")
    per_method = [
        exact_sum(F.when(F.col("payment_method") == F.lit(m), amount).otherwise(F.lit(0))).alias(f"{m}_amount")
        for m in methods
    ]
    return stg_payments.groupBy("order_id").agg(*per_method, exact_sum(amount).alias("total_amount"))


# DuckDB statements over the raw tables stating what each intermediate table holds.
STAGING_CTES = """
WITH stg_customers AS (
  SELECT id AS customer_id, first_name, last_name, email FROM raw_customers
), stg_orders AS (
  SELECT id AS order_id, user_id AS customer_id, order_date, status FROM raw_orders
), stg_payments AS (
  SELECT id AS payment_id, order_id, payment_method,
         CAST(amount * 0.01 AS DECIMAL(18,2)) AS amount
  FROM raw_payments
)"""

PAYMENTS_WITH_CUSTOMER_SQL = STAGING_CTES + """
SELECT p.payment_id, p.order_id, p.payment_method, p.amount, o.customer_id, o.order_date, o.status
FROM stg_payments p LEFT JOIN stg_orders o ON p.order_id = o.order_id
"""

CUSTOMER_ORDERS_SQL = STAGING_CTES + """
SELECT customer_id, min(order_date) AS first_order, max(order_date) AS most_recent_order,
       count(order_id) AS number_of_orders
FROM stg_orders GROUP BY customer_id
"""

CUSTOMER_PAYMENTS_SQL = STAGING_CTES + """
SELECT o.customer_id, CAST(sum(p.amount) AS DECIMAL(28,2)) AS total_amount
FROM stg_payments p LEFT JOIN stg_orders o ON p.order_id = o.order_id
GROUP BY o.customer_id
"""

ORDER_PAYMENTS_SQL = STAGING_CTES + """
SELECT order_id,
  CAST(sum(CASE WHEN payment_method = 'credit_card' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS credit_card_amount,
  CAST(sum(CASE WHEN payment_method = 'coupon' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS coupon_amount,
  CAST(sum(CASE WHEN payment_method = 'bank_transfer' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS bank_transfer_amount,
  CAST(sum(CASE WHEN payment_method = 'gift_card' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS gift_card_amount,
  CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM stg_payments GROUP BY order_id
"""


def method_column_name(value: str | None, taken: set[str]) -> str:
    """A readable, unique column name for a payment method value as stored."""
    if value is None:
        base = "null_method_amount"
    else:
        slug = "".join(ch if ch.isalnum() else "_" for ch in value.strip().lower()).strip("_") or "empty"
        base = f"{slug}_amount" if slug == value else f"{slug}_{zlib.crc32(value.encode()) % 10_000:04d}_amount"
    name, n = base, 1
    while name in taken:
        n += 1
        name = f"{base}_{n}"
    taken.add(name)
    return name


def order_payments_dynamic_pivot(stg_payments: DataFrame) -> DataFrame:
    """Payment split per order with one column per payment method value found in the data.

    The distinct method values, which become columns, are computed first; the split itself is one aggregation pass of
    conditional sums, as in ``order_payments``, plus the total. Values compare
    exactly, null being a value of its own.
    """
    methods = [r[0] for r in stg_payments.select("payment_method").distinct().collect()]
    methods.sort(key=lambda v: (v is None, v or ""))
    taken: set[str] = {"order_id", "total_amount"}
    amount = F.col("amount")
    per_method = [
        exact_sum(F.when(F.col("payment_method").eqNullSafe(F.lit(m)), amount).otherwise(F.lit(0)))
        .alias(method_column_name(m, taken))
        for m in methods
    ]
    return stg_payments.groupBy("order_id").agg(*per_method, exact_sum(amount).alias("total_amount"))
