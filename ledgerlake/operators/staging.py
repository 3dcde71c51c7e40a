"""Staging layer: raw records renamed and typed, nothing cleaned or dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import cents_to_units


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """One row per raw customer record: id becomes customer_id."""
    return raw_customers.select(
        F.col("id").cast("bigint").alias("customer_id"), "first_name", "last_name", "email"
    )


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """One row per raw order record: id becomes order_id, user_id becomes customer_id."""
    return raw_orders.select(
        F.col("id").cast("bigint").alias("order_id"),
        F.col("user_id").cast("bigint").alias("customer_id"),
        F.col("order_date").cast("date").alias("order_date"),
        "status",
    )


def stg_payments(raw_payments: DataFrame) -> DataFrame:
    """One row per raw payment record, with integer cents converted to currency units."""
    return raw_payments.select(
        F.col("id").cast("bigint").alias("payment_id"),
        F.col("order_id").cast("bigint").alias("order_id"),
        "payment_method",
        cents_to_units(F.col("amount")).alias("amount"),
    )


# DuckDB statements over the raw tables that state what each staged table holds.
STG_CUSTOMERS_SQL = """
SELECT id AS customer_id, first_name, last_name, email FROM raw_customers
"""

STG_ORDERS_SQL = """
SELECT id AS order_id, user_id AS customer_id, order_date, status FROM raw_orders
"""

STG_PAYMENTS_SQL = """
SELECT id AS payment_id, order_id, payment_method,
       CAST(amount * 0.01 AS DECIMAL(18,2)) AS amount
FROM raw_payments
"""
