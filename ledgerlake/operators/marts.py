"""Marts: the customer dimension and the order fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import zero_if_null
from ledgerlake.settings import PAYMENT_METHODS

DIM_CUSTOMERS_COLUMNS = (
    "customer_id", "first_name", "last_name", "email",
    "first_order", "most_recent_order", "number_of_orders", "customer_lifetime_value",
)


def fct_orders_columns(methods: Sequence[str] = PAYMENT_METHODS) -> tuple[str, ...]:
    return ("order_id", "customer_id", "order_date", "status", *[f"{m}_amount" for m in methods], "amount")


def dim_customers(stg_customers: DataFrame, customer_orders: DataFrame,
                  customer_payments: DataFrame) -> DataFrame:
    """Every staged customer row with order history and lifetime value.

    Both left joins use customer_id, so the joined result keeps the first
    join's partitioning and the second join shuffles only its right side.
    Missing metrics stay null; null-customer rows of the inputs match nothing.
    """
    value = customer_payments.select(
        "customer_id", F.col("total_amount").alias("customer_lifetime_value")
    )
    return (
        stg_customers.join(customer_orders, on="customer_id", how="left")
        .join(value, on="customer_id", how="left")
        .select(*DIM_CUSTOMERS_COLUMNS)
    )


def fct_orders(stg_orders: DataFrame, order_payments: DataFrame,
               methods: Sequence[str] = PAYMENT_METHODS) -> DataFrame:
    """Every staged order row with its payment split; missing amounts become 0.00.

    Payments were aggregated per order before this join, so it cannot fan out.
    """
    joined = stg_orders.join(order_payments, on="order_id", how="left")
    return joined.select(
        "order_id", "customer_id", "order_date", "status",
        *[zero_if_null(F.col(f"{m}_amount")).alias(f"{m}_amount") for m in methods],
        zero_if_null(F.col("total_amount")).alias("amount"),
    )
