"""Choosing the raw rows from which every declared data test passes.

Rows that are equal in every column count once. Each function returns the
distinct rows with a ``reason``: null for an accepted row, else the first
rule that it breaks. Orders refer to accepted customers only, and payments to
accepted orders, so that no later table has a key without its parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.skew import salted_join
from ledgerlake.settings import ORDER_STATUSES, PAYMENT_METHODS


def _versions(raw: DataFrame) -> DataFrame:
    """Distinct rows; ``_conflict`` is true where an id has several of them.

    Null ids match each other, so that both sides of the join need the same distinct rows and Spark computes them once.
    """
    rows = raw.distinct()
    conflicts = rows.groupBy(F.col("id").alias("_id")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return rows.join(conflicts.select("_id", F.lit(True).alias("_conflict")), F.col("id").eqNullSafe(F.col("_id")), "left").drop("_id")


def _with_reason(rows: DataFrame, raw: DataFrame, rules: Column) -> DataFrame:
    reason = F.when(F.col("id").isNull(), F.lit("null_id")).when(F.col("_conflict"), F.lit("conflicting_rows"))
    return rows.select(*raw.columns, F.coalesce(reason, rules).alias("reason"))


def _outside(column: str, accepted: tuple[str, ...]) -> Column:
    """A value that is neither null nor accepted; case and spaces matter."""
    return F.coalesce(~F.col(column).isin(list(accepted)), F.lit(False))


def _parents(accepted: DataFrame, column: str) -> DataFrame:
    """The ids of accepted rows, each once, under the name that children have for them."""
    return accepted.select(F.col("id").alias(column), F.lit(True).alias("_known"))


def accepted(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).drop("reason")


def rejected(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull())


def check_customers(raw_customers: DataFrame) -> DataFrame:
    """Reasons: null_id, conflicting_rows."""
    return _with_reason(_versions(raw_customers), raw_customers, F.lit(None).cast("string"))


def check_orders(raw_orders: DataFrame, accepted_customers: DataFrame) -> DataFrame:
    """Further reasons: null_date, bad_status (a null status passes), null_customer, unknown_customer."""
    rows = salted_join(_versions(raw_orders), _parents(accepted_customers, "user_id"), "user_id", "left", counted=raw_orders)
    return _with_reason(rows, raw_orders, (
        F.when(F.col("order_date").isNull(), F.lit("null_date"))
        .when(_outside("status", ORDER_STATUSES), F.lit("bad_status"))
        .when(F.col("user_id").isNull(), F.lit("null_customer"))
        .when(F.col("_known").isNull(), F.lit("unknown_customer"))))


def check_payments(raw_payments: DataFrame, accepted_orders: DataFrame) -> DataFrame:
    """Further reasons: bad_method (a null method passes), unknown_order."""
    rows = salted_join(_versions(raw_payments), _parents(accepted_orders, "order_id"), "order_id", "left", counted=raw_payments)
    return _with_reason(rows, raw_payments, (
        F.when(_outside("payment_method", PAYMENT_METHODS), F.lit("bad_method"))
        .when(F.col("_known").isNull(), F.lit("unknown_order"))))
