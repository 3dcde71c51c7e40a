"""The model graph: every built table as a lazy DataFrame over the raw inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerlake.operators import intermediate, marts, quality, staging
from ledgerlake.settings import PAYMENT_METHODS
from ledgerlake.sources.raw import RawTables

STAGING_TABLES = ("stg_customers", "stg_orders", "stg_payments")
INTERMEDIATE_TABLES = ("customer_orders", "customer_payments", "order_payments")
MART_TABLES = ("dim_customers", "fct_orders")
QUALITY_TABLES = ("row_count_check", "status_distribution")
MODEL_TABLES = STAGING_TABLES + INTERMEDIATE_TABLES + MART_TABLES + QUALITY_TABLES


def staging_layer(raw: RawTables) -> dict[str, DataFrame]:
    return {
        "stg_customers": staging.stg_customers(raw.customers),
        "stg_orders": staging.stg_orders(raw.orders),
        "stg_payments": staging.stg_payments(raw.payments),
    }


def intermediate_layer(stg: dict[str, DataFrame],
                       methods: Sequence[str] = PAYMENT_METHODS) -> dict[str, DataFrame]:
    return {
        "customer_orders": intermediate.customer_orders(stg["stg_orders"]),
        "customer_payments": intermediate.customer_payments(stg["stg_payments"], stg["stg_orders"]),
        "order_payments": intermediate.order_payments(stg["stg_payments"], methods),
    }


def mart_layer(tables: dict[str, DataFrame], methods: Sequence[str] = PAYMENT_METHODS) -> dict[str, DataFrame]:
    return {
        "dim_customers": marts.dim_customers(
            tables["stg_customers"], tables["customer_orders"], tables["customer_payments"]
        ),
        "fct_orders": marts.fct_orders(tables["stg_orders"], tables["order_payments"], methods),
    }


def quality_layer(tables: dict[str, DataFrame], as_of=None) -> dict[str, DataFrame]:
    return {
        "row_count_check": quality.row_count_check(tables["fct_orders"], as_of),
        "status_distribution": quality.status_distribution(tables["fct_orders"], as_of),
    }


def build_models(raw: RawTables, methods: Sequence[str] = PAYMENT_METHODS, as_of=None) -> dict[str, DataFrame]:
    """All ten model tables, lazily, in build order."""
    tables = staging_layer(raw)
    tables.update(intermediate_layer(tables, methods))
    tables.update(mart_layer(tables, methods))
    tables.update(quality_layer(tables, as_of))
    return tables
