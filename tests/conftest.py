"""Shared fixtures: one local Spark session, the test-data folder, small table builders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from ledgerlake.session import build_session
from ledgerlake.sources.raw import RawTables

RAW_CUSTOMERS = "id bigint, first_name string, last_name string, email string"
RAW_ORDERS = "id bigint, user_id bigint, order_date date, status string"
RAW_PAYMENTS = "id bigint, order_id bigint, payment_method string, amount bigint"


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "ledgerlake-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="ledgerlake-warehouse-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def d(text: str | None):
    return None if text is None else dt.date.fromisoformat(text)


def money(text: str | None):
    return None if text is None else Decimal(text)


def raw_tables(spark, customers, orders, payments) -> RawTables:
    return RawTables(
        spark.createDataFrame(customers, RAW_CUSTOMERS),
        spark.createDataFrame(orders, RAW_ORDERS),
        spark.createDataFrame(payments, RAW_PAYMENTS),
    )


def rows(df, *cols):
    """Sorted plain tuples of a DataFrame's rows (all columns unless named)."""
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()), key=repr)


def sorted_rows(items):
    return sorted((tuple(r) for r in items), key=repr)
