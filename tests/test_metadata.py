"""Data dictionary, schema conformance and the dynamic payment pivot."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.operators.hygiene import schema_conformance_check
from ledgerlake.operators.intermediate import order_payments, order_payments_dynamic_pivot
from ledgerlake.operators.staging import stg_payments
from ledgerlake.settings import PAYMENT_METHODS
from tests.conftest import rows


def test_schema_conformance_verdicts(spark):
    # Made-up raw tables: one conforming, one with a changed type, an extra and a missing column.
    raw = {
        "raw_customers": spark.createDataFrame([], "ID bigint, first_name string, last_name string, email string"),
        "raw_orders": spark.createDataFrame([], "id bigint, user_id string, order_date date, status string, x int"),
        "raw_payments": spark.createDataFrame([], "id bigint, order_id bigint, payment_method string"),
    }
    got = {(r.table_name, r.column_name): (r.expected_type, r.actual_type, r.verdict)
           for r in schema_conformance_check(spark, raw).collect()}
    assert got[("raw_customers", "id")] == ("bigint", "bigint", "ok")
    assert got[("raw_orders", "user_id")] == ("bigint", "string", "type_mismatch")
    assert got[("raw_orders", "x")] == (None, "int", "unexpected")
    assert got[("raw_payments", "amount")] == ("bigint", None, "missing")
    assert len(got) == 13


def test_dynamic_pivot_agrees_with_fixed_split(spark, sf_small):
    pays = stg_payments(spark.read.parquet(f"{sf_small}/raw_payments.parquet"))
    dynamic = order_payments_dynamic_pivot(pays)
    fixed = order_payments(pays)
    assert rows(dynamic, "order_id", *[f"{m}_amount" for m in PAYMENT_METHODS], "total_amount") == rows(fixed)
    methods = {r[0] for r in pays.select("payment_method").distinct().collect()}
    assert len(dynamic.columns) == len(methods) + 2
    per_method = [c for c in dynamic.columns if c not in ("order_id", "total_amount")]
    summed = dynamic.select(sum((F.col(c) for c in per_method), F.lit(0)).alias("s"), "total_amount")
    assert summed.where(F.col("s") != F.col("total_amount")).count() == 0
