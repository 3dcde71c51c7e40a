"""Constants shared by the layers: accepted values, expected schemas, verdicts."""

from __future__ import annotations

from decimal import Decimal

# Accepted payment methods, in the order of the per-method amount columns.
PAYMENT_METHODS: tuple[str, ...] = ("credit_card", "coupon", "bank_transfer", "gift_card")

# Accepted order statuses.
ORDER_STATUSES: tuple[str, ...] = ("placed", "shipped", "completed", "return_pending", "returned")

# Statuses that count as a return (finished or pending).
RETURN_STATUSES: tuple[str, ...] = ("returned", "return_pending")

# Change-feed operations of the order feed.
ORDER_EVENT_OPS: tuple[str, ...] = ("insert", "update", "delete")

# Expected column types of the raw tables, in column order.
RAW_SCHEMAS: dict[str, tuple[tuple[str, str], ...]] = {
    "raw_customers": (("id", "bigint"), ("first_name", "string"), ("last_name", "string"), ("email", "string")),
    "raw_orders": (("id", "bigint"), ("user_id", "bigint"), ("order_date", "date"), ("status", "string")),
    "raw_payments": (("id", "bigint"), ("order_id", "bigint"), ("payment_method", "string"), ("amount", "bigint")),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Verdicts of the order-fact profile, tested in this order.
VERDICT_NO_DATA = "FAIL: No data found"
VERDICT_HIGH_NULL_AMOUNTS = "WARN: High null amounts"
VERDICT_NULL_DATES = "FAIL: Null dates found"
VERDICT_PASS = "PASS"
# Verdicts of the status distribution, tested in this order.
VERDICT_DOMINANT_STATUS = "WARN: Single status dominance"
VERDICT_MISSING_STATUS = "FAIL: Missing status values"

# Share of null amounts above which the fact profile warns (strict).
NULL_AMOUNT_THRESHOLD = Decimal("0.1")
# Rounded status percentage above which one status dominates (strict).
DOMINANCE_PERCENT = 90

# Free-text descriptions of the built tables.
TABLE_DESCRIPTIONS: dict[str, str] = {
    "stg_customers": "Raw customer records with id renamed to customer_id",
    "stg_orders": "Raw order records with id and user_id renamed",
    "stg_payments": "Raw payment records with amounts in currency units",
    "customer_orders": "Order history per customer: first and latest order date, number of orders",
    "customer_payments": "Total paid per customer, orphan payments under a null customer",
    "order_payments": "Payment split per order by accepted method, with a total",
    "dim_customers": "One row per staged customer with names, email, order dates, order count and lifetime value",
    "fct_orders": "One row per staged order with its amount, in total and by payment method",
    "row_count_check": "Graded profile of the order fact: rows, customers, null amounts and dates",
    "status_distribution": "Graded distribution of order statuses in the order fact",
}
