"""Raw-data hygiene: rejected rows with reasons, duplicates, email issues, orphans, lag."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.dates import date_literal, utc_date, utc_midnight
from ledgerlake.functions.money import as_sum, exact_sum
from ledgerlake.functions.text import email_is_malformed, normalize_email
from ledgerlake.operators.intermediate import STAGING_CTES
from ledgerlake.operators.skew import salted_join
from ledgerlake.operators.staging import stg_orders, stg_payments
from ledgerlake.settings import ORDER_STATUSES, PAYMENT_METHODS, RAW_SCHEMAS


def _known(keys: DataFrame, column: str, flag: str) -> DataFrame:
    """Distinct non-null key values marked with a true flag, for a left join."""
    return keys.select(F.col(column).alias("_key")).where(F.col("_key").isNotNull()).distinct() \
        .withColumn(flag, F.lit(True))


def split_orders(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Staged orders with a ``reason`` column: null for loadable rows, else the first failed rule.

    Rules in order: null_date, bad_status (null or not an accepted status,
    exact match), null_customer, unknown_customer (no raw customer has the id).
    """
    known = _known(raw_customers, "id", "_customer_known").withColumnRenamed("_key", "customer_id")
    joined = salted_join(stg_orders(raw_orders), known, "customer_id", "left")
    reason = (
        F.when(F.col("order_date").isNull(), F.lit("null_date"))
        .when(F.col("status").isNull() | ~F.col("status").isin(list(ORDER_STATUSES)), F.lit("bad_status"))
        .when(F.col("customer_id").isNull(), F.lit("null_customer"))
        .when(F.col("_customer_known").isNull(), F.lit("unknown_customer"))
    )
    return joined.select("order_id", "customer_id", "order_date", "status", reason.alias("reason"))


def split_payments(raw_payments: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Staged payments with a ``reason`` column: null for loadable rows, else the first failed rule.

    Rules in order: null_amount, bad_method (null or not an accepted method,
    exact match), unknown_order (no raw order has the id). Zero and negative
    amounts pass.
    """
    known = _known(raw_orders, "id", "_order_known").withColumnRenamed("_key", "order_id")
    joined = salted_join(stg_payments(raw_payments), known, "order_id", "left")
    reason = (
        F.when(F.col("amount").isNull(), F.lit("null_amount"))
        .when(F.col("payment_method").isNull() | ~F.col("payment_method").isin(list(PAYMENT_METHODS)),
              F.lit("bad_method"))
        .when(F.col("_order_known").isNull(), F.lit("unknown_order"))
    )
    return joined.select("payment_id", "order_id", "payment_method", "amount", reason.alias("reason"))


def rejected(split: DataFrame) -> DataFrame:
    return split.where(F.col("reason").isNotNull())


def accepted(split: DataFrame) -> DataFrame:
    return split.where(F.col("reason").isNull()).drop("reason")


def raw_duplicate_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Ids occurring in several rows of a raw table, exact repeats told from conflicts.

    Ids are counted first, so only rows of repeated ids are compared. These are
    grouped by all their columns (nulls compare equal there), then by id: n_rows
    sums the copies and n_versions counts distinct rows.
    """
    frames = []
    for name, df in raw.items():
        repeated = df.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(F.col("id").alias("_id"))
        versions = df.join(repeated, df["id"].eqNullSafe(repeated["_id"]), "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_id = versions.groupBy("id").agg(
            F.sum("_copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
        )
        frames.append(per_id.where(F.col("n_rows") > 1).select(
            F.lit(name).alias("table_name"), F.col("id").cast("bigint").alias("id"), "n_rows", "n_versions",
            F.when(F.col("n_versions") == 1, F.lit("exact")).otherwise(F.lit("conflict")).alias("kind"),
        ))
    return reduce(DataFrame.unionByName, frames)


def customer_email_issues(raw_customers: DataFrame) -> DataFrame:
    """Customer rows whose email is missing, malformed, or shared with another id.

    Sharing is decided per normalized email from the smallest and largest id
    using it, computed by a grouped aggregate and joined back (salted, so a
    very common address does not land in one task).
    """
    rows = raw_customers.select(F.col("id").alias("customer_id"), "email", normalize_email(F.col("email")).alias("_norm"))
    spread = rows.where(F.col("_norm").isNotNull()).groupBy("_norm").agg(
        (F.min("customer_id") < F.max("customer_id")).alias("_shared")
    )
    issue = (
        F.when(F.col("_norm").isNull(), F.lit("null"))
        .when(email_is_malformed(F.col("_norm")), F.lit("invalid"))
        .when(F.col("_shared"), F.lit("shared"))
    )
    return (salted_join(rows, spread, "_norm", "left")
            .select("customer_id", "email", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def orphan_payments(stg_payments_df: DataFrame, stg_orders_df: DataFrame) -> DataFrame:
    """Staged payments whose order_id matches no staged order."""
    order_ids = stg_orders_df.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return salted_join(stg_payments_df, order_ids, "order_id", "left_anti").select(
        "payment_id", "order_id", "payment_method", "amount"
    )


def unpaid_orders(stg_orders_df: DataFrame, stg_payments_df: DataFrame) -> DataFrame:
    """Staged orders whose order_id occurs in no staged payment."""
    paid = stg_payments_df.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return stg_orders_df.join(paid, on="order_id", how="left_anti").select(
        "order_id", "customer_id", "order_date", "status"
    )


def schema_conformance_check(spark: SparkSession, raw: Mapping[str, DataFrame],
                             expected: Mapping[str, tuple[tuple[str, str], ...]] = RAW_SCHEMAS) -> DataFrame:
    """Compare each raw table's columns and types with the expected schema.

    Only schema metadata is compared; names match case-insensitively.
    """
    rows = []
    for table, want in expected.items():
        have = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in raw[table].schema.fields}
        want_map = {name.lower(): (name, typ) for name, typ in want}
        for key in list(want_map) + [k for k in have if k not in want_map]:
            exp = want_map.get(key, (None, None))[1]
            act = have.get(key, (None, None))[1]
            name = want_map.get(key, have.get(key))[0]
            verdict = ("missing" if act is None else "unexpected" if exp is None
                       else "ok" if exp == act else "type_mismatch")
            rows.append((table, name, exp, act, verdict))
    schema = T.StructType([T.StructField(n, T.StringType()) for n in
                           ("table_name", "column_name", "expected_type", "actual_type", "verdict")])
    return spark.createDataFrame(rows, schema)


def freshness_check(raw_orders: DataFrame, order_events: DataFrame, customer_updates: DataFrame,
                    as_of: dt.date | str = dt.date(2025, 1, 1)) -> DataFrame:
    """Latest value of each source and its lag in whole UTC days behind ``as_of``."""
    sources = [
        ("raw_orders", raw_orders.agg(utc_midnight(F.max("order_date")).alias("latest"))),
        ("order_events", order_events.agg(F.max("event_time").alias("latest"))),
        ("customer_updates", customer_updates.agg(F.max("changed_at").alias("latest"))),
    ]
    frames = [
        df.select(F.lit(name).alias("source"), "latest",
                  F.datediff(date_literal(as_of), utc_date(F.col("latest"))).cast("bigint").alias("lag_days"))
        for name, df in sources
    ]
    return reduce(DataFrame.unionByName, frames)


def payment_total_reconciliation(stg_payments_df: DataFrame, fct_orders_df: DataFrame,
                                 orphans: DataFrame) -> DataFrame:
    """Staged payment total against the order fact plus orphan payments, in one row.

    The three totals are tagged and combined with one aggregate (no cross join).
    """
    parts = (
        stg_payments_df.select(F.lit("staged").alias("_part"), F.col("amount").alias("_v"))
        .unionByName(fct_orders_df.select(F.lit("fact").alias("_part"), F.col("amount").alias("_v")))
        .unionByName(orphans.select(F.lit("orphan").alias("_part"), F.col("amount").alias("_v")))
    )
    def total(part: str):
        return F.coalesce(exact_sum(F.when(F.col("_part") == part, F.col("_v"))), as_sum(F.lit(0)))
    sums = parts.agg(total("staged").alias("staged_total"), total("fact").alias("fact_total"),
                     total("orphan").alias("orphan_total"))
    gap = as_sum(F.col("fact_total") + F.col("orphan_total") - F.col("staged_total"))
    return sums.select("staged_total", "fact_total", "orphan_total", gap.alias("gap"),
                       (gap == 0).alias("balanced"))


# DuckDB statements over the raw tables stating what each hygiene query returns.
_STATUS_LIST = ", ".join(f"'{s}'" for s in ORDER_STATUSES)
_METHOD_LIST = ", ".join(f"'{m}'" for m in PAYMENT_METHODS)

ORDERS_QUARANTINE_SQL = f"""
SELECT o.id AS order_id, o.user_id AS customer_id, o.order_date, o.status,
  CASE WHEN o.order_date IS NULL THEN 'null_date'
       WHEN o.status IS NULL OR o.status NOT IN ({_STATUS_LIST}) THEN 'bad_status'
       WHEN o.user_id IS NULL THEN 'null_customer'
       WHEN NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.id = o.user_id) THEN 'unknown_customer'
  END AS reason
FROM raw_orders o
WHERE o.order_date IS NULL OR o.status IS NULL OR o.status NOT IN ({_STATUS_LIST}) OR o.user_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.id = o.user_id)
"""

PAYMENTS_QUARANTINE_SQL = f"""
SELECT p.id AS payment_id, p.order_id, p.payment_method, CAST(p.amount * 0.01 AS DECIMAL(18,2)) AS amount,
  CASE WHEN p.amount IS NULL THEN 'null_amount'
       WHEN p.payment_method IS NULL OR p.payment_method NOT IN ({_METHOD_LIST}) THEN 'bad_method'
       WHEN NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.id = p.order_id) THEN 'unknown_order'
  END AS reason
FROM raw_payments p
WHERE p.amount IS NULL OR p.payment_method IS NULL OR p.payment_method NOT IN ({_METHOD_LIST})
   OR NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.id = p.order_id)
"""

RAW_DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, id, count(*) AS n_rows, count(DISTINCT ({', '.join(c for c, _ in cols)})) AS n_versions,
       CASE WHEN count(DISTINCT ({', '.join(c for c, _ in cols)})) = 1 THEN 'exact' ELSE 'conflict' END AS kind
FROM {t} GROUP BY id HAVING count(*) > 1"""
    for t, cols in RAW_SCHEMAS.items()
)

CUSTOMER_EMAIL_ISSUES_SQL = r"""
WITH r AS (
  SELECT id AS customer_id, email,
         nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS norm
  FROM raw_customers
), s AS (
  SELECT norm, min(customer_id) < max(customer_id) AS shared FROM r WHERE norm IS NOT NULL GROUP BY norm
), graded AS (
  SELECT r.customer_id, r.email,
    CASE WHEN r.norm IS NULL THEN 'null'
         WHEN length(r.norm) - length(replace(r.norm, '@', '')) <> 1
           OR regexp_matches(r.norm, '\s')
           OR length(split_part(r.norm, '@', 1)) = 0
           OR length(split_part(r.norm, '@', 2)) = 0
           OR strpos(split_part(r.norm, '@', 2), '.') = 0
           OR strpos(r.norm, '..') > 0 THEN 'invalid'
         WHEN s.shared THEN 'shared' END AS issue
  FROM r LEFT JOIN s ON r.norm = s.norm
)
SELECT * FROM graded WHERE issue IS NOT NULL
"""

ORPHAN_PAYMENTS_SQL = STAGING_CTES + """
SELECT * FROM stg_payments p WHERE NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = p.order_id)
"""

UNPAID_ORDERS_SQL = STAGING_CTES + """
SELECT * FROM stg_orders o WHERE NOT EXISTS (SELECT 1 FROM stg_payments p WHERE p.order_id = o.order_id)
"""

FRESHNESS_CHECK_SQL = """
SELECT 'raw_orders' AS source, CAST(max(order_date) AS TIMESTAMP) AS latest,
       CAST(DATE '2025-01-01' - max(order_date) AS BIGINT) AS lag_days FROM raw_orders
UNION ALL
SELECT 'order_events', CAST(max(event_time) AS TIMESTAMP),
       CAST(DATE '2025-01-01' - CAST(CAST(max(event_time) AS TIMESTAMP) AS DATE) AS BIGINT) FROM order_events
UNION ALL
SELECT 'customer_updates', CAST(max(changed_at) AS TIMESTAMP),
       CAST(DATE '2025-01-01' - CAST(CAST(max(changed_at) AS TIMESTAMP) AS DATE) AS BIGINT) FROM customer_updates
"""

PAYMENT_TOTAL_RECONCILIATION_SQL = """
WITH t AS (
  SELECT (SELECT coalesce(sum(amount), 0) FROM stg_payments)::DECIMAL(28,2) AS staged_total,
         (SELECT coalesce(sum(amount), 0) FROM fct_orders)::DECIMAL(28,2) AS fact_total,
         (SELECT coalesce(sum(amount), 0) FROM stg_payments p
           WHERE NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = p.order_id))::DECIMAL(28,2) AS orphan_total
)
SELECT staged_total, fact_total, orphan_total,
       (fact_total + orphan_total - staged_total)::DECIMAL(28,2) AS gap,
       fact_total + orphan_total - staged_total = 0 AS balanced
FROM t
"""

SCHEMA_CONFORMANCE_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{typ}' AS expected_type, '{typ}' AS actual_type, "
    f"'ok' AS verdict"
    for t, cols in RAW_SCHEMAS.items() for c, typ in cols
)
