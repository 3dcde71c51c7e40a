"""Business reporting over the marts and staged orders: revenue, cohorts, RFM, gaps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import date_literal, month_start
from ledgerlake.functions.money import as_sum, exact_sum
from ledgerlake.functions.ranking import exclusive_prefix_sum
from ledgerlake.operators.intermediate import STAGING_CTES
from ledgerlake.session import checkpoint_root
from ledgerlake.settings import PAYMENT_METHODS, RETURN_STATUSES


def monthly_revenue_by_method(fct_orders: DataFrame, methods: Sequence[str] = PAYMENT_METHODS) -> DataFrame:
    """Orders and exact revenue per order month, split by method; null dates form one row."""
    return fct_orders.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        *[exact_sum(F.col(f"{m}_amount")).alias(f"{m}_amount") for m in methods],
        exact_sum(F.col("amount")).alias("total_amount"),
    )


def status_by_month(fct_orders: DataFrame) -> DataFrame:
    """Order count and revenue per (month, status) present."""
    return fct_orders.groupBy(month_start(F.col("order_date")).alias("month"), "status").agg(
        F.count(F.lit(1)).alias("n_orders"), exact_sum(F.col("amount")).alias("amount")
    )


def _dated_orders(stg_orders: DataFrame) -> DataFrame:
    return stg_orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def customer_cohort_retention(stg_orders: DataFrame) -> DataFrame:
    """Active customers per first-order cohort month and months since it.

    Orders are reduced to distinct (customer, month) first, so a customer's
    window holds at most one row per calendar month. Cohort size is the
    cohort's active count at month 0, since every customer orders in its
    cohort month.
    """
    months = _dated_orders(stg_orders).select(
        "customer_id", month_start(F.col("order_date")).alias("month")
    ).distinct()
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    placed = months.withColumn("cohort_month", cohort).withColumn(
        "months_since", F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    )
    active = placed.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return active.select("cohort_month", "months_since", "active_customers", size.alias("cohort_size"))


def distinct_customers(dim_customers: DataFrame) -> DataFrame:
    """One row per customer_id of the dimension; repeated rows share their metrics."""
    return dim_customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("first_order").alias("first_order"),
        F.max("most_recent_order").alias("most_recent_order"),
        F.max("number_of_orders").alias("number_of_orders"),
        F.max("customer_lifetime_value").alias("customer_lifetime_value"),
    )


def ltv_by_cohort(dim_customers: DataFrame) -> DataFrame:
    """Customers and lifetime value per month of first order."""
    customers = distinct_customers(dim_customers).where(F.col("first_order").isNotNull())
    grouped = customers.groupBy(month_start(F.col("first_order")).alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.coalesce(exact_sum(F.col("customer_lifetime_value")), as_sum(F.lit(0))).alias("total_ltv"),
    )
    return grouped.withColumn("avg_ltv", F.col("total_ltv").cast("double") / F.col("n_customers"))


def customer_rfm_scores(dim_customers: DataFrame, as_of: dt.date | str = dt.date(2025, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 for every customer with orders.

    score = 1 + floor(5 * s / n), s being the number of customers with a
    strictly smaller value (strictly larger recency). All three metrics are
    ranked in one distributed prefix sum over distinct (metric, value) pairs,
    not a global window. The lowest value of each score then scores the customers.
    """
    base = distinct_customers(dim_customers).where(F.col("most_recent_order").isNotNull()).select(
        "customer_id",
        F.datediff(date_literal(as_of), F.col("most_recent_order")).cast("int").alias("recency_days"),
        F.col("number_of_orders").alias("frequency"),
        F.coalesce(F.col("customer_lifetime_value"), as_sum(F.lit(0))).alias("monetary"),
    )
    # One row per customer, read twice below: materialize it once.
    checkpoint_root(base.sparkSession)
    base = base.checkpoint(eager=True)
    # Recency is negated so that a greater value is a better one in all three.
    values = {"r": -F.col("recency_days"), "f": F.col("frequency"), "m": F.col("monetary")}
    counts = base.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), v.cast("decimal(38,2)").alias("value")) for m, v in values.items()])).alias("_m")).select(
        "_m.*").groupBy("metric", "value").agg(F.count(F.lit(1)).alias("_n"))
    ranked = exclusive_prefix_sum(counts, F.struct("metric", "value"), "_n", "_before", "_all")
    starts = ranked.groupBy("metric").agg(F.min("_before").alias("_start"), F.sum("_n").alias("_total"))
    score = (F.floor(F.lit(5) * (F.col("_before") - F.col("_start")) / F.col("_total")) + 1).cast("int")
    lowest = ranked.join(F.broadcast(starts), "metric").groupBy("metric", score.alias("score")).agg(F.min("value").alias("value"))
    # At most five rows for each metric. A value has the highest score whose lowest value it reaches.
    steps = sorted(lowest.collect(), key=lambda r: r["score"], reverse=True)

    def scored(metric: str, value: Column) -> Column:
        reached = F.lit(None).cast("int")
        for step in reversed([s for s in steps if s["metric"] == metric]):
            reached = F.when(value >= F.lit(step["value"]), F.lit(step["score"])).otherwise(reached)
        return reached.alias(f"{metric}_score")

    return base.select("customer_id", "recency_days", "frequency", "monetary", *[scored(m, v) for m, v in values.items()])


def top_customers_by_ltv(dim_customers: DataFrame, k: int = 100) -> DataFrame:
    """The k customers with the highest lifetime value, ties by customer_id.

    ``orderBy(...).limit(k)`` plans a per-partition top-k merged on k rows, so
    the position window runs over at most k rows.
    """
    ranked = (distinct_customers(dim_customers)
              .where(F.col("customer_lifetime_value").isNotNull())
              .orderBy(F.col("customer_lifetime_value").desc(), F.col("customer_id").asc())
              .limit(k))
    order = Window.orderBy(F.col("customer_lifetime_value").desc(), F.col("customer_id").asc())
    return ranked.select(F.row_number().over(order).alias("position"), "customer_id",
                         "customer_lifetime_value", "number_of_orders")


def days_between_orders(stg_orders: DataFrame) -> DataFrame:
    """Average and longest gap between a customer's consecutive distinct order dates.

    Distinct (customer, date) pairs bound a customer's window by the number of
    calendar days, however many orders the customer places.
    """
    days = _dated_orders(stg_orders).select("customer_id", "order_date").distinct()
    prev = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    gaps = days.select("customer_id", F.datediff(F.col("order_date"), prev).alias("gap")).where(
        F.col("gap").isNotNull()
    )
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.avg("gap").cast("double").alias("avg_gap_days"),
        F.max("gap").cast("bigint").alias("max_gap_days"),
    )


def daily_orders_running_total(fct_orders: DataFrame) -> DataFrame:
    """Orders and revenue per day with cumulative revenue.

    The running sum is a window over one row per calendar day, after the
    grouping, so its single partition is bounded by the number of days.
    """
    daily = fct_orders.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n_orders"), exact_sum(F.col("amount")).alias("amount")
    )
    to_date = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_amount", F.sum("amount").over(to_date).cast("decimal(38,2)"))


def return_rate_by_method(fct_orders: DataFrame, methods: Sequence[str] = PAYMENT_METHODS) -> DataFrame:
    """Per method: orders paid partly with it, how many were returned, and the rate.

    One aggregate pass computes all counts; ``stack`` turns them into rows.
    """
    returned = F.col("status").isin(list(RETURN_STATUSES))
    aggs = []
    for m in methods:
        used = F.col(f"{m}_amount") != 0
        aggs += [F.count_if(used).alias(f"n_{m}"), F.count_if(used & returned).alias(f"r_{m}")]
    stacked = ", ".join(f"'{m}', n_{m}, r_{m}" for m in methods)
    rows = fct_orders.agg(*aggs).selectExpr(
        f"stack({len(methods)}, {stacked}) AS (payment_method, n_orders, n_returned)"
    )
    return rows.select(
        "payment_method", F.col("n_orders").cast("bigint").alias("n_orders"),
        F.col("n_returned").cast("bigint").alias("n_returned"),
        F.when(F.col("n_orders") > 0, F.col("n_returned") / F.col("n_orders")).alias("return_rate"),
    )


def split_payment_orders(stg_payments: DataFrame) -> DataFrame:
    """Orders paid with at least two distinct non-null methods (exact comparison)."""
    grouped = stg_payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.countDistinct("payment_method").alias("n_methods"),
        F.count(F.lit(1)).alias("n_payments"),
        exact_sum(F.col("amount")).alias("total_amount"),
    )
    return grouped.where(F.col("n_methods") >= 2)


# Payment amount bands in currency units: (label, lower bound inclusive, upper bound exclusive).
AMOUNT_BANDS: tuple[tuple[str, int | None, int | None], ...] = (
    ("0-10", None, 10),
    ("10-100", 10, 100),
    ("100-1000", 100, 1000),
    ("1000+", 1000, None),
)


def payment_amount_histogram(stg_payments: DataFrame) -> DataFrame:
    """Payments and exact totals per fixed amount band."""
    amount = F.col("amount")
    bucket = F.when(amount.isNull(), F.lit("null")).when(amount < 0, F.lit("negative")).when(
        amount == 0, F.lit("zero"))
    for label, low, high in AMOUNT_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (amount >= low)
        if high is not None:
            cond = cond & (amount < high)
        bucket = bucket.when(cond, F.lit(label))
    return stg_payments.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_payments"), exact_sum(amount).alias("total_amount")
    )


def new_vs_returning_customers(stg_orders: DataFrame) -> DataFrame:
    """Per order date: distinct customers ordering for the first time, and returning ones."""
    days = _dated_orders(stg_orders).select("customer_id", "order_date").distinct()
    first = F.min("order_date").over(Window.partitionBy("customer_id"))
    marked = days.withColumn("_first", first)
    return marked.groupBy("order_date").agg(
        F.count_if(F.col("_first") == F.col("order_date")).cast("bigint").alias("new_customers"),
        F.count_if(F.col("_first") < F.col("order_date")).cast("bigint").alias("returning_customers"),
    )


# DuckDB statements over the raw tables stating what each report returns.
MONTHLY_REVENUE_BY_METHOD_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS n_orders,
       sum(credit_card_amount)::DECIMAL(28,2) AS credit_card_amount, sum(coupon_amount)::DECIMAL(28,2) AS coupon_amount,
       sum(bank_transfer_amount)::DECIMAL(28,2) AS bank_transfer_amount, sum(gift_card_amount)::DECIMAL(28,2) AS gift_card_amount,
       sum(amount)::DECIMAL(28,2) AS total_amount
FROM fct_orders GROUP BY 1
"""

STATUS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, status, count(*) AS n_orders,
       sum(amount)::DECIMAL(28,2) AS amount
FROM fct_orders GROUP BY 1, 2
"""

CUSTOMER_COHORT_RETENTION_SQL = STAGING_CTES + """
, m AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM stg_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY 1)
SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
       count(DISTINCT m.customer_id) AS active_customers,
       (SELECT count(*) FROM c c2 WHERE c2.cohort_month = c.cohort_month) AS cohort_size
FROM m JOIN c USING (customer_id) GROUP BY 1, 2
"""

_DISTINCT_DIM = """
WITH dc AS (
  SELECT customer_id, max(first_order) AS first_order, max(most_recent_order) AS most_recent_order,
         max(number_of_orders) AS number_of_orders, max(customer_lifetime_value) AS customer_lifetime_value
  FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id
)"""

LTV_BY_COHORT_SQL = _DISTINCT_DIM + """
SELECT CAST(date_trunc('month', first_order) AS DATE) AS cohort_month, count(*) AS n_customers,
       coalesce(sum(customer_lifetime_value), 0)::DECIMAL(28,2) AS total_ltv,
       CAST(coalesce(sum(customer_lifetime_value), 0) AS DOUBLE) / count(*) AS avg_ltv
FROM dc WHERE first_order IS NOT NULL GROUP BY 1
"""

CUSTOMER_RFM_SCORES_SQL = _DISTINCT_DIM + """
, b AS (
  SELECT customer_id, CAST(DATE '2025-01-01' - most_recent_order AS INTEGER) AS recency_days,
         number_of_orders AS frequency, coalesce(customer_lifetime_value, 0)::DECIMAL(28,2) AS monetary
  FROM dc WHERE most_recent_order IS NOT NULL
), n AS (SELECT count(*) AS n FROM b)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / (SELECT n FROM n)) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / (SELECT n FROM n)) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / (SELECT n FROM n)) AS INTEGER) AS m_score
FROM b
"""

TOP_CUSTOMERS_BY_LTV_SQL = _DISTINCT_DIM + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY customer_lifetime_value DESC, customer_id) AS INTEGER) AS position,
         customer_id, customer_lifetime_value, number_of_orders
  FROM dc WHERE customer_lifetime_value IS NOT NULL
) WHERE position <= 100
"""

DAYS_BETWEEN_ORDERS_SQL = STAGING_CTES + """
, d AS (SELECT DISTINCT customer_id, order_date FROM stg_orders
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT customer_id, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM d)
SELECT customer_id, count(*) AS n_gaps, avg(gap)::DOUBLE AS avg_gap_days, max(gap)::BIGINT AS max_gap_days
FROM g WHERE gap IS NOT NULL GROUP BY 1
"""

DAILY_ORDERS_RUNNING_TOTAL_SQL = """
WITH d AS (SELECT order_date, count(*) AS n_orders, sum(amount)::DECIMAL(28,2) AS amount
        FROM fct_orders WHERE order_date IS NOT NULL GROUP BY 1)
SELECT order_date, n_orders, amount,
       sum(amount) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(38,2)
         AS running_amount
FROM d
"""

RETURN_RATE_BY_METHOD_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS payment_method, count(*) FILTER (WHERE {m}_amount <> 0) AS n_orders,
       count(*) FILTER (WHERE {m}_amount <> 0 AND status IN ('returned', 'return_pending')) AS n_returned,
       CAST(count(*) FILTER (WHERE {m}_amount <> 0 AND status IN ('returned', 'return_pending')) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE {m}_amount <> 0), 0) AS return_rate
FROM fct_orders""" for m in PAYMENT_METHODS
)

SPLIT_PAYMENT_ORDERS_SQL = STAGING_CTES + """
SELECT order_id, count(DISTINCT payment_method) AS n_methods, count(*) AS n_payments,
       sum(amount)::DECIMAL(28,2) AS total_amount
FROM stg_payments WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT payment_method) >= 2
"""

PAYMENT_AMOUNT_HISTOGRAM_SQL = STAGING_CTES + """
SELECT CASE WHEN amount IS NULL THEN 'null' WHEN amount < 0 THEN 'negative' WHEN amount = 0 THEN 'zero'
            WHEN amount < 10 THEN '0-10' WHEN amount < 100 THEN '10-100' WHEN amount < 1000 THEN '100-1000'
            ELSE '1000+' END AS bucket,
       count(*) AS n_payments, sum(amount)::DECIMAL(28,2) AS total_amount
FROM stg_payments GROUP BY 1
"""

NEW_VS_RETURNING_CUSTOMERS_SQL = STAGING_CTES + """
, d AS (SELECT DISTINCT customer_id, order_date FROM stg_orders
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(order_date) AS first_date FROM d GROUP BY 1)
SELECT order_date, count(*) FILTER (WHERE first_date = order_date) AS new_customers,
       count(*) FILTER (WHERE first_date < order_date) AS returning_customers
FROM d JOIN f USING (customer_id) GROUP BY 1
"""
