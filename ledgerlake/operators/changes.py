"""Change feeds: validated order events, late arrivals, transitions, durations, profile history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import hours_between, seconds_between
from ledgerlake.functions.ranking import exclusive_prefix_sum
from ledgerlake.settings import ORDER_EVENT_OPS, ORDER_STATUSES

ORDER_EVENT_COLUMNS = ("event_id", "order_id", "user_id", "order_date", "status", "op", "version",
                       "event_time", "ingest_time")
PROFILE_COLUMNS = ("first_name", "last_name", "email")


def event_is_valid() -> Column:
    """op is insert, update or delete; a delete has no status, any other op an accepted one."""
    op, status = F.col("op"), F.col("status")
    return op.isin(list(ORDER_EVENT_OPS)) & F.when(op == "delete", status.isNull()).otherwise(
        F.coalesce(status.isin(list(ORDER_STATUSES)), F.lit(False))
    )


def accepted_events(order_events: DataFrame) -> DataFrame:
    """Valid order events, one row per event_id (redelivered copies are identical)."""
    return order_events.where(event_is_valid()).dropDuplicates(["event_id"]).select(*ORDER_EVENT_COLUMNS)


def rejected_events(order_events: DataFrame) -> DataFrame:
    return order_events.where(~event_is_valid()).dropDuplicates(["event_id"]).select(*ORDER_EVENT_COLUMNS)


def late_events_report(order_events: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Distinct events that arrived more than ``threshold_seconds`` after they happened."""
    delay = seconds_between(F.col("event_time"), F.col("ingest_time"))
    late = order_events.select("event_id", "order_id", "event_time", "ingest_time",
                               delay.alias("delay_seconds")).where(F.col("delay_seconds") > threshold_seconds)
    return late.dropDuplicates(["event_id"])


def order_status_transitions(events: DataFrame) -> DataFrame:
    """Counts of each observed status change (from the previous version's status).

    An order has a handful of events, so the per-order window is small.
    """
    prev = F.lag("status").over(Window.partitionBy("order_id").orderBy("version"))
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("version")) == 1
    steps = events.select("order_id", prev.alias("from_status"), F.col("status").alias("to_status"),
                          first.alias("_first")).where(~F.col("_first"))
    return steps.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("n_transitions"), F.countDistinct("order_id").alias("n_orders")
    )


def order_lifecycle_durations(events: DataFrame) -> DataFrame:
    """Hours from an order's first 'placed' event to its first 'shipped' and 'completed'."""
    def first_at(status: str) -> Column:
        return F.min(F.when(F.col("status") == status, F.col("event_time"))).alias(f"{status}_at")

    times = events.groupBy("order_id").agg(first_at("placed"), first_at("shipped"), first_at("completed"))
    def hours(end: str) -> Column:
        return hours_between(F.col("placed_at"), F.col(end))
    return times.where(F.col("placed_at").isNotNull()).select(
        "order_id", "placed_at", "shipped_at", "completed_at",
        hours("shipped_at").alias("hours_to_ship"), hours("completed_at").alias("hours_to_complete"),
    )


def latest_order_changes(events: DataFrame) -> DataFrame:
    """Each changed order's event with the highest version (one row per order_id).

    ``max`` over a struct led by version is a plain aggregate, so a busy order
    is combined map-side.
    """
    latest = events.groupBy("order_id").agg(
        F.max(F.struct("version", "event_id", "op", "user_id", "order_date", "status")).alias("_e")
    )
    return latest.select("order_id", *[F.col(f"_e.{c}").alias(c) for c in
                                        ("version", "op", "user_id", "order_date", "status")])


def latest_profile_changes(customer_updates: DataFrame) -> DataFrame:
    """Each changed customer's latest change: greatest changed_at, then greatest change_id."""
    latest = customer_updates.groupBy("customer_id").agg(
        F.max(F.struct("changed_at", "change_id", "op", *PROFILE_COLUMNS)).alias("_c")
    )
    return latest.select("customer_id", *[F.col(f"_c.{c}").alias(c) for c in
                                           ("changed_at", "change_id", "op", *PROFILE_COLUMNS)])


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def customer_snapshot_scd2(customer_updates: DataFrame) -> DataFrame:
    """One validity interval per distinct profile version of each customer.

    A change is kept when it is the customer's first or its (op, names, email)
    differs from the previous change. The previous change and the next kept
    change are found by a distributed row position in (customer_id,
    changed_at, change_id) order and a join on position +/- 1, so a customer
    with very many changes is not gathered into one task.
    """
    changes = customer_updates.dropDuplicates(["change_id"]).withColumn("_one", F.lit(1))
    order = F.struct("customer_id", "changed_at", "change_id")
    placed = exclusive_prefix_sum(changes, order, "_one", "_pos", "_n")
    prev = placed.select((F.col("_pos") + 1).alias("_pos"), F.col("customer_id").alias("_p_customer"),
                         *[F.col(c).alias(f"_p_{c}") for c in ("op", *PROFILE_COLUMNS)])
    compared = placed.join(prev, on="_pos", how="left")
    unchanged = (F.col("_p_customer") == F.col("customer_id"))
    for c in ("op", *PROFILE_COLUMNS):
        unchanged = unchanged & _same(c, f"_p_{c}")
    kept = compared.where(~F.coalesce(unchanged, F.lit(False))).select(
        "change_id", "customer_id", "changed_at", "op", *PROFILE_COLUMNS, "_one")
    placed_kept = exclusive_prefix_sum(kept, order, "_one", "_kpos", "_kn")
    nxt = placed_kept.select((F.col("_kpos") - 1).alias("_kpos"), F.col("customer_id").alias("_n_customer"),
                             F.col("changed_at").alias("_n_at"))
    closed = placed_kept.join(nxt, on="_kpos", how="left")
    valid_to = F.when(F.col("_n_customer") == F.col("customer_id"), F.col("_n_at"))
    return closed.select(
        "change_id", "customer_id", *PROFILE_COLUMNS, (F.col("op") == "delete").alias("is_deleted"),
        F.col("changed_at").alias("valid_from"), valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"),
    )


# DuckDB statements over the feeds stating what each report returns.
_VALID = """op IN ('insert', 'update', 'delete') AND CASE WHEN op = 'delete' THEN status IS NULL
  ELSE coalesce(status IN ('placed', 'shipped', 'completed', 'return_pending', 'returned'), false) END"""
ACCEPTED_EVENTS_CTE = f"""
WITH ev AS (
  SELECT DISTINCT event_id, order_id, user_id, order_date, status, op, version,
         CAST(event_time AS TIMESTAMP) AS event_time, CAST(ingest_time AS TIMESTAMP) AS ingest_time
  FROM order_events WHERE {_VALID}
)"""

LATE_EVENTS_REPORT_SQL = """
SELECT DISTINCT event_id, order_id, CAST(event_time AS TIMESTAMP) AS event_time,
       CAST(ingest_time AS TIMESTAMP) AS ingest_time,
       (epoch_us(ingest_time) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM order_events WHERE (epoch_us(ingest_time) - epoch_us(event_time)) / 1e6 > 3600
"""

ORDER_STATUS_TRANSITIONS_SQL = ACCEPTED_EVENTS_CTE + """
, s AS (SELECT order_id, lag(status) OVER (PARTITION BY order_id ORDER BY version) AS from_status,
               status AS to_status, row_number() OVER (PARTITION BY order_id ORDER BY version) AS rn FROM ev)
SELECT from_status, to_status, count(*) AS n_transitions, count(DISTINCT order_id) AS n_orders
FROM s WHERE rn > 1 GROUP BY 1, 2
"""

ORDER_LIFECYCLE_DURATIONS_SQL = ACCEPTED_EVENTS_CTE + """
, t AS (SELECT order_id, min(event_time) FILTER (WHERE status = 'placed') AS placed_at,
               min(event_time) FILTER (WHERE status = 'shipped') AS shipped_at,
               min(event_time) FILTER (WHERE status = 'completed') AS completed_at FROM ev GROUP BY 1)
SELECT order_id, placed_at, shipped_at, completed_at,
       (epoch_us(shipped_at) - epoch_us(placed_at)) / 3.6e9 AS hours_to_ship,
       (epoch_us(completed_at) - epoch_us(placed_at)) / 3.6e9 AS hours_to_complete
FROM t WHERE placed_at IS NOT NULL
"""

CUSTOMER_SNAPSHOT_SCD2_SQL = """
WITH c AS (SELECT DISTINCT change_id, customer_id, first_name, last_name, email, op,
                  CAST(changed_at AS TIMESTAMP) AS changed_at FROM customer_updates),
p AS (SELECT *, lag(customer_id) OVER w AS pc, lag(op) OVER w AS pop, lag(first_name) OVER w AS pf,
             lag(last_name) OVER w AS pl, lag(email) OVER w AS pe
      FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at, change_id)),
k AS (SELECT * FROM p WHERE pc IS NULL OR op IS DISTINCT FROM pop OR first_name IS DISTINCT FROM pf
        OR last_name IS DISTINCT FROM pl OR email IS DISTINCT FROM pe)
SELECT change_id, customer_id, first_name, last_name, email, op = 'delete' AS is_deleted,
       changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) AS valid_to,
       lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) IS NULL AS is_current
FROM k
"""
