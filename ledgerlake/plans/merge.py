"""Upserts of change feeds into stored staging tables and incremental fact maintenance.

Each merge records the change version it applied per key in a versions
table. A change applies only when it is newer than the recorded one, so
reruns change nothing, batches may be applied in any grouping, and an older
version never overwrites a newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.changes import (
    PROFILE_COLUMNS, customer_snapshot_scd2, latest_order_changes, latest_profile_changes,
)
from ledgerlake.operators.marts import fct_orders
from ledgerlake.plans.storage import Lake, by_id
from ledgerlake.session import checkpoint_root

ORDER_VERSIONS = "order_change_versions"
CUSTOMER_VERSIONS = "customer_change_versions"
PENDING_DATES = "order_dates_to_refresh"
PENDING_CUSTOMERS = "customers_to_refresh"


def _newer_order_changes(lake: Lake, events: DataFrame) -> DataFrame:
    latest = latest_order_changes(events)
    if lake.exists(ORDER_VERSIONS):
        applied = lake.table(ORDER_VERSIONS).select("order_id", F.col("version").alias("_applied"))
        latest = latest.join(applied, on="order_id", how="left").where(
            F.col("_applied").isNull() | (F.col("version") > F.col("_applied"))).drop("_applied")
    checkpoint_root(lake.spark)
    return latest.checkpoint(eager=True)


def _record_versions(lake: Lake, name: str, key: str, changes: DataFrame, cols: list[str], layout) -> None:
    fresh = changes.select(key, *cols)
    if lake.exists(name):
        kept = lake.table(name).join(fresh.select(key), on=key, how="left_anti")
        fresh = kept.unionByName(fresh)
    lake.store(fresh, name, layout)


def _on_dates(affected: DataFrame) -> Column:
    """A filter on the affected dates as literals, which lets the scan skip all other partitions.

    There are no more of them than days in the calendar.
    """
    dates = [r[0] for r in affected.select("order_date").collect()]
    listed = F.col("order_date").isin([day for day in dates if day is not None])
    return listed | F.col("order_date").isNull() if None in dates else listed


def merge_order_changes(lake: Lake, events: DataFrame, table: str = "stg_orders") -> DataFrame:
    """Upsert the latest state of each changed order into the stored, date-partitioned orders table.

    A delete removes every row of the order; otherwise all its rows are
    replaced by one row from the event. Only the order_date partitions holding
    a replaced row or receiving a new one are rewritten. Returns those
    partition dates (materialized before the rewrite). The dates are also noted
    for the order fact before anything is rewritten, so that a rerun after a
    stop still refreshes them.
    """
    changes = _newer_order_changes(lake, events)
    base = lake.table(table)
    changed = changes.select("order_id")
    upserts = changes.where(F.col("op") != "delete").select(
        "order_id", F.col("user_id").alias("customer_id"), "order_date", "status")
    replaced = base.join(changed, on="order_id", how="left_semi")
    affected = replaced.select("order_date").unionByName(upserts.select("order_date")).distinct() \
        .checkpoint(eager=True)
    _note_pending(lake, PENDING_DATES, affected)
    kept = base.where(_on_dates(affected)).join(changed, on="order_id", how="left_anti")
    lake.rewrite_partitions(table, kept.unionByName(upserts), "order_date", affected)
    _record_versions(lake, ORDER_VERSIONS, "order_id", changes, ["version"], by_id("order_id"))
    return affected


def _note_pending(lake: Lake, name: str, keys: DataFrame) -> None:
    """Add keys to a stored list of what later tables still have to take over."""
    if lake.exists(name):
        keys = lake.table(name).unionByName(keys).distinct()
    lake.store(keys, name)


def refresh_fact_partitions(lake: Lake, fact: str = "fct_orders", orders: str = "stg_orders",
                            payments: str = "order_payments") -> None:
    """Rebuild the order_date partitions of the order fact that merges have changed since its last refresh."""
    if not lake.exists(PENDING_DATES):
        return
    affected = lake.table(PENDING_DATES).checkpoint(eager=True)
    staged = lake.table(orders)
    scope = staged.where(_on_dates(affected))
    lake.rewrite_partitions(fact, fct_orders(scope, lake.table(payments)), "order_date", affected)
    lake.store(affected.limit(0), PENDING_DATES)


def merge_profile_changes(lake: Lake, updates: DataFrame, table: str = "stg_customers") -> DataFrame:
    """Upsert the latest profile of each changed customer into the stored customers table.

    The customers table is bucketed by customer_id, which has no in-place
    bucket rewrite, so the merged table is stored as a new version and swapped
    in atomically.
    """
    latest = latest_profile_changes(updates.dropDuplicates(["change_id"]))
    if lake.exists(CUSTOMER_VERSIONS):
        applied = lake.table(CUSTOMER_VERSIONS).select(
            "customer_id", F.struct("changed_at", "change_id").alias("_applied"))
        latest = latest.join(applied, on="customer_id", how="left").where(
            F.col("_applied").isNull() | (F.struct("changed_at", "change_id") > F.col("_applied"))).drop("_applied")
    checkpoint_root(lake.spark)
    latest = latest.checkpoint(eager=True)
    base = lake.table(table)
    kept = base.join(latest.select("customer_id"), on="customer_id", how="left_anti")
    upserts = latest.where(F.col("op") != "delete").select("customer_id", *PROFILE_COLUMNS)
    merged = lake.store(kept.unionByName(upserts), table, by_id("customer_id"))
    _record_versions(lake, CUSTOMER_VERSIONS, "customer_id", latest, ["changed_at", "change_id"],
                     by_id("customer_id"))
    return merged


CHANGE_LOG = "customer_change_log"
HISTORY = "customer_history"


def extend_profile_history(lake: Lake, updates: DataFrame) -> DataFrame:
    """Add a batch of profile changes to the stored history, closing superseded versions.

    New changes (by change_id) are appended to a stored change log. Only the
    customers they touch are rebuilt, from all of their logged changes, so a
    change arriving late, between two stored ones, still yields the history a
    single full build would. Other customers' rows are kept as stored. The
    customers are noted before the log grows, so a rerun after a stop rebuilds them.
    """
    spark = lake.spark
    checkpoint_root(spark)
    cols = ["change_id", "customer_id", *PROFILE_COLUMNS, "op", "changed_at"]
    batch = updates.select(*cols).dropDuplicates(["change_id"])
    if lake.exists(CHANGE_LOG):
        batch = batch.join(lake.table(CHANGE_LOG).select("change_id"), on="change_id", how="left_anti")
    batch = batch.checkpoint(eager=True)
    _note_pending(lake, PENDING_CUSTOMERS, batch.select("customer_id").distinct())
    if lake.exists(CHANGE_LOG):
        lake.append(batch, CHANGE_LOG)
    else:
        lake.store(batch, CHANGE_LOG, by_id("customer_id"))
    touched = lake.table(PENDING_CUSTOMERS)
    rebuilt = customer_snapshot_scd2(lake.table(CHANGE_LOG).join(touched, on="customer_id", how="left_semi"))
    if lake.exists(HISTORY):
        kept = lake.table(HISTORY).join(touched, on="customer_id", how="left_anti")
        rebuilt = kept.select(*rebuilt.columns).unionByName(rebuilt)
    history = lake.store(rebuilt, HISTORY, by_id("customer_id"))
    lake.store(touched.limit(0), PENDING_CUSTOMERS)
    return history


def history_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """``after`` with the ``action`` of a batch on each version: added, closed (it was current before), or unchanged."""
    known = before.select("change_id", F.col("is_current").alias("_was_current"))
    action = (F.when(F.col("_was_current").isNull(), F.lit("added"))
              .when(F.col("_was_current") & ~F.col("is_current"), F.lit("closed")).otherwise(F.lit("unchanged")))
    return after.join(known, "change_id", "left").withColumn("action", action).drop("_was_current")


# DuckDB statements over the raw tables and feeds stating what the merges produce.
def _sql():
    from ledgerlake.operators.changes import ACCEPTED_EVENTS_CTE
    latest = """
, latest AS (SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC, event_id DESC) = 1)
, merged AS (
  SELECT id AS order_id, user_id AS customer_id, order_date, status FROM raw_orders o
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.order_id = o.id)
  UNION ALL
  SELECT order_id, user_id, order_date, status FROM latest WHERE op <> 'delete'
)"""
    state = ACCEPTED_EVENTS_CTE + latest + "\nSELECT * FROM merged\n"
    customers = """
WITH u AS (SELECT DISTINCT * FROM customer_updates),
latest AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT id AS customer_id, first_name, last_name, email FROM raw_customers c
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.customer_id = c.id)
UNION ALL
SELECT customer_id, first_name, last_name, email FROM latest WHERE op <> 'delete'
"""
    return state, customers


ORDER_STATE_MERGE_SQL, CUSTOMER_UPDATES_MERGE_SQL = _sql()
