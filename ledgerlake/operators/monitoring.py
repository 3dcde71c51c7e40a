"""Watching the shop over time: payment mix, order backlog, fact changes, profiles at order time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_start, utc_date, utc_midnight
from ledgerlake.settings import PAYMENT_METHODS

DRIFT_THRESHOLD = 0.05
TRAILING_MONTHS = 12


def payment_method_drift(payments_with_customer: DataFrame, threshold: float = DRIFT_THRESHOLD,
                         methods: Sequence[str] = PAYMENT_METHODS) -> DataFrame:
    """Each accepted method's share of a month's payments, flagged where it is far from its trailing mean.

    The mean covers the twelve calendar months before, without months that
    have no payments. After the first aggregation there is a row per month.
    """
    known = payments_with_customer.where(F.col("order_date").isNotNull() & F.col("payment_method").isin(list(methods)))
    months = known.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("_all"), *[F.count_if(F.col("payment_method") == m).alias(m) for m in methods])
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("payment_method"), F.col(m).alias("n_payments")) for m in methods]))
    rows = months.select("month", "_all", each.alias("_m")).select("month", "_m.*", (F.col("_m.n_payments") / F.col("_all")).alias("share"))
    before = (Window.partitionBy("payment_method").orderBy(F.year("month") * 12 + F.month("month"))
              .rangeBetween(-TRAILING_MONTHS, -1))
    return rows.withColumn("trailing_mean", F.avg("share").over(before)).withColumn(
        "is_drift", F.coalesce(F.round(F.abs(F.col("share") - F.col("trailing_mean")), 6) > threshold, F.lit(False)))


def daily_order_backlog(events: DataFrame) -> DataFrame:
    """Orders in each status at the end of every day, from accepted order events.

    An order has a few events, so its states are found in small windows. What
    is summed up over the calendar are the daily changes of each status.
    """
    day = utc_date(F.col("event_time"))
    last = F.max(F.struct("version", "event_time", "event_id", "op", "status")).alias("last")
    days = events.groupBy("order_id", day.alias("day")).agg(last)
    of_order = Window.partitionBy("order_id").orderBy("day")
    states = days.select("order_id", "day", F.max("last").over(of_order).alias("state"))
    states = states.withColumn("before", F.lag("state").over(of_order)).where("before IS NULL OR before <> state")
    held = states.select("day", "state.*", F.lead("day").over(of_order).alias("until")).where("op <> 'delete'")
    changes = (held.select("day", "status", F.lit(1).alias("n")).union(held.where("until IS NOT NULL").select("until", "status", F.lit(-1)))
               .groupBy("day", "status").agg(F.sum("n").alias("n")))
    end = events.agg(F.max(day)).first()[0]
    calendar = changes.groupBy("status").agg(F.min("day").alias("start")).select(
        "status", F.explode(F.sequence("start", F.lit(end).cast("date"))).alias("day"))
    so_far = Window.partitionBy("status").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (calendar.join(changes, ["day", "status"], "left")
            .select("day", "status", F.sum(F.coalesce("n", F.lit(0))).over(so_far).alias("n_orders")).where("n_orders > 0"))


def orders_with_profile_at_order(fct_orders: DataFrame, history: DataFrame) -> DataFrame:
    """Every order with the customer's profile as it stood at the end of the order date.

    ``history`` has one validity interval per profile version, so at most one
    version matches an order.
    """
    profile = ("first_name", "last_name", "email")
    end = utc_midnight(F.date_add("o.order_date", 1))
    then = (F.col("h.valid_from") < end) & (F.col("h.valid_to").isNull() | (F.col("h.valid_to") >= end))
    return fct_orders.alias("o").join(history.alias("h"), (F.col("o.customer_id") == F.col("h.customer_id")) & then, "left").select(
        *[f"o.{c}" for c in ("order_id", "customer_id", "order_date", "status", "amount")],
        F.col("h.change_id").alias("profile_change_id"), *[f"h.{c}" for c in profile])


def order_fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders whose rows differ between two states of the order fact, and what differs."""
    columns = [c for c in before.columns if c != "order_id"]

    # What is gathered of an order is longer than its rows. So the rows of both states are shuffled, once, and nothing after that.
    states = before.withColumn("_side", F.lit("b")).unionByName(after.withColumn("_side", F.lit("a"))).repartition("order_id")
    values = [F.array_sort(F.collect_set(F.struct(F.col(c).isNull().alias("none"), F.col(c).alias("value")))).alias(c) for c in columns]
    contents = F.array_sort(F.collect_list(F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in columns])))
    sides = states.groupBy("order_id", "_side").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").cast("decimal(38,2)").alias("total"), contents.alias("contents"),
        F.struct(*values).alias("values"))
    summed = F.struct("rows", "total", "contents", "values")
    both = sides.groupBy("order_id").agg(*[F.first(F.when(F.col("_side") == side, summed), ignorenulls=True).alias(side) for side in "ba"])
    differ = F.array_compact(F.array(*[F.when(F.col(f"b.values.{c}") != F.col(f"a.values.{c}"), c) for c in columns]))
    change = F.when(F.col("b.rows").isNull(), "added").when(F.col("a.rows").isNull(), "removed").otherwise("changed")
    zero = F.lit(0).cast("decimal(38,2)")
    return both.where(~F.col("b.contents").eqNullSafe(F.col("a.contents"))).select(
        "order_id", change.alias("change"),
        *[F.coalesce(f"{s}.rows", F.lit(0)).alias(f"rows_{n}") for s, n in (("b", "before"), ("a", "after"))],
        *[F.coalesce(f"{s}.total", zero).alias(f"amount_{n}") for s, n in (("b", "before"), ("a", "after"))],
        F.when(change == "changed", differ).alias("changed_columns"))
