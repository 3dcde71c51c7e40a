"""Change-feed merges: idempotent, batch-order independent, never older over newer."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake.operators.changes import accepted_events, customer_snapshot_scd2
from ledgerlake.operators.marts import fct_orders
from ledgerlake.operators.intermediate import order_payments
from ledgerlake.plans import merge
from ledgerlake.plans.storage import Lake, by_date, by_id
from tests.conftest import d, rows, sorted_rows

ORDERS = "order_id bigint, customer_id bigint, order_date date, status string"
EVENTS = ("event_id bigint, order_id bigint, user_id bigint, order_date date, status string, op string, "
          "version bigint, event_time timestamp, ingest_time timestamp")
T0 = dt.datetime(2024, 1, 1)


def ev(eid, oid, version, op, status, day="2024-01-01", user=1):
    t = T0 + dt.timedelta(hours=eid)
    return (eid, oid, user, d(day), status, op, version, t, t)


# Made-up base orders and change events.
BASE = [(1, 1, d("2024-01-01"), "placed"), (1, 1, d("2024-01-01"), "placed"), (2, 2, d("2024-01-02"), "placed"),
        (3, 3, d("2024-01-03"), "shipped")]
EVENTS_ALL = [ev(1, 1, 1, "insert", "placed"), ev(2, 1, 2, "update", "shipped"),
              ev(3, 2, 1, "insert", "placed", "2024-01-02"), ev(4, 2, 2, "delete", None, "2024-01-02"),
              ev(5, 9, 1, "insert", "placed", "2024-01-09", user=5), ev(6, 9, 2, "update", "Shipped", "2024-01-09")]


def merged_state(spark, batches):
    lake = Lake.fresh(spark, "merge_test")
    lake.store(spark.createDataFrame(BASE, ORDERS), "stg_orders", by_date("order_date"))
    for batch in batches:
        merge.merge_order_changes(lake, accepted_events(spark.createDataFrame(batch, EVENTS)))
    return rows(lake.table("stg_orders"))


EXPECTED = sorted_rows([(1, 1, d("2024-01-01"), "shipped"), (3, 3, d("2024-01-03"), "shipped"),
                        (9, 5, d("2024-01-09"), "placed")])


def test_all_at_once(spark):
    assert merged_state(spark, [EVENTS_ALL]) == EXPECTED


def test_in_batches_and_rerun(spark):
    first, second = EVENTS_ALL[:3], EVENTS_ALL[3:]
    assert merged_state(spark, [first, second, EVENTS_ALL]) == EXPECTED


def test_older_version_never_overwrites(spark):
    newest_first = [EVENTS_ALL[1], EVENTS_ALL[3]], [EVENTS_ALL[0], EVENTS_ALL[2]], EVENTS_ALL[4:]
    assert merged_state(spark, list(newest_first)) == EXPECTED


def test_incremental_fact_equals_full_rebuild(spark):
    pays = spark.createDataFrame([(100, 1, "coupon", 5), (101, 9, "credit_card", 7), (102, 3, "gift_card", 9)],
                                 "payment_id bigint, order_id bigint, payment_method string, amount bigint")
    pays = pays.selectExpr("payment_id", "order_id", "payment_method", "CAST(amount AS decimal(18,2)) AS amount")
    lake = Lake.fresh(spark, "fct_test")
    base = spark.createDataFrame(BASE, ORDERS)
    lake.store(base, "stg_orders", by_date("order_date"))
    lake.store(order_payments(pays), "order_payments", by_id("order_id"))
    lake.store(fct_orders(base, order_payments(pays)), "fct_orders", by_date("order_date"))
    merge.merge_order_changes(lake, accepted_events(spark.createDataFrame(EVENTS_ALL, EVENTS)))
    merge.refresh_fact_partitions(lake)
    assert rows(lake.table("fct_orders")) == rows(fct_orders(lake.table("stg_orders"), order_payments(pays)))


PROFILES = "change_id bigint, customer_id bigint, first_name string, last_name string, email string, op string, " \
           "changed_at timestamp"


def test_profile_merge_latest_wins_and_deletes(spark):
    lake = Lake.fresh(spark, "profile_test")
    lake.store(spark.createDataFrame([(1, "A", "X", "a@x.io"), (1, "A", "X", "a@x.io"), (2, "B", "Y", None)],
                                     "customer_id bigint, first_name string, last_name string, email string"),
               "stg_customers", by_id("customer_id"))
    changes = spark.createDataFrame([
        (10, 1, "A2", "X", "a2@x.io", "upsert", T0), (11, 1, "A3", "X", None, "upsert", T0),
        (12, 2, None, None, None, "delete", T0), (13, 3, "C", "Z", "c@z.io", "upsert", T0),
        (13, 3, "C", "Z", "c@z.io", "upsert", T0)], PROFILES)
    merge.merge_profile_changes(lake, changes)
    again = merge.merge_profile_changes(lake, changes)
    assert rows(again) == sorted_rows([(1, "A3", "X", None), (3, "C", "Z", "c@z.io")])


def test_scd2_intervals(spark):
    t = [T0 + dt.timedelta(days=i) for i in range(5)]
    changes = spark.createDataFrame([
        (1, 1, "A", "X", "a@x.io", "upsert", t[0]), (2, 1, "A", "X", "a@x.io", "upsert", t[1]),
        (3, 1, "A", "X", "new@x.io", "upsert", t[2]), (3, 1, "A", "X", "new@x.io", "upsert", t[2]),
        (4, 1, None, None, None, "delete", t[3]), (5, 2, "B", None, None, "upsert", t[4])], PROFILES)
    got = rows(customer_snapshot_scd2(changes))
    assert got == sorted_rows([
        (1, 1, "A", "X", "a@x.io", False, t[0], t[2], False),
        (3, 1, "A", "X", "new@x.io", False, t[2], t[3], False),
        (4, 1, None, None, None, True, t[3], None, True),
        (5, 2, "B", None, None, False, t[4], None, True),
    ])


@pytest.mark.parametrize("n", [1])
def test_accepted_events_rules(spark, n):
    feed = spark.createDataFrame([ev(1, 1, 1, "insert", "placed"), ev(1, 1, 1, "insert", "placed"),
                                  ev(2, 1, 2, "delete", "placed"), ev(3, 1, 2, "delete", None),
                                  ev(4, 1, 3, "upsert", "placed"), ev(5, 1, 3, "update", "placed ")], EVENTS)
    assert sorted(r.event_id for r in accepted_events(feed).collect()) == [1, 3]


def test_history_in_batches_equals_full_build(spark, sf_small):
    updates = spark.read.parquet(f"{sf_small}/customer_updates.parquet")
    times = sorted(r.changed_at for r in updates.select("changed_at").collect())
    cut = times[len(times) // 2]
    late = updates.where("changed_at >= '{0}'".format(cut)).orderBy("change_id").limit(5)
    lake = Lake.fresh(spark, "history_test")
    merge.extend_profile_history(lake, updates.where(updates.changed_at >= cut).exceptAll(late))
    merge.extend_profile_history(lake, updates.where(updates.changed_at < cut))
    merge.extend_profile_history(lake, late.unionByName(late))
    merge.extend_profile_history(lake, updates)
    assert rows(lake.table("customer_history")) == rows(customer_snapshot_scd2(updates))


def test_a_batch_adds_closes_and_leaves_versions(spark):
    # Made-up profile changes: the batch repeats customer 2's profile, changes customer 1's and brings customer 3.
    t = dt.datetime(2024, 1, 1)
    early = [(1, 1, "Ann", "Li", None, "upsert", t), (2, 2, "Bo", "Ek", None, "upsert", t), (3, 1, "Ann", "Lee", None, "upsert", t + dt.timedelta(hours=1))]
    batch = [(4, 2, "Bo", "Ek", None, "upsert", t + dt.timedelta(days=1)), (5, 1, None, None, None, "delete", t + dt.timedelta(days=1)),
             (6, 3, "Cy", "Oh", None, "upsert", t + dt.timedelta(days=2))]
    lake = Lake.fresh(spark, "actions")
    before = lake.store(merge.extend_profile_history(lake, spark.createDataFrame(early, PROFILES)), "before")
    for _ in range(2):
        after = merge.extend_profile_history(lake, spark.createDataFrame(batch, PROFILES))
        assert rows(merge.history_actions(before, after), "change_id", "action") == [
            (1, "unchanged"), (2, "unchanged"), (3, "closed"), (5, "added"), (6, "added")]
