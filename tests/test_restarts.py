"""Jobs that stop between two writes and run again, and single layers run as steps of their own."""

from __future__ import annotations

import datetime as dt
import warnings

import pytest

from ledgerlake.operators.changes import accepted_events, customer_snapshot_scd2
from ledgerlake.operators.intermediate import order_payments
from ledgerlake.operators.marts import fct_orders
from ledgerlake.plans import merge, refresh
from ledgerlake.plans.storage import Lake, by_date, by_id
from ledgerlake.streaming import feeds
from tests.conftest import d, raw_tables, rows
from tests.test_merge import EVENTS, ORDERS, PROFILES, ev

STAMP = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


class Stop(Exception):
    """Stands for a lost process."""


def stop_at(monkeypatch, lake, call):
    """Let ``lake.store`` fail at its n-th call from now."""
    store, calls = Lake.store, []

    def failing(self, *args, **kwargs):
        calls.append(1)
        if self is lake and len(calls) == call:
            raise Stop
        return store(self, *args, **kwargs)

    monkeypatch.setattr(Lake, "store", failing)


def order_lake(spark, orders):
    payments = spark.createDataFrame([(100, 1, "coupon", 5)], "payment_id long, order_id long, payment_method string, amount long")
    payments = order_payments(payments.selectExpr("payment_id", "order_id", "payment_method", "CAST(amount AS decimal(18,2)) amount"))
    lake, base = Lake.fresh(spark, "restart"), spark.createDataFrame(orders, ORDERS)
    lake.store(base, "stg_orders", by_date("order_date"))
    lake.store(payments, "order_payments", by_id("order_id"))
    lake.store(fct_orders(base, payments), "fct_orders", by_date("order_date"))
    return lake


def test_an_emptied_null_date_partition_is_dropped(spark):
    lake = order_lake(spark, [(1, 1, None, "placed"), (2, 2, d("2024-01-02"), "placed")])
    merge.merge_order_changes(lake, accepted_events(spark.createDataFrame([ev(1, 1, 1, "update", "shipped")], EVENTS)))
    merge.refresh_fact_partitions(lake)
    expected = [(1, d("2024-01-01"), "shipped"), (2, d("2024-01-02"), "placed")]
    assert rows(lake.table("stg_orders"), "order_id", "order_date", "status") == expected
    assert rows(lake.table("fct_orders"), "order_id", "order_date", "status") == expected


def test_a_merge_ignores_a_newer_version_that_was_never_served(spark):
    lake = order_lake(spark, [(1, 1, d("2024-01-01"), "placed")])
    lake.table("stg_orders").limit(0).write.saveAsTable(lake.qualified("stg_orders__v9999999999999999999left"))
    merge.merge_order_changes(lake, accepted_events(spark.createDataFrame([ev(1, 1, 1, "update", "shipped")], EVENTS)))
    assert rows(lake.table("stg_orders"), "order_id", "status") == [(1, "shipped")]


@pytest.mark.parametrize("call", [1, 2, 3])
def test_the_order_fact_catches_up_after_a_stop(spark, monkeypatch, call):
    lake = order_lake(spark, [(1, 1, d("2024-01-03"), "placed"), (2, 2, d("2024-01-02"), "placed")])
    events = accepted_events(spark.createDataFrame([ev(1, 1, 1, "update", "shipped")], EVENTS))
    with monkeypatch.context() as patched, pytest.raises(Stop):
        stop_at(patched, lake, call)
        merge.merge_order_changes(lake, events)
        merge.refresh_fact_partitions(lake)
    merge.merge_order_changes(lake, events)
    merge.refresh_fact_partitions(lake)
    assert rows(lake.table("fct_orders")) == rows(fct_orders(lake.table("stg_orders"), lake.table("order_payments")))
    assert rows(lake.table("fct_orders"), "order_id", "order_date") == [(1, d("2024-01-01")), (2, d("2024-01-02"))]


@pytest.mark.parametrize("call", [1, 2, 3, 4])
def test_the_profile_history_catches_up_after_a_stop(spark, monkeypatch, call):
    # Made-up profile changes.
    t = dt.datetime(2024, 1, 1)
    changes = spark.createDataFrame([(1, 7, "Ann", "Li", "a@x.org", "upsert", t),
                                     (2, 7, "Ann", "Lee", "a@x.org", "upsert", t + dt.timedelta(days=1))], PROFILES)
    lake = Lake.fresh(spark, "history")
    with monkeypatch.context() as patched, pytest.raises(Stop):
        stop_at(patched, lake, call)
        merge.extend_profile_history(lake, changes)
    assert rows(merge.extend_profile_history(lake, changes)) == rows(customer_snapshot_scd2(changes))


# A made-up shop: its second state has another order and another status.
CUSTOMERS = [(1, "Ann", "Li", "a@x.org")]
FIRST = CUSTOMERS, [(1, 1, d("2024-01-01"), "placed")], [(1, 1, "coupon", 500)]
SECOND = CUSTOMERS, [(1, 1, d("2024-01-01"), "completed"), (2, 1, d("2024-01-02"), "placed")], [(1, 1, "coupon", 500)]


def contents(lake):
    names = [n for layer in refresh.LAYERS for n in refresh.LAYER_TABLES[layer]]
    return {name: rows(lake.table(name)) for name in names}


def test_layers_run_one_by_one_give_the_full_refresh(spark):
    raw = raw_tables(spark, *FIRST)
    whole, steps = Lake.fresh(spark, "whole"), Lake.fresh(spark, "steps")
    refresh.lakehouse_refresh(whole, raw, as_of=STAMP)
    for layer in refresh.LAYERS:
        refresh.lakehouse_refresh(steps, raw if layer == "raw" else None, (layer,), STAMP)
    assert contents(steps) == contents(whole)
    assert steps.exists(refresh.DATA_DICTIONARY)


def test_a_second_refresh_that_stops_resumes_where_it_stopped(spark, monkeypatch):
    lake, whole = Lake.fresh(spark, "stopped"), Lake.fresh(spark, "whole")
    refresh.lakehouse_refresh(lake, raw_tables(spark, *FIRST), as_of=STAMP)
    changed = raw_tables(spark, *SECOND)
    with monkeypatch.context() as patched, pytest.raises(Stop):
        stop_at(patched, lake, 10)  # after the raw and staging layers
        refresh.lakehouse_refresh(lake, changed, as_of=STAMP)
    assert refresh.first_unfinished_layer(lake) == "intermediate"
    refresh.resume_refresh(lake, changed, as_of=STAMP)
    refresh.lakehouse_refresh(whole, changed, as_of=STAMP)
    assert contents(lake) == contents(whole)


def test_failed_tests_reach_the_caller_and_stop_the_dictionary(spark):
    lake = Lake.fresh(spark, "dirty")
    customers, orders, payments = FIRST
    with pytest.warns(refresh.FailedTests, match="accepted_values of stg_orders.status"):
        refresh.lakehouse_refresh(lake, raw_tables(spark, customers, [(1, 1, d("2024-01-01"), "lost")], payments), as_of=STAMP)
    assert not lake.exists(refresh.DATA_DICTIONARY)
    with warnings.catch_warnings():
        warnings.simplefilter("error", refresh.FailedTests)
        refresh.lakehouse_refresh(lake, raw_tables(spark, *FIRST), as_of=STAMP)
    assert lake.exists(refresh.DATA_DICTIONARY)


def test_events_that_come_in_days_late_are_stored(spark, tmp_path):
    source, out = tmp_path / "in", tmp_path / "out"
    run = lambda: feeds.run_bronze(spark, str(source), f"{out}/events", f"{out}/rejected", f"{out}/progress")
    events = [ev(24 * day, day, 1, "insert", "placed") for day in (20, 15, 20, 2)]
    for k, batch in enumerate((events[:1], events[1:2], events[2:])):
        spark.createDataFrame(batch, feeds.ORDER_EVENT_SCHEMA).write.parquet(f"{source}/part={k}")
        run()
    assert rows(feeds.read_bronze(spark, f"{out}/events"), "order_id") == [(15,), (2,), (20,)]
