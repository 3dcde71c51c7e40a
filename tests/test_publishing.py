"""Marts that are published together, and only if all tests pass."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake.operators import acceptance
from ledgerlake.plans import publishing, refresh
from ledgerlake.plans.storage import Lake
from tests.conftest import d, money, raw_tables, rows

STAMP = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
DAY = d("2024-01-01")
# A made-up shop. Customer 1 and all its orders are repeated rows; customer 3 has two different rows.
CUSTOMERS = [(1, "Ann", "Li", "a@x.org"), (1, "Ann", "Li", "a@x.org"), (2, None, None, None), (3, "Bo", "Ek", "b@x.org"),
             (3, "Bo", "Ek", "c@x.org")]
ORDERS = [(10, 1, DAY, "placed"), (10, 1, DAY, "placed"), (11, 2, DAY, None), (12, 3, DAY, "placed"), (13, 1, None, "placed"),
          (14, 1, DAY, "Placed"), (15, None, DAY, "placed"), (16, 9, DAY, "placed"), (17, 1, DAY, "placed"), (17, 1, DAY, "shipped")]
PAYMENTS = [(100, 10, "coupon", 500), (100, 10, "coupon", 500), (101, 10, None, 300), (102, 11, "gift_card", None), (103, 12, "coupon", 7),
            (104, 10, " coupon", 8), (105, 99, "coupon", 9), (106, 10, "coupon", 1), (106, 10, "coupon", 2)]


def test_rows_are_accepted_by_hand_worked_rules(spark):
    lake = Lake.fresh(spark, "accept")
    kept = publishing.accept_rows(lake, raw_tables(spark, CUSTOMERS, ORDERS, PAYMENTS))
    assert rows(kept.customers, "id") == [(1,), (2,)]
    assert rows(kept.orders, "id") == [(10,), (11,)]
    assert rows(kept.payments, "id") == [(100,), (101,), (102,)]
    assert rows(lake.table("raw_customers_rejected"), "id", "reason") == [(3, "conflicting_rows")] * 2
    assert rows(lake.table("raw_orders_rejected"), "id", "reason") == [
        (12, "unknown_customer"), (13, "null_date"), (14, "bad_status"), (15, "null_customer"), (16, "unknown_customer"),
        (17, "conflicting_rows"), (17, "conflicting_rows")]
    assert rows(lake.table("raw_payments_rejected"), "id", "reason") == [
        (103, "unknown_order"), (104, "bad_method"), (105, "unknown_order"), (106, "conflicting_rows"), (106, "conflicting_rows")]


def test_raw_rows_are_read_once_to_find_conflicts(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    raw = raw_tables(spark, CUSTOMERS, ORDERS, PAYMENTS).customers
    checked = acceptance.check_customers(raw.mapInArrow(counted, raw.schema))
    assert rows(checked, "id", "reason") == [(1, None), (2, None), (3, "conflicting_rows"), (3, "conflicting_rows")]
    assert computed.value == len(CUSTOMERS)


def test_published_marts_pass_every_test(spark):
    lake = Lake.fresh(spark, "publish")
    publishing.publish_tested_marts(lake, raw_tables(spark, CUSTOMERS, ORDERS, PAYMENTS), STAMP)
    assert rows(lake.table("fct_orders"), "order_id", "customer_id", "coupon_amount", "amount") == [
        (10, 1, money("5.00"), money("8.00")), (11, 2, money("0.00"), money("0.00"))]
    assert rows(lake.table("dim_customers"), "customer_id", "customer_lifetime_value") == [(1, money("8.00")), (2, None)]
    assert {r.status for r in lake.table(refresh.CHECK_RESULTS).collect()} == {"pass"}
    assert lake.table(refresh.CHECK_RESULTS).count() == 20 and lake.exists(refresh.DATA_DICTIONARY)


FIRST = [(1, "Ann", "Li", None)], [(1, 1, DAY, "placed")], [(1, 1, "coupon", 100)]
SECOND = [(1, "Ann", "Li", None), (2, "Bo", "Ek", None)], [(1, 1, DAY, "placed"), (2, 2, DAY, "placed")], [(1, 1, "coupon", 200)]


def visible(lake):
    return rows(lake.table("dim_customers"), "customer_id", "customer_lifetime_value"), rows(lake.table("fct_orders"), "order_id", "amount")


OLD = [(1, money("1.00"))], [(1, money("1.00"))]
NEW = [(1, money("2.00")), (2, None)], [(1, money("2.00")), (2, money("0.00"))]


def test_a_stop_between_any_two_steps_shows_both_old_or_both_new_marts(spark, monkeypatch):
    lake = Lake.fresh(spark, "stops")
    publishing.publish_tested_marts(lake, raw_tables(spark, *FIRST), STAMP)
    assert visible(lake) == OLD
    seen = []
    for name in ("_set_view", "write_version"):
        step = getattr(Lake, name)

        def watched(self, *args, step=step, **kwargs):
            done = step(self, *args, **kwargs)
            seen.append(visible(self))
            return done
        monkeypatch.setattr(Lake, name, watched)
    publishing.publish_tested_marts(lake, raw_tables(spark, *SECOND), STAMP)
    changed = seen.index(NEW)
    assert changed > 10 and seen == [OLD] * changed + [NEW] * (len(seen) - changed)


class Stop(Exception):
    """Stands for a lost process."""


@pytest.mark.parametrize("views_set", [0, 1, 2, 3, 4])
def test_a_stopped_publication_is_run_again(spark, monkeypatch, views_set):
    lake = Lake.fresh(spark, "again")

    def publish(*ids):
        lake.publish({name: lake.write_version(spark.createDataFrame([(i,) for i in ids], "id int"), name) for name in ("a", "b")})

    publish(1)
    set_view, calls = Lake._set_view, []

    def stopping(self, *args):
        if len(calls) == views_set:
            raise Stop
        calls.append(1)
        set_view(self, *args)

    with monkeypatch.context() as patched, pytest.raises(Stop):
        patched.setattr(Lake, "_set_view", stopping)
        publish(2, 3)
    seen = [(2,), (3,)] if views_set > 2 else [(1,)]
    assert rows(lake.table("a")) == rows(lake.table("b")) == seen
    publish(4)
    assert rows(lake.table("a")) == rows(lake.table("b")) == [(4,)]
    assert len(lake.versions("a")) == len(lake.versions("b")) == 1


def test_a_failed_test_publishes_nothing(spark, monkeypatch):
    lake = Lake.fresh(spark, "failed")
    publishing.publish_tested_marts(lake, raw_tables(spark, *FIRST), STAMP)
    with pytest.raises(publishing.NotPublished, match="No data"):
        publishing.publish_tested_marts(lake, raw_tables(spark, [], [], []), STAMP)
    monkeypatch.setattr(acceptance, "_outside", lambda column, accepted: acceptance.F.lit(False))
    lost = SECOND[0], [(1, 1, DAY, "lost")], SECOND[2]
    with pytest.raises(publishing.NotPublished, match="accepted_values of stg_orders.status"):
        publishing.publish_tested_marts(lake, raw_tables(spark, *lost), STAMP)
    assert visible(lake) == OLD
    assert len(lake.versions("fct_orders")) == 1


def test_an_empty_shop_is_published_once(spark):
    lake = Lake.fresh(spark, "empty")
    publishing.publish_tested_marts(lake, raw_tables(spark, [], [], []), STAMP)
    assert visible(lake) == ([], [])


def test_readers_scan_the_visible_version_only(spark, monkeypatch):
    lake = Lake.fresh(spark, "scan")
    ids = spark.range(3)
    lake.publish({"a": lake.write_version(ids, "a")})
    plans, set_release = [], Lake._set_release

    def watched(self, release):
        plans.append(self.table("a")._jdf.queryExecution().executedPlan().toString())
        set_release(self, release)
        plans.append(self.table("a")._jdf.queryExecution().executedPlan().toString())
    monkeypatch.setattr(Lake, "_set_release", watched)
    lake.publish({"a": lake.write_version(ids, "a")})
    assert [plan.count("FileScan") for plan in plans] == [1, 1]


def test_a_new_column_is_null_until_its_release(spark):
    lake = Lake.fresh(spark, "columns")
    lake.publish({"a": lake.write_version(spark.range(1), "a")})
    lake.publish({"a": lake.write_version(spark.range(1).selectExpr("id", "'x' AS name"), "a")})
    assert rows(lake.table("a")) == [(0, "x")]
