"""Streams stopped and restarted over a feed that arrives in several files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.changes import accepted_events
from ledgerlake.streaming import feeds
from tests.conftest import rows


@pytest.fixture(scope="module")
def feed(spark, sf_small):
    events = spark.read.parquet(f"{sf_small}/order_events.parquet")
    ordered = events.orderBy("ingest_time", "event_id").collect()
    return events, ordered


def land(spark, rows_, folder, part):
    spark.createDataFrame(rows_, feeds.ORDER_EVENT_SCHEMA).coalesce(1).write.parquet(f"{folder}/part={part}")


def arrive_in_two_runs(spark, feed, folder, run):
    """Land the first 60% of the feed, run, land the rest plus a late copy of an early event, run again."""
    _, ordered = feed
    cut = int(len(ordered) * 0.6)
    land(spark, ordered[:cut], folder, 0)
    run()
    land(spark, ordered[cut:] + ordered[:3], folder, 1)
    run()


def test_bronze_restart_neither_loses_nor_repeats(spark, feed, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "bronze")
    os.makedirs(src)
    arrive_in_two_runs(spark, feed, src, lambda: feeds.run_bronze(
        spark, src, f"{out}/events", f"{out}/quarantine", f"{out}/ck", max_files_per_trigger=1))
    got = feeds.read_bronze(spark, f"{out}/events")
    assert got.count() == got.select("event_id").distinct().count()
    assert rows(got) == rows(accepted_events(feed[0]))
    rejected = spark.read.parquet(f"{out}/quarantine").select("event_id").distinct().count()
    assert rejected == feed[0].where(~feeds.event_is_valid()).select("event_id").distinct().count()


def test_current_status_restart(spark, feed, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "current")
    os.makedirs(src)
    arrive_in_two_runs(spark, feed, src, lambda: feeds.run_current_status(
        spark, src, f"{out}/log", f"{out}/ck"))
    events = accepted_events(feed[0])
    latest = events.groupBy("order_id").agg(F.max(F.struct("version", "event_id", "op", "status")).alias("c"))
    expected = latest.where("c.op <> 'delete'").groupBy(F.col("c.status").alias("status")).count()
    assert rows(feeds.current_status_counts(spark, f"{out}/log")) == rows(expected)


def test_hourly_windows_restart(spark, feed, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "hourly")
    os.makedirs(src)
    arrive_in_two_runs(spark, feed, src, lambda: feeds.run_hourly_status(
        spark, src, f"{out}/log", f"{out}/ck"))
    events = accepted_events(feed[0])
    expected = events.groupBy(F.window("event_time", "1 hour").start.alias("window_start"), "status").agg(
        F.count(F.lit(1)).alias("n_events"), F.countDistinct("order_id").alias("n_orders"))
    assert rows(feeds.hourly_status_counts(spark, f"{out}/log")) == rows(expected)
