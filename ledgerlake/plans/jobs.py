"""Job entry points: each takes a session and the folder of landed raw tables.

These are the runnable units of the library. Each loads what it reads from
``source_dir`` (``<table>.parquet`` files), applies the operators and returns
the result as a DataFrame. Building it may run small jobs, such as looking for
hot keys. A job whose purpose is to store tables stores them and returns what it
reads back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import (
    analytics, approx, changes, checks, hygiene, identity, intermediate, learning, marts, monitoring, quality,
)
from ledgerlake.plans import dictionary, erasure, merge, publishing, refresh, storage
from ledgerlake.plans.models import MODEL_TABLES, build_models
from ledgerlake.plans.storage import Lake, by_date
from ledgerlake.session import apply_job_settings, run_folder
from ledgerlake.sources import csv_export, jdbc
from ledgerlake.sources.raw import RawTables, read_table
from ledgerlake.streaming import feeds

# Stamp used by the jobs below for the quality tables' insert_date, so that
# their output is reproducible; the pipeline itself stamps with the run time.
FIXED_AS_OF = "2025-01-01 00:00:00"


def models(spark: SparkSession, source_dir: str, as_of=FIXED_AS_OF) -> dict[str, DataFrame]:
    apply_job_settings(spark)
    return build_models(RawTables.load(spark, source_dir), as_of=as_of)


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir)["stg_customers"]


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir)["stg_orders"]


def stg_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir)["stg_payments"]


def payments_with_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    return intermediate.payments_with_customer(m["stg_payments"], m["stg_orders"])


def customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir)["customer_orders"]


def customer_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir)["customer_payments"]


def order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir)["order_payments"]


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir)["dim_customers"]


def fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir)["fct_orders"]


def fact_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.fact_profile(models(spark, source_dir)["fct_orders"])


def status_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.status_totals(models(spark, source_dir)["fct_orders"])


def status_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.status_share(quality.status_totals(models(spark, source_dir)["fct_orders"])).select(
        "status", "status_count", "status_percentage"
    )


def status_sorted(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.status_sorted(quality.status_totals(models(spark, source_dir)["fct_orders"]))


def row_count_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir)["row_count_check"]


def status_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir)["status_distribution"]


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_unique(models(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_not_null(models(spark, source_dir))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_accepted_values(models(spark, source_dir))


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_relationships(models(spark, source_dir))


# --- raw-data hygiene -------------------------------------------------------

def _stored_split(spark: SparkSession, split: DataFrame, name: str) -> DataFrame:
    """Store the accepted rows as ``name`` and the rejected ones beside them; returns the stored quarantine."""
    lake = Lake.fresh(spark, "quarantine")
    split = lake.store(split, f"{name}_checked")
    lake.store(hygiene.accepted(split), name)
    return lake.store(hygiene.rejected(split), f"{name}_quarantine")


def orders_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables.load(spark, source_dir)
    return _stored_split(spark, hygiene.split_orders(raw.orders, raw.customers), "raw_orders")


def payments_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables.load(spark, source_dir)
    return _stored_split(spark, hygiene.split_payments(raw.payments, raw.orders), "raw_payments")


def raw_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return hygiene.raw_duplicate_report(RawTables.load(spark, source_dir).as_dict())


def customer_email_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    return hygiene.customer_email_issues(RawTables.load(spark, source_dir).customers)


def orphan_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    return hygiene.orphan_payments(m["stg_payments"], m["stg_orders"])


def unpaid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    return hygiene.unpaid_orders(m["stg_orders"], m["stg_payments"])


def schema_conformance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return hygiene.schema_conformance_check(spark, RawTables.load(spark, source_dir).as_dict())


def freshness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    apply_job_settings(spark)
    return hygiene.freshness_check(
        read_table(spark, source_dir, "raw_orders"),
        read_table(spark, source_dir, "order_events"),
        read_table(spark, source_dir, "customer_updates"),
    )


def payment_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    orphans = hygiene.orphan_payments(m["stg_payments"], m["stg_orders"])
    return hygiene.payment_total_reconciliation(m["stg_payments"], m["fct_orders"], orphans)


# --- reporting --------------------------------------------------------------

def monthly_revenue_by_method(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_revenue_by_method(models(spark, source_dir)["fct_orders"])


def status_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.status_by_month(models(spark, source_dir)["fct_orders"])


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_cohort_retention(models(spark, source_dir)["stg_orders"])


def ltv_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.ltv_by_cohort(models(spark, source_dir)["dim_customers"])


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_rfm_scores(models(spark, source_dir)["dim_customers"])


def top_customers_by_ltv(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_customers_by_ltv(models(spark, source_dir)["dim_customers"])


def days_between_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.days_between_orders(models(spark, source_dir)["stg_orders"])


def daily_orders_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.daily_orders_running_total(models(spark, source_dir)["fct_orders"])


def return_rate_by_method(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.return_rate_by_method(models(spark, source_dir)["fct_orders"])


def split_payment_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.split_payment_orders(models(spark, source_dir)["stg_payments"])


def payment_amount_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.payment_amount_histogram(models(spark, source_dir)["stg_payments"])


def new_vs_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.new_vs_returning_customers(models(spark, source_dir)["stg_orders"])


# --- approximate and sampling -----------------------------------------------

def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(models(spark, source_dir)["stg_orders"])


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_amount_quantiles(models(spark, source_dir)["stg_payments"])


def heavy_hitter_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.heavy_hitter_customers(models(spark, source_dir)["stg_orders"])


def stratified_payment_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.stratified_payment_sample(models(spark, source_dir)["stg_payments"])


# --- storage and refreshes --------------------------------------------------

def _stamp() -> dt.datetime:
    return dt.datetime.fromisoformat(FIXED_AS_OF).replace(tzinfo=dt.timezone.utc)


def materialize_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the customer dimension over an existing version, as a rerun does, and read it back."""
    lake = Lake.fresh(spark, "materialize")
    dim = models(spark, source_dir)["dim_customers"]
    lake.store(dim, "dim_customers")
    return lake.store(dim, "dim_customers")


def partitioned_write(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake.fresh(spark, "partitioned")
    return lake.store(models(spark, source_dir)["fct_orders"], "fct_orders", by_date("order_date"))


def orc_table(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake.fresh(spark, "orc", file_format="orc", codec="none")
    return lake.store(models(spark, source_dir)["stg_payments"], "stg_payments")


def schema_routed_write(spark: SparkSession, source_dir: str) -> DataFrame:
    apply_job_settings(spark)
    raw = RawTables.load(spark, source_dir).as_dict()
    return storage.schema_routed_write(spark, raw, default_schema="shop", custom_schema="  shop_raw ",
                                       location=run_folder(spark, "shop_raw"))


def _lake_with(spark: SparkSession, source_dir: str, layers) -> tuple[Lake, RawTables]:
    apply_job_settings(spark)
    lake = Lake.fresh(spark, "refresh")
    raw = RawTables.load(spark, source_dir)
    refresh.refresh_layers(lake, raw, layers, _stamp())
    return lake, raw


def staging_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    lake, _ = _lake_with(spark, source_dir, ("raw",))
    refresh.refresh_layers(lake, None, ("staging",), _stamp())
    return refresh.amount_totals(lake, {"stg_customers": None, "stg_orders": None, "stg_payments": "amount"})


def intermediate_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    lake, _ = _lake_with(spark, source_dir, ("raw", "staging"))
    refresh.refresh_layers(lake, None, ("intermediate",), _stamp())
    return refresh.amount_totals(
        lake, {"customer_orders": None, "customer_payments": "total_amount", "order_payments": "total_amount"}
    )


def marts_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    lake, _ = _lake_with(spark, source_dir, ("raw", "staging", "intermediate"))
    refresh.refresh_layers(lake, None, ("marts",), _stamp())
    return refresh.amount_totals(lake, {"dim_customers": "customer_lifetime_value", "fct_orders": "amount"})


def quality_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    lake, _ = _lake_with(spark, source_dir, ("raw", "staging", "intermediate", "marts"))
    refresh.refresh_layers(lake, None, ("quality",), _stamp())
    return refresh.quality_verdicts(lake)


def lakehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    apply_job_settings(spark)
    lake = Lake.fresh(spark, "lakehouse")
    return refresh.lakehouse_refresh(lake, RawTables.load(spark, source_dir), as_of=_stamp())


def tested_marts_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish both marts, built from the raw rows that pass every test; shows the order fact."""
    apply_job_settings(spark)
    lake = Lake.fresh(spark, "tested_marts")
    publishing.publish_tested_marts(lake, RawTables.load(spark, source_dir), _stamp())
    return lake.table("fct_orders")


def check_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The declared tests, run on tables stored by a refresh of the marts."""
    lake, _ = _lake_with(spark, source_dir, ("raw", "staging", "intermediate", "marts"))
    return refresh.run_tests(lake)


def data_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    lake, _ = _lake_with(spark, source_dir, refresh.LAYERS)
    return dictionary.data_dictionary(refresh.stored(lake, MODEL_TABLES))


# --- CSV export files -------------------------------------------------------

def _loaded_exports(spark: SparkSession, source_dir: str) -> Lake:
    """Write the export lines out as files and load those. Lines are parsed once, whatever is made of them."""
    apply_job_settings(spark)
    folder = run_folder(spark, "exports")
    csv_export.write_export_files(read_table(spark, source_dir, "export_lines"), folder)
    lake = Lake.fresh(spark, "seeds")
    parsed = lake.store(csv_export.parse_lines(csv_export.read_export_files(spark, folder)), "export_rows")
    for name, rows in csv_export.loaded_tables(parsed).items():
        lake.store(rows, "seed_quarantine" if name == "quarantine" else name)
    return lake


def seed_csv_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the export files into typed raw tables; shows the stored orders table."""
    return _loaded_exports(spark, source_dir).table("raw_orders")


def seed_csv_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the export files; shows the stored quarantine of rejected lines."""
    return _loaded_exports(spark, source_dir).table("seed_quarantine")


# --- relational databases ---------------------------------------------------

# A database inside this Spark JVM: in-memory Derby, reachable only from this process.
DERBY_PROPERTIES = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def lake_to_jdbc(spark: SparkSession, source_dir: str, url: str | None = None,
                 properties: dict[str, str] | None = None) -> DataFrame:
    """Publish the order fact to a database table and read that table back."""
    url = url or f"jdbc:derby:memory:publish_{uuid.uuid4().hex[:10]};create=true"
    props = properties or DERBY_PROPERTIES
    fct = models(spark, source_dir)["fct_orders"]
    jdbc.replace_table(fct, url, "FCT_ORDERS", props)
    return jdbc.read_table(spark, url, "FCT_ORDERS", props, partition_column="order_id")


# --- change feeds -----------------------------------------------------------

def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, source_dir, "order_events")


def late_events_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.late_events_report(_events(spark, source_dir))


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.order_status_transitions(changes.accepted_events(_events(spark, source_dir)))


def order_lifecycle_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.order_lifecycle_durations(changes.accepted_events(_events(spark, source_dir)))


def customer_snapshot_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the profile change feed to a stored history (here a new, empty one) and read it back."""
    apply_job_settings(spark)
    return merge.extend_profile_history(Lake.fresh(spark, "history"),
                                        read_table(spark, source_dir, "customer_updates"))


def customer_snapshot_scd2_incremental(spark: SparkSession, source_dir: str, batch_start: str = "2024-01-01 00:00:00") -> DataFrame:
    """Add the profile changes from ``batch_start`` (UTC) on to the stored history of all earlier ones; shows what that did."""
    apply_job_settings(spark)
    updates, lake = read_table(spark, source_dir, "customer_updates"), Lake.fresh(spark, "history")
    in_batch = F.col("changed_at") >= F.lit(batch_start).cast("timestamp")
    # Extending the history replaces the stored table, so its state before the batch is kept under another name.
    before = lake.store(merge.extend_profile_history(lake, updates.where(~in_batch)), "customer_history_before")
    return merge.history_actions(before, merge.extend_profile_history(lake, updates.where(in_batch)))


def order_state_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store staged orders, merge the order change feed into them, read the table back."""
    m = models(spark, source_dir)
    lake = Lake.fresh(spark, "orders_merge")
    lake.store(m["stg_orders"], "stg_orders", refresh.LAYOUTS["stg_orders"])
    merge.merge_order_changes(lake, changes.accepted_events(_events(spark, source_dir)))
    return lake.table("stg_orders")


def fct_orders_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge order changes into stored staged orders, then rewrite only the changed fact partitions."""
    m = models(spark, source_dir)
    lake = Lake.fresh(spark, "fct_incremental")
    stored = {name: lake.store(m[name], name, refresh.LAYOUTS[name]) for name in ("stg_orders", "order_payments")}
    lake.store(marts.fct_orders(**stored), "fct_orders", refresh.LAYOUTS["fct_orders"])
    merge.merge_order_changes(lake, changes.accepted_events(_events(spark, source_dir)))
    merge.refresh_fact_partitions(lake)
    return lake.table("fct_orders")


def customer_updates_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store staged customers, merge the profile change feed into them, read the table back."""
    m = models(spark, source_dir)
    lake = Lake.fresh(spark, "customers_merge")
    lake.store(m["stg_customers"], "stg_customers", refresh.LAYOUTS["stg_customers"])
    return merge.merge_profile_changes(lake, read_table(spark, source_dir, "customer_updates"))


def customer_data_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store customers, their profile history and change log, erase deleted customers from all of them; shows the dimension."""
    m = models(spark, source_dir)
    updates = read_table(spark, source_dir, "customer_updates")
    lake = Lake.fresh(spark, "erasure")
    lake.store(read_table(spark, source_dir, "raw_customers"), "raw_customers")
    for name in ("stg_customers", "dim_customers"):
        lake.store(m[name], name, refresh.LAYOUTS[name])
    merge.extend_profile_history(lake, updates)
    erased = lake.store(erasure.erased_customers(updates), "erased_customers")
    erasure.erase(lake, erased)
    marked = lake.table("dim_customers").join(erased.withColumn("_erased", F.lit(True)), "customer_id", "left")
    return marked.withColumn("is_erased", F.col("_erased").isNotNull()).drop("_erased")


# --- streams ----------------------------------------------------------------

def _event_feed(spark: SparkSession, source_dir: str) -> str:
    apply_job_settings(spark)
    return feeds.single_file_glob(source_dir, "order_events")


def order_events_bronze_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the change feed into the bronze table; returns its committed contents."""
    source = _event_feed(spark, source_dir)
    folder = run_folder(spark, "bronze")
    feeds.run_bronze(spark, source, f"{folder}/events", f"{folder}/quarantine", f"{folder}/_checkpoints")
    return feeds.read_bronze(spark, f"{folder}/events")


def hourly_status_events_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    source = _event_feed(spark, source_dir)
    folder = run_folder(spark, "hourly")
    feeds.run_hourly_status(spark, source, f"{folder}/log", f"{folder}/_checkpoint")
    return feeds.hourly_status_counts(spark, f"{folder}/log")


def current_status_counts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    source = _event_feed(spark, source_dir)
    folder = run_folder(spark, "current")
    feeds.run_current_status(spark, source, f"{folder}/log", f"{folder}/_checkpoint")
    return feeds.current_status_counts(spark, f"{folder}/log")


# --- identity, dynamic pivot and models -------------------------------------

def customer_identity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    apply_job_settings(spark)
    return identity.customer_identity_resolution(
        read_table(spark, source_dir, "raw_customers"), read_table(spark, source_dir, "customer_updates"))


def customer_golden_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per person, over all customer ids that ever shared an e-mail address."""
    m = models(spark, source_dir)
    return identity.customer_golden_records(
        customer_identity_resolution(spark, source_dir), read_table(spark, source_dir, "raw_customers"),
        read_table(spark, source_dir, "customer_updates"), m["customer_orders"], m["customer_payments"])


def duplicate_customer_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    apply_job_settings(spark)
    return identity.duplicate_customer_pairs(read_table(spark, source_dir, "raw_customers"))


def order_payments_dynamic_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return intermediate.order_payments_dynamic_pivot(models(spark, source_dir)["stg_payments"])


def return_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open orders scored with the chance of ending returned."""
    return learning.return_risk_model(models(spark, source_dir)["fct_orders"])[2]


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.customer_segments(models(spark, source_dir)["dim_customers"])


def order_volume_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.order_volume_forecast(models(spark, source_dir)["fct_orders"])


# --- monitoring -------------------------------------------------------------

def payment_method_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.payment_method_drift(payments_with_customer(spark, source_dir))


def daily_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.daily_order_backlog(changes.accepted_events(_events(spark, source_dir)))


def orders_with_profile_at_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact with profiles from the stored history of the profile change feed."""
    return monitoring.orders_with_profile_at_order(models(spark, source_dir)["fct_orders"],
                                                   customer_snapshot_scd2(spark, source_dir))


def order_fact_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What merging the order change feed does to the order fact."""
    return monitoring.order_fact_changes(models(spark, source_dir)["fct_orders"], fct_orders_incremental(spark, source_dir))
