"""Physical plans: pruned scans, pushed filters, no Python in the core jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["dim_customers", "fct_orders", "check_unique",
                                  "customer_rfm_scores", "status_distribution", "orders_quarantine",
                                  "customer_snapshot_scd2", "monthly_revenue_by_method"])
def test_core_jobs_stay_in_the_jvm(spark, sf_small, name):
    text = plan(getattr(jobs, name)(spark, sf_small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_payment_split_reads_only_needed_columns(spark, sf_small):
    text = plan(jobs.order_payments(spark, sf_small))
    assert "ReadSchema: struct<order_id:bigint,payment_method:string,amount:bigint>" in text


def test_filters_reach_the_scan(spark, sf_small):
    text = plan(jobs.stg_orders(spark, sf_small).where(F.col("order_date") == F.lit("2020-01-01").cast("date")))
    assert "PushedFilters: [IsNotNull(order_date), EqualTo(order_date" in text


def test_payments_are_aggregated_before_joining_orders(spark, sf_small):
    text = jobs.customer_payments(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.find("Join LeftOuter")
    assert join_at >= 0 and text.find("Aggregate [order_id", join_at) > join_at


ALL_PURE = """stg_customers stg_orders stg_payments payments_with_customer customer_orders customer_payments
order_payments dim_customers fct_orders fact_profile status_totals status_share status_sorted row_count_check
status_distribution check_unique check_not_null check_accepted_values check_relationships orders_quarantine
payments_quarantine raw_duplicate_report customer_email_issues orphan_payments unpaid_orders freshness_check
payment_total_reconciliation monthly_revenue_by_method status_by_month customer_cohort_retention ltv_by_cohort
customer_rfm_scores top_customers_by_ltv days_between_orders daily_orders_running_total return_rate_by_method
split_payment_orders payment_amount_histogram new_vs_returning_customers approx_distinct_customers_by_month
approx_amount_quantiles heavy_hitter_customers stratified_payment_sample late_events_report
order_status_transitions order_lifecycle_durations customer_identity_resolution duplicate_customer_pairs
order_payments_dynamic_pivot""".split()


@pytest.mark.parametrize("name", ALL_PURE)
def test_no_pair_products_or_python(spark, sf_small, name):
    text = plan(getattr(jobs, name)(spark, sf_small))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in text, node
