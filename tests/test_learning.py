"""Models: valid scores, held-out quality, one segment per customer, forecast of a known trend."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from ledgerlake.operators import learning
from ledgerlake.plans.models import build_models
from ledgerlake.sources.raw import RawTables


@pytest.fixture(scope="module")
def marts(spark, data_root):
    return build_models(RawTables.load(spark, f"{data_root}/sf0.01"))


def test_return_risk_scores_open_orders(marts):
    _, _, scored = learning.return_risk_model(marts["fct_orders"])
    probs = scored.collect()
    open_orders = marts["fct_orders"].where("status IN ('placed', 'shipped') AND order_id IS NOT NULL") \
        .select("order_id", "customer_id", "status").distinct().count()
    assert len(probs) == open_orders == len({(r.order_id, r.customer_id, r.status) for r in probs})
    assert all(0.0 <= r.return_probability <= 1.0 for r in probs)


def test_return_risk_scores_from_stored_features(marts):
    """Training reads the features many times, and scoring once more; none of them joins the tables again."""
    _, held_out, scored = learning.return_risk_model(marts["fct_orders"])
    for out in (held_out, scored):
        assert "Join" not in out._jdf.queryExecution().executedPlan().toString()


def test_segments_cover_each_customer_once(marts):
    seg = learning.customer_segments(marts["dim_customers"], k=5).collect()
    ids = [r.customer_id for r in seg]
    assert len(ids) == len(set(ids)) and {r.segment for r in seg} <= set(range(5))
    with_orders = marts["dim_customers"].where("most_recent_order IS NOT NULL").select("customer_id").distinct()
    assert len(ids) == with_orders.count()


def test_segments_do_not_depend_on_how_tables_are_joined(spark, data_root):
    """Large tables are joined by sorting, which allows no two readers of one join within a task."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dim = build_models(RawTables.load(spark, f"{data_root}/sf0.01"))["dim_customers"]
        with_orders = dim.where("most_recent_order IS NOT NULL").select("customer_id").distinct()
        assert learning.customer_segments(dim).count() == with_orders.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


FACT = ("order_id bigint, customer_id bigint, order_date date, status string, credit_card_amount decimal(28,2), "
        "coupon_amount decimal(28,2), bank_transfer_amount decimal(28,2), gift_card_amount decimal(28,2), amount decimal(28,2)")


def fact_rows(spark, orders):
    """Made-up orders of 2.00 each, from (id, customer, day of 2024)."""
    return spark.createDataFrame([(i, c, dt.date(2024, 1, 1) + dt.timedelta(days=day), "placed", None, None, None, None, Decimal(2))
                                  for i, c, day in orders], FACT)


def test_later_orders_do_not_change_the_features_of_an_order(spark):
    early, late = [(1, 7, 0), (2, 7, 5), (3, 7, 5)], [(4, 7, 6), (5, 7, 90)]
    before = {r.order_id: r for r in learning.order_features(fact_rows(spark, early)).collect()}
    after = {r.order_id: r for r in learning.order_features(fact_rows(spark, early + late)).collect()}
    assert {i: after[i] for i in before} == before
    assert before[1].log_customer_orders == 0 and before[2].log_customer_orders == before[3].log_customer_orders > 0


def test_days_without_orders_count_as_zero(spark):
    fact = fact_rows(spark, [(day, 1, day) for day in range(0, 140, 2)])
    out = learning.order_volume_forecast(fact, horizon_days=14).collect()
    assert abs(sum(r.n_orders_forecast for r in out) / len(out) - 0.5) < 0.05


def test_forecast_recovers_a_linear_trend(spark):
    # Made-up fact rows: 10 + day orders per day, each worth 2.00.
    start = dt.date(2024, 1, 1)
    data = [(i * 1000 + j, 1, start + dt.timedelta(days=i), "completed", None, None, None, None, Decimal(2))
            for i in range(56) for j in range(10 + i)]
    fact = spark.createDataFrame(data, "order_id bigint, customer_id bigint, order_date date, status string, "
                                       "credit_card_amount decimal(28,2), coupon_amount decimal(28,2), "
                                       "bank_transfer_amount decimal(28,2), gift_card_amount decimal(28,2), "
                                       "amount decimal(28,2)")
    out = learning.order_volume_forecast(fact, horizon_days=7).orderBy("forecast_date").collect()
    assert [r.forecast_date for r in out] == [start + dt.timedelta(days=56 + k) for k in range(7)]
    for k, r in enumerate(out):
        assert abs(r.n_orders_forecast - (66 + k)) < 1e-3
        assert abs(r.revenue_forecast - 2 * (66 + k)) < 1e-2


def test_return_risk_finds_a_planted_signal(spark):
    # Made-up orders: gift-card orders are mostly returned, card orders rarely.
    data = []
    for i in range(4000):
        gift = i % 2 == 0
        returned = (i % 10 < 8) if gift else (i % 20 == 1)
        status = "returned" if returned else ("completed" if i % 7 else "placed")
        amt = Decimal("20.00")
        data.append((i, i % 300, dt.date(2024, 1, 1), status, Decimal("0.00") if gift else amt,
                     Decimal("0.00"), Decimal("0.00"), amt if gift else Decimal("0.00"), amt))
    fact = spark.createDataFrame(data, "order_id bigint, customer_id bigint, order_date date, status string, "
                                       "credit_card_amount decimal(28,2), coupon_amount decimal(28,2), "
                                       "bank_transfer_amount decimal(28,2), gift_card_amount decimal(28,2), "
                                       "amount decimal(28,2)")
    _, held_out, _ = learning.return_risk_model(fact)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(held_out)
    # One binary signal at these rates caps the AUC near 0.88; no signal gives 0.5.
    assert auc > 0.75
