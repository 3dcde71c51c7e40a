"""Models over the marts: return risk, customer segments and an order volume forecast.

Features are built with DataFrame expressions and the models are Spark ML
estimators, so training and scoring run distributed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import date_literal
from ledgerlake.operators.analytics import distinct_customers
from ledgerlake.session import checkpoint_root
from ledgerlake.settings import PAYMENT_METHODS, RETURN_STATUSES

OPEN_STATUSES = ("placed", "shipped")
CLOSED_STATUSES = ("completed", *RETURN_STATUSES)


def earlier_history(fct_orders: DataFrame) -> DataFrame:
    """Orders and value of each customer before each of their order dates.

    Orders are summed per customer and day first, so a customer has no more
    rows than the calendar has days.
    """
    days = fct_orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL").groupBy("customer_id", "order_date").agg(
        F.countDistinct("order_id").alias("_n"), F.sum("amount").alias("_amount"))
    before = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    return days.select("customer_id", "order_date", F.sum("_n").over(before).alias("number_of_orders"),
                       F.sum("_amount").over(before).alias("customer_lifetime_value"))


def order_features(fct_orders: DataFrame) -> DataFrame:
    """One row per distinct (order_id, customer_id, status): payment mix, amount, earlier history.

    A repeated order record with another status is a row of its own, so each
    open record is scored. The history counts only orders of earlier days.
    """
    orders = fct_orders.where(F.col("order_id").isNotNull()).groupBy("order_id", "customer_id", "status").agg(
        F.max("amount").alias("amount"), F.min("order_date").alias("order_date"),
        *[F.max(f"{m}_amount").alias(f"{m}_amount") for m in PAYMENT_METHODS],
    )
    total = F.greatest(F.col("amount").cast("double"), F.lit(0.01))
    return orders.join(earlier_history(fct_orders), on=["customer_id", "order_date"], how="left").select(
        "order_id", "customer_id", "status",
        F.log1p(F.greatest(F.col("amount").cast("double"), F.lit(0.0))).alias("log_amount"),
        *[(F.greatest(F.col(f"{m}_amount").cast("double"), F.lit(0.0)) / total).alias(f"{m}_share")
          for m in PAYMENT_METHODS],
        F.log1p(F.coalesce(F.col("number_of_orders"), F.lit(0)).cast("double")).alias("log_customer_orders"),
        F.log1p(F.greatest(F.coalesce(F.col("customer_lifetime_value"), F.lit(0)).cast("double"),
                           F.lit(0.0))).alias("log_customer_value"),
    )


FEATURES = ("log_amount", *[f"{m}_share" for m in PAYMENT_METHODS], "log_customer_orders",
            "log_customer_value")


def return_risk_model(fct_orders: DataFrame, seed: int = 7):
    """Train a logistic regression on closed orders (returned or return pending = 1).

    Returns (fitted pipeline, held-out test rows with predictions, scored open orders).
    Training and scoring read the features several times, so they are computed once and stored.
    """
    checkpoint_root(fct_orders.sparkSession)
    feats = order_features(fct_orders).where(F.col("status").isin([*CLOSED_STATUSES, *OPEN_STATUSES])).checkpoint()
    labelled = feats.where(F.col("status").isin(list(CLOSED_STATUSES))).withColumn(
        "label", F.col("status").isin(list(RETURN_STATUSES)).cast("double"))
    train, test = labelled.randomSplit([0.8, 0.2], seed=seed)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    open_orders = feats.where(F.col("status").isin(list(OPEN_STATUSES)))
    scored = model.transform(open_orders).select(
        "order_id", "customer_id", "status",
        vector_to_array(F.col("probability"))[1].alias("return_probability"))
    return model, model.transform(test), scored


def customer_segments(dim_customers: DataFrame, k: int = 5, as_of: dt.date | str = dt.date(2025, 1, 1),
                      seed: int = 11) -> DataFrame:
    """Cluster customers with orders into ``k`` segments by recency, frequency and value.

    Features are log-scaled and standardized; k-means runs distributed. It
    reads its input several times, twice at once within a task, which sorted
    joins do not stand. So the features are computed once and stored.
    """
    base = distinct_customers(dim_customers).where(F.col("most_recent_order").isNotNull()).select(
        "customer_id",
        F.datediff(date_literal(as_of), F.col("most_recent_order")).alias("recency_days"),
        F.col("number_of_orders").alias("frequency"),
        F.coalesce(F.col("customer_lifetime_value"), F.lit(0).cast("decimal(28,2)")).alias("monetary"),
    )
    feats = base.select(
        "*",
        F.log1p(F.greatest(F.col("recency_days").cast("double"), F.lit(0.0))).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("_m"),
    )
    checkpoint_root(dim_customers.sparkSession)
    feats = feats.checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select("customer_id", "segment", "recency_days", "frequency", "monetary")


def daily_series(fct_orders: DataFrame) -> DataFrame:
    """Orders and revenue of every day from the first to the last order date, with a day index and weekday."""
    daily = fct_orders.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.count(F.lit(1)).cast("double").alias("n_orders"), F.sum("amount").cast("double").alias("revenue"))
    days = daily.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("order_date"))
    daily = days.join(daily, "order_date", "left").fillna(0.0, ["n_orders", "revenue"])
    return daily.withColumn("day_index", F.unix_date("order_date").cast("double")).withColumn(
        "weekday", F.dayofweek("order_date").cast("double"))


def order_volume_forecast(fct_orders: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast daily orders and revenue for ``horizon_days`` after the last order date.

    A linear trend plus weekday effects, fitted on the daily series (one row
    per calendar day, so the model input is bounded by the calendar).
    """
    series = daily_series(fct_orders)
    stages = [
        OneHotEncoder(inputCols=["weekday"], outputCols=["weekday_vec"]),
        VectorAssembler(inputCols=["day_index", "weekday_vec"], outputCol="features"),
        *[LinearRegression(featuresCol="features", labelCol=target, predictionCol=f"{target}_forecast")
          for target in ("n_orders", "revenue")],
    ]
    model = Pipeline(stages=stages).fit(series)
    last = series.agg(F.max("order_date").alias("_last"))
    future = last.select(F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon_days)))
                         .alias("order_date"))
    future = future.withColumn("day_index", F.unix_date("order_date").cast("double")).withColumn(
        "weekday", F.dayofweek("order_date").cast("double"))
    out = model.transform(future)
    return out.select(
        F.col("order_date").alias("forecast_date"),
        F.greatest(F.col("n_orders_forecast"), F.lit(0.0)).alias("n_orders_forecast"),
        F.greatest(F.col("revenue_forecast"), F.lit(0.0)).alias("revenue_forecast"),
    )
