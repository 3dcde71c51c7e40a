"""Approximate and sampling operators for very large order and payment history."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_start
from ledgerlake.functions.ranking import exclusive_prefix_sum

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Customers that the frequent-items sketch tracks.
HEAVY_HITTER_ITEMS = 20_000


def approx_distinct_customers_by_month(stg_orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ordering customers per order month (nulls ignored)."""
    dated = stg_orders.where(F.col("order_date").isNotNull())
    return dated.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def approx_amount_quantiles(stg_payments: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of non-null payment amounts, each an input value."""
    qs = list(quantiles)
    sketch = stg_payments.where(F.col("amount").isNotNull()).agg(
        F.percentile_approx("amount", qs, accuracy).alias("_values")
    )
    rows = sketch.select(F.posexplode(F.col("_values")).alias("_i", "amount"))
    q_of = F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1)
    return rows.where(F.col("amount").isNotNull()).select(
        q_of.alias("quantile"), F.col("amount").cast("decimal(18,2)").alias("amount")
    )


def heavy_hitter_customers(stg_orders: DataFrame, min_share: float = 0.01,
                           tracked: int = HEAVY_HITTER_ITEMS) -> DataFrame:
    """Customers with at least ``min_share`` of all orders, found in one pass with a frequent-items sketch.

    At most 1 / min_share customers can qualify. Counts are exact while no more
    than ``tracked`` customers have orders, and estimates beyond that.
    """
    found = stg_orders.where(F.col("customer_id").isNotNull()).agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(customer_id, {math.ceil(1 / min_share)}, {tracked})").alias("top"))
    return found.select("total", F.explode("top").alias("k")).select(
        F.col("k.item").alias("customer_id"), (F.col("k.count") / F.col("total")).alias("share")
    ).where(F.col("share") >= min_share)


def _unit_hash(seed: int, columns: Sequence[str]):
    """A reproducible uniform value in [0, 1) from a row's columns and a seed."""
    bits = float(2 ** 53)
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in columns]), F.lit(2 ** 53)) / F.lit(bits)


def stratified_sample(rows: DataFrame, stratum: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of round(n * fraction) rows from each stratum of n rows.

    Every row gets a hashed uniform value u. Rows with u above a per-stratum
    cut well past ``fraction`` (fraction plus six standard deviations) are
    dropped at once, so only about ``fraction`` of the data is ranked. Equal
    rows share their u, so a cut may leave too few; it is then widened. The
    remaining candidates are ranked by u within their stratum with a
    distributed prefix count, and the first round(n * fraction) are kept:
    a simple random sample without replacement of exact size.
    """
    cols = rows.columns
    counted = rows.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n"))
    sd = F.sqrt(F.lit(fraction * (1 - fraction)) / F.col("_n"))
    cuts = counted.select(
        F.col(stratum).alias("_stratum"), "_n",
        F.floor(F.col("_n") * F.lit(fraction) + F.lit(0.5)).cast("bigint").alias("_take"),
        (F.lit(fraction) + F.lit(6.0) * sd + F.lit(10.0) / F.col("_n")).alias("_cut"),
    )
    keyed = rows.withColumn("_u", _unit_hash(seed, cols)).withColumn("_tie", F.monotonically_increasing_id())
    # One row per stratum. Joined by shuffling, all rows of a stratum would meet in one task.
    within_reach = keyed.join(F.broadcast(cuts), keyed[stratum].eqNullSafe(cuts["_stratum"])).drop("_stratum")
    width = 1
    while True:
        candidates = within_reach.where(F.col("_u") < F.col("_cut") * width)
        enough = candidates.groupBy(stratum).agg(F.count(F.lit(1)).alias("_have"))
        short = cuts.join(enough, cuts["_stratum"].eqNullSafe(enough[stratum]), "left").where(
            F.coalesce("_have", F.lit(0)) < F.col("_take"))
        if short.isEmpty():
            break
        width *= 4
    ranked = exclusive_prefix_sum(
        candidates.withColumn("_one", F.lit(1)),
        F.struct(F.col(stratum).isNull(), F.col(stratum), F.col("_u"), F.col("_tie")),
        "_one", "_pos", "_all",
    )
    starts = ranked.groupBy(F.col(stratum).alias("_stratum")).agg(F.min("_pos").alias("_start"))
    within = ranked.join(F.broadcast(starts), ranked[stratum].eqNullSafe(starts["_stratum"]))
    return within.where(F.col("_pos") - F.col("_start") < F.col("_take")).select(*cols)


def stratified_payment_sample(stg_payments: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of payments drawn separately within each payment method."""
    return stratified_sample(stg_payments, "payment_method", fraction, seed)


def sample_size_bounds(n: int, fraction: float) -> tuple[float, float]:
    """Accepted sample sizes for a stratum of n rows: n*f -/+ (3 standard deviations + 1)."""
    spread = 3 * math.sqrt(n * fraction * (1 - fraction)) + 1
    return n * fraction - spread, n * fraction + spread
