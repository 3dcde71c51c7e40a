"""Joins that split hot keys: a key holding a large share of one side is salted.

A key is hot when it holds at least ``hot_share`` of the left side's rows,
so there are at most 1 / hot_share hot keys and their table is safe to
broadcast. One pass with a frequent-items sketch finds them. A hot key's left rows are spread over ``s`` salt values, s being
about the key's share times the number of shuffle partitions, and its right
rows are repeated once per salt value; other keys keep a single salt. The
equi-join on (key, salt) then gives every left row exactly the matches it
would have had, while no task receives more than about one partition's
share of a hot key. Left outer, inner, semi and anti joins keep their
meaning, because each left row meets all right rows of its key exactly once.
Null keys match nothing, so their rows are spread over all salts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 0.001
# Items that the sketch tracks for each one it reports.
_TRACKED = 10


def hot_keys(left: DataFrame, key: str, hot_share: float = DEFAULT_HOT_SHARE,
             partitions: int | None = None) -> DataFrame:
    """(key, salts) for keys with about ``hot_share`` of the rows or more; at most 1 / hot_share rows."""
    parts = partitions or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most = max(1, int(1 / hot_share))
    found = left.agg(F.count(F.lit(1)).alias("_total"),
                     F.expr(f"approx_top_k(`{key}`, {most}, {_TRACKED * most})").alias("_top"))
    counts = found.select("_total", F.explode("_top").alias("_k")).select("_total", "_k.*").where("item IS NOT NULL")
    salts = F.least(F.lit(parts), F.greatest(F.lit(1), F.ceil(F.col("count") * parts / F.col("_total"))))
    return counts.where(F.col("count") >= F.greatest(F.lit(1), hot_share * F.col("_total"))).select(
        F.col("item").alias("_hot_key"), salts.cast("int").alias("_salts"))


def salted_join(left: DataFrame, right: DataFrame, key: str, how: str = "left",
                hot_share: float = DEFAULT_HOT_SHARE, partitions: int | None = None,
                counted: DataFrame | None = None) -> DataFrame:
    """``left.join(right, key, how)`` with hot left keys split over several tasks.

    Supported ``how``: inner, left, left_semi, left_anti. Output columns are
    those of the plain join. Hot keys are looked for in ``counted`` if given: the rows
    that ``left`` is made from, where computing ``left`` a second time would take long.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    found = hot_keys(left if counted is None else counted, key, hot_share, partitions)
    # At most 1 / hot_share rows: read once, so both sides see the same set.
    hot_rows = found.collect()
    hot = F.broadcast(left.sparkSession.createDataFrame(hot_rows, found.schema))
    left_keyed = left.join(hot, left[key] == hot["_hot_key"], "left")
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    parts = partitions or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts = F.when(F.col(key).isNull(), F.lit(parts)).otherwise(F.coalesce("_salts", F.lit(1)))
    left_salted = left_keyed.withColumn("_salt", F.pmod(row_hash, salts).cast("int")).drop("_hot_key", "_salts")
    right_keyed = right.join(hot, right[key] == hot["_hot_key"], "left")
    right_salted = right_keyed.withColumn(
        "_salt", F.explode(F.when(F.col("_salts").isNull(), F.array(F.lit(0)))
                           .otherwise(F.sequence(F.lit(0), F.col("_salts") - 1)))
    ).drop("_hot_key", "_salts")
    joined = left_salted.join(right_salted, on=[key, "_salt"], how=how).drop("_salt")
    return joined
