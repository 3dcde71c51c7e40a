"""Distributed ranking: prefix sums over a sort order without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_root


def exclusive_prefix_sum(df: DataFrame, order: Column, weight: str, out: str, total_out: str,
                         num_partitions: int | None = None) -> DataFrame:
    """Add ``out``, the sum of ``weight`` over rows strictly before each row in ``order``,
    and ``total_out``, the sum over all rows.

    ``order`` must be unique per row (for example one row per distinct value).
    Rows are range-partitioned on ``order``; each partition sums locally with a
    window partitioned by the range partition, and the partitions' offsets come
    from a table with one row per partition, which is broadcast. No step puts
    all rows in one task. The range assignment is checkpointed so both uses
    see the same partitions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (df.withColumn("_order", order)
              .repartitionByRange(parts, F.col("_order"))
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    before = Window.partitionBy("_part").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(before), F.lit(0)))
    totals = ranged.groupBy("_part").agg(F.sum(weight).alias("_ptotal"))
    # One row per range partition: small by construction, so broadcasting it is safe.
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_ptotal").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.sum("_ptotal").over(Window.partitionBy()).alias(total_out),
    )
    return (local.join(F.broadcast(offsets), on="_part")
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .withColumn(total_out, F.col(total_out).cast("bigint"))
            .drop("_part", "_order", "_local", "_offset"))


def count_strictly_below(rows: DataFrame, value: str, descending: bool = False,
                         out: str = "below", total_out: str = "total") -> DataFrame:
    """For each row, the number of rows whose ``value`` is strictly smaller (or larger,
    when ``descending``), plus the total row count.

    Rows are counted per distinct value first, so a value shared by many rows
    becomes one row before ranking; the counts are joined back by value.
    """
    counts = rows.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    key = F.col(value)
    ranked = exclusive_prefix_sum(counts, -key if descending else key, "_n", out, total_out)
    return rows.join(ranked.drop("_n"), on=value, how="left")
