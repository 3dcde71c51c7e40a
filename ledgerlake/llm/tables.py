"""Reading documents, and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import run_folder


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to the shared folder and read back.

    The files outlive a lost executor, and later steps start from them
    instead of computing the rows again.
    """
    spark = rows.sparkSession
    path = run_folder(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
