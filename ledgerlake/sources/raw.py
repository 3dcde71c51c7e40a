"""Readers for the shop's raw tables stored as Parquet in a landing folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a landing folder of ``<name>.parquet`` files."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class RawTables:
    """The three raw inputs of the pipeline."""

    customers: DataFrame
    orders: DataFrame
    payments: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RawTables":
        return cls(
            customers=read_table(spark, folder, "raw_customers"),
            orders=read_table(spark, folder, "raw_orders"),
            payments=read_table(spark, folder, "raw_payments"),
        )

    def as_dict(self) -> dict[str, DataFrame]:
        return {"raw_customers": self.customers, "raw_orders": self.orders, "raw_payments": self.payments}
