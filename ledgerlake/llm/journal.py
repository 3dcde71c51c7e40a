"""The list of a ledger's finished batches, kept beside them.

A batch writes its tables first and its entry last. What a stopped batch left has
no entry, so it is ignored, and the batch can simply be run again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession


class Journal:
    """Entries of the columns in ``schema``, one for each finished batch, in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), f"number int, {schema}"
        try:
            self.entries: list[Row] = spark.read.schema(self.schema).json(f"{self.folder}/journal").orderBy("number").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            self.entries = []

    def write(self, rows: DataFrame, purpose: str) -> str:
        """Store a table of an unfinished batch; returns its name, which no other batch has."""
        name = f"{purpose}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.folder}/{name}")
        return name

    def read(self, schema: str, *names: str) -> DataFrame:
        """The rows of stored tables together."""
        if not names:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.folder}/{name}" for name in names])

    def finish(self, *values) -> None:
        """Record a batch whose tables are all stored."""
        entry = self.spark.createDataFrame([(len(self.entries) + 1, *values)], self.schema)
        entry.coalesce(1).write.mode("append").json(f"{self.folder}/journal")
        self.entries += entry.collect()
