"""Preparing a training corpus: from raw documents to a weighted mixture.

Each stage takes the documents that the stage before kept, and its decisions
take effect. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import decontaminate, lines, mixture, quality, shingle_join
from ledgerlake.llm.tables import read, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _keep(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Documents whose id is (``left_semi``) or isn't (``left_anti``) among ``ids``, all columns as they were."""
    listed = ids.select(F.col("doc_id").alias("listed id")).distinct()
    return docs.join(listed.hint("shuffle_hash"), docs["doc_id"] == listed["listed id"], how)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep. Those without an id can't be traced further and go."""
    return _keep(docs, quality.assess(docs).where("kept"), "left_semi")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has; those left without a word go."""
    cleaned = lines.LineLedger(spark).add(docs).clean(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*[F.col(f"`{c}`") for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones, at five words and a similarity of 0.8."""
    return _keep(docs, shingle_join.classes(docs).where("doc_id = component_id"), "left_semi")


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark, nor a part of a long one."""
    return _keep(docs, decontaminate.find_items(docs, read(spark, sf_dir, "benchmark")), "left_anti")


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the weighted mixture, and how often each is taken (``copies``)."""
    chosen = mixture.select(docs).select(F.col("doc_id").alias("listed id"), "copies").hint("shuffle_hash")
    kept = docs.drop("copies")
    return kept.join(chosen, kept["doc_id"] == chosen["listed id"]).drop("listed id")


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixture", source_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written to the shared folder and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
