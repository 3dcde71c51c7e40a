"""Mixing documents to target weights over a domain, language and source tree.

The token budget flows from the root down. At every node it is shared among
the children by weight, but no child gets more than its documents can supply
over the allowed epochs. What a child can't supply goes to its siblings first;
only what a whole branch lacks goes to that branch's own siblings. Each leaf
then takes whole passes over its documents, and a prefix of one more pass in
an order that the seed fixes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import read, stored

LEVELS = ("domain", "lang", "source")
# Weights among siblings, by path from the root; siblings that aren't named weigh 1.
WEIGHTS: dict[tuple[str, ...], float] = {
    ("long",): 3.0, ("short",): 1.0,
    ("long", "en"): 3.0, ("short", "en"): 3.0,
}
SHARE = 0.5
EPOCHS = 4
SEED = 17
LONG_TEXT_CHARS = 2_000
_SLICE_DOCS = 1_000
_WORD = r"[^\x20\x09-\x0D]+"


def text_domain(chars: int = LONG_TEXT_CHARS) -> Column:
    """Long-form or short-form text, the tree's first level where documents name no domain."""
    return F.when(F.length("text") >= chars, "long").otherwise("short")


def _measured(documents: DataFrame, domain: Column) -> DataFrame:
    """One row per id: its leaf and its words. Rows that share an id count as one document."""
    named = [F.coalesce(c.cast("string"), F.lit("unknown")).alias(level)
             for c, level in zip((domain, F.col("lang"), F.col("source")), LEVELS)]
    words = documents.select("doc_id", F.struct(*named).alias("leaf"),
                             F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("n"))
    return (words.groupBy("doc_id").agg(F.min("leaf").alias("leaf"), F.sum("n").alias("n_tokens"))
            .where("n_tokens > 0").select("doc_id", "leaf.*", "n_tokens"))


def allot(leaves: DataFrame, budget: Column, weights: Mapping[tuple[str, ...], float] = WEIGHTS,
          epochs: int = EPOCHS) -> DataFrame:
    """Each leaf's ``quota`` of tokens.

    ``leaves`` has a row per leaf, with the tree's levels and ``n_tokens``.
    Among siblings in order of supply per weight, a child is short if its
    supply is under its share of what the children before it left over.
    """
    supply = F.col("n_tokens") * F.lit(epochs)
    nodes = leaves.withColumn("quota", F.least(budget.cast("double"), F.sum(supply).over(Window.partitionBy())))
    for depth in range(1, len(LEVELS) + 1):
        path, parent = list(LEVELS[:depth]), list(LEVELS[:depth - 1])
        children = nodes.groupBy(*path).agg(F.sum(supply).cast("double").alias("supply"), F.first("quota").alias("have"))
        weight = F.lit(1.0)
        for names, value in weights.items():
            if len(names) == depth:
                here = [F.col(level) == name for level, name in zip(path, names)]
                weight = F.when(F.forall(F.array(*here), lambda x: x), F.lit(float(value))).otherwise(weight)
        siblings = Window.partitionBy(*parent).orderBy(F.col("supply") / F.col("weight"), *path)
        before = siblings.rowsBetween(Window.unboundedPreceding, -1)
        after = siblings.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        rate = (F.col("have") - F.coalesce(F.sum("supply").over(before), F.lit(0.0))) / F.sum("weight").over(after)
        children = (children.withColumn("weight", weight).withColumn("rate", rate)
                    .withColumn("short", F.col("supply") <= F.col("rate") * F.col("weight")))
        # All children that aren't short share at the rate of the first of them, which is the highest.
        common = F.max(F.when(~F.col("short"), F.col("rate"))).over(Window.partitionBy(*parent))
        children = children.withColumn(
            "quota", F.when(F.col("short"), F.col("supply")).otherwise(common * F.col("weight")))
        nodes = nodes.drop("quota").join(children.select(*path, "quota"), path)
    return nodes


def select(documents: DataFrame, weights: Mapping[tuple[str, ...], float] = WEIGHTS, share: float = SHARE,
           epochs: int = EPOCHS, seed: int = SEED, domain: Column | None = None) -> DataFrame:
    """The chosen documents: id, leaf, words, and in how many passes each is taken (``copies``).

    ``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``, and may have a ``domain``; the budget
    is ``share`` of all their words. A missing language or source is the leaf
    "unknown". Documents without words are never chosen. A leaf's last pass
    ends where its sum is closest to the quota.
    """
    if domain is None:
        domain = F.col("domain") if "domain" in documents.columns else text_domain()
    sized = stored(_measured(documents, domain), "document-sizes")
    leaf = list(LEVELS)
    leaves = sized.groupBy(*leaf).agg(F.sum("n_tokens").alias("n_tokens"), F.count(F.lit(1)).alias("n_docs"))
    total = leaves.agg(F.sum("n_tokens")).first()[0] or 0
    quotas = stored(
        allot(leaves, F.lit(share * total), weights, epochs)
        .withColumn("passes", F.floor(F.col("quota") / F.col("n_tokens") + 1e-9))
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("quota") - F.col("passes") * F.col("n_tokens")))
        .withColumn("slices", F.ceil(F.col("n_docs") / _SLICE_DOCS))
        .select(*leaf, "passes", "rest", "slices"), "leaf-quotas")
    # The order of the last pass; a leaf of any size is cut into slices of it that are summed apart.
    order = F.xxhash64("doc_id", "passes", F.lit(seed))
    placed = sized.join(quotas, leaf).withColumn("order", order).withColumn(
        "slice", F.floor((F.shiftrightunsigned("order", 11) / float(1 << 53)) * F.col("slices")))
    until = Window.partitionBy(*leaf).orderBy("slice")
    slices = (placed.groupBy(*leaf, "slice", "rest").agg(F.sum("n_tokens").alias("n"))
              .withColumn("until", F.sum("n").over(until)))
    edge = slices.where("until > rest").groupBy(*leaf).agg(
        F.min("slice").alias("edge"), F.min(F.col("until") - F.col("n")).alias("before"))
    placed = placed.join(edge, leaf, "left")
    within = Window.partitionBy(*leaf).orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    on_edge = (placed.where("slice = edge").withColumn("sum", F.col("before") + F.sum("n_tokens").over(within))
               .withColumn("extra", (F.col("sum") - F.col("n_tokens") / 2 <= F.col("rest")).cast("int")).drop("sum"))
    others = placed.where("edge IS NULL OR slice <> edge").withColumn(
        "extra", F.coalesce(F.col("slice") < F.col("edge"), F.lit(True)).cast("int"))
    return (others.unionByName(on_edge).withColumn("copies", (F.col("passes") + F.col("extra")).cast("int"))
            .where("copies > 0").select("doc_id", *leaf, "n_tokens", "copies"))


def weighted_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a training mixture, and how often each is taken."""
    return select(read(spark, folder, "documents"))
