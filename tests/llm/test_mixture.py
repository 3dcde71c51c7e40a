from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import mixture
from ledgerlake.llm.tables import read


def allotted(spark, leaves, budget, weights, epochs=1):
    rows = spark.createDataFrame([(*path, n) for path, n in leaves.items()], "domain string, lang string, source string, n_tokens long")
    got = mixture.allot(rows, F.lit(float(budget)), weights, epochs)
    return {(r.domain, r.lang, r.source): r.quota for r in got.collect()}


def test_a_shortage_goes_to_siblings_before_other_branches(spark):
    leaves = {("a", "en", "s1"): 10, ("a", "en", "s2"): 500, ("a", "de", "s1"): 500, ("b", "en", "s1"): 500}
    quotas = allotted(spark, leaves, 400, {("a",): 3.0, ("a", "en"): 2.0})
    assert quotas == pytest.approx({("a", "en", "s1"): 10, ("a", "en", "s2"): 190, ("a", "de", "s1"): 100, ("b", "en", "s1"): 100})
    leaves[("a", "en", "s2")] = leaves[("a", "de", "s1")] = 60
    quotas = allotted(spark, leaves, 400, {("a",): 3.0, ("a", "en"): 2.0})
    assert quotas == pytest.approx({("a", "en", "s1"): 10, ("a", "en", "s2"): 60, ("a", "de", "s1"): 60, ("b", "en", "s1"): 270})


def test_quotas_never_pass_what_the_epochs_supply(spark):
    quotas = allotted(spark, {("a", "en", "s"): 10, ("b", "en", "s"): 20}, 1000, {}, epochs=3)
    assert quotas == {("a", "en", "s"): 30, ("b", "en", "s"): 60}


def test_siblings_with_equal_supply_share_equally(spark):
    leaves = {("a", "en", source): 100 for source in ("s1", "s2", "s3")}
    assert allotted(spark, leaves, 150, {}, epochs=4) == pytest.approx(dict.fromkeys(leaves, 50))
    leaves[("a", "en", "s4")] = 5
    assert allotted(spark, leaves, 155, {}, epochs=1) == pytest.approx({**dict.fromkeys(leaves, 50), ("a", "en", "s4"): 5})


def test_leaves_meet_their_quotas_to_half_a_document(spark, sf_small):
    docs = read(spark, sf_small, "documents")
    chosen = mixture.select(docs, share=0.9, epochs=3)
    taken, largest = defaultdict(int), defaultdict(int)
    for r in chosen.collect():
        taken[r.domain, r.lang, r.source] += r.n_tokens * r.copies
        largest[r.domain, r.lang, r.source] = max(largest[r.domain, r.lang, r.source], r.n_tokens)
        assert 1 <= r.copies <= 3
    sizes = mixture._measured(docs, mixture.text_domain()).groupBy(*mixture.LEVELS).agg(F.sum("n_tokens").alias("n_tokens"))
    total = sizes.agg(F.sum("n_tokens")).first()[0]
    quotas = {(r.domain, r.lang, r.source): r.quota for r in mixture.allot(sizes, F.lit(0.9 * total), epochs=3).collect()}
    assert sum(quotas.values()) == pytest.approx(0.9 * total)
    everything = {(r.domain, r.lang, r.source): r.n for r in mixture._measured(docs, mixture.text_domain())
                  .groupBy(*mixture.LEVELS).agg(F.max("n_tokens").alias("n")).collect()}
    assert all(abs(taken[leaf] - quota) <= everything[leaf] / 2 + 1 for leaf, quota in quotas.items())


def test_the_seed_fixes_the_choice(spark, sf_small):
    docs = read(spark, sf_small, "documents")
    first, again, other = ({r.doc_id for r in mixture.select(docs, seed=s).collect()} for s in (1, 1, 2))
    assert first == again != other


def test_missing_values_repeated_ids_and_empty_tables(spark, make_documents):
    docs = make_documents([(1, "a b"), (1, "c d"), (None, "e f"), (2, None), (3, "")]).withColumn("lang", F.lit(None).cast("string"))
    rows = mixture.select(docs.withColumn("slice", F.lit("x")), share=1.0, epochs=1).collect()
    assert {(r.doc_id, r.lang, r.n_tokens, r.copies) for r in rows} == {(1, "unknown", 4, 1), (None, "unknown", 2, 1)}
    assert mixture.select(docs.limit(0)).count() == 0


def test_documents_that_name_their_domain_are_mixed_by_it(make_documents):
    docs = make_documents({i: "some words here" for i in range(40)}).withColumn("domain", F.when(F.col("doc_id") < 20, "web").when(F.col("doc_id") < 35, "books"))
    chosen = mixture.select(docs, weights={("web",): 1.0, ("books",): 3.0, ("unknown",): 0.0001}, share=0.5)
    taken = {r.domain: r.n for r in chosen.groupBy("domain").agg(F.sum("copies").alias("n")).collect()}
    assert taken["books"] == 3 * taken["web"]
