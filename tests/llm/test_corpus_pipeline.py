import shutil

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm.tables import stored


def test_stages_keep_columns_clean_documents_and_their_decisions(spark, sf_small, make_documents, sample_texts, tmp_path):
    shutil.copy(f"{sf_small}/benchmark.parquet", tmp_path / "benchmark.parquet")
    item = spark.read.parquet(str(tmp_path / "benchmark.parquet")).first().text
    own = {i: " ".join(f"word{i}x{k}" for k in range(60)) + "." for i in range(10**6, 10**6 + 12)}
    near = own[10**6 + 1].replace("x5 ", "y5 ")
    texts = {**sample_texts, **own, 2 * 10**6: near, 2 * 10**6 + 1: "Seen in a test: " + item + " " + "More own words here. " * 2,
             2 * 10**6 + 2: None, 2 * 10**6 + 3: "### ### ###"}
    docs = make_documents(texts).withColumn("component_id", F.lit("kept as it is"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stored(stage(spark, docs, str(tmp_path)), "stage-test")
        assert after.dtypes == docs.dtypes, name
        assert after.count() <= docs.count()
        docs = after
    left = {r.doc_id for r in docs.collect()}
    assert set(own) <= left
    assert not left & {2 * 10**6 + k for k in range(4)}
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r.doc_id for r in mixed.collect()} <= left
    assert mixed.columns == [*docs.columns, "copies"]


def test_stages_take_empty_tables(spark, sf_small, make_documents):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_documents({1: "x"}).limit(0), sf_small).count() == 0
