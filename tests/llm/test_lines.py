import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerlake.llm.lines import LineLedger, repeated_line_removal
from tests.llm.conftest import by_id
from tests.llm.test_words import LOWER


def expected(texts):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        out[i] = len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()
    return out


def test_all_sample_documents_match_a_direct_count(spark, sf_small, sample_texts):
    got = by_id(repeated_line_removal(spark, sf_small), "n_lines", "n_dropped", "kept_sha256")
    assert got == expected(sample_texts)


def test_only_the_first_document_keeps_a_shared_line(spark, make_documents):
    texts = {3: "A shared line\nown words of three", 1: "  a SHARED line\t\nshort", 2: "short\na shared line\na shared line",
             4: None, 5: "", 6: "éééééééééé", 7: "ÉÉÉÉÉÉÉÉÉÉ", 8: "ééééééééé", 9: "ééééééééé"}
    docs = make_documents(texts)
    got = by_id(LineLedger(spark).add(docs).clean(docs), "text", "n_lines", "n_dropped")
    assert got == {1: ("  a SHARED line\t\nshort", 2, 0), 2: ("short", 3, 2), 3: ("own words of three", 2, 1),
                   4: (None, 1, 0), 5: ("", 1, 0), 6: ("éééééééééé", 1, 0), 7: ("ÉÉÉÉÉÉÉÉÉÉ", 1, 0),
                   8: ("ééééééééé", 1, 0), 9: ("ééééééééé", 1, 0)}


def test_a_deleted_document_gives_its_lines_back(spark, make_documents):
    docs = make_documents({1: "the common line\nfirst", 2: "the common line\nsecond", 3: "the common line\nthird"})
    ledger = LineLedger(spark).add(docs)
    ledger.delete(spark.createDataFrame([(1,)], "doc_id long"))
    left = docs.where("doc_id > 1")
    assert by_id(ledger.clean(left), "text") == {2: ("the common line\nsecond",), 3: ("third",)}
    ledger.delete(spark.createDataFrame([(2,)], "doc_id long"))
    assert by_id(ledger.clean(docs.where("doc_id = 3")), "text") == {3: ("the common line\nthird",)}
    assert ledger.counts().count() == 0
    ledger.add(docs.where("doc_id = 1"))
    assert by_id(ledger.clean(docs.where("doc_id = 3")), "text") == {3: ("third",)}


def test_empty_tables_rows_without_ids_and_clashing_columns(spark, make_documents):
    docs = make_documents([(None, "the common line"), (5, "the common line"), (5, "the common line"), (6, "the common line")])
    docs = docs.withColumn("holder", F.lit("x")).withColumn("n_lines", F.lit("old")).withColumn("row", F.lit(1))
    out = LineLedger(spark).add(docs).clean(docs)
    assert sorted(((r.doc_id, r.text, r.n_lines, r.holder) for r in out.collect()), key=repr) == [
        (5, "the common line", 1, "x"), (5, "the common line", 1, "x"), (6, "", 1, "x"), (None, "the common line", 1, "x")]
    none = docs.limit(0)
    assert LineLedger(spark).add(none).clean(none).count() == 0
