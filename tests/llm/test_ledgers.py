"""Ledgers that another process opens again, after runs that ended or stopped."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import lines, secret_scan
from ledgerlake.llm.journal import Journal
from ledgerlake.llm.lines import LineLedger
from ledgerlake.llm.secret_scan import ContentLedger
from tests.llm.conftest import by_id


class Stop(Exception):
    """Stands for a lost process."""


def stopping_at(write, call):
    calls = []

    def stopped(*args):
        calls.append(1)
        if len(calls) == call:
            raise Stop
        return write(*args)
    return stopped


def test_a_document_added_by_one_ledger_is_deleted_by_the_next(spark, make_documents, tmp_path):
    docs = make_documents({1: "the common line\nfirst", 2: "the common line\nsecond"})
    LineLedger(spark, str(tmp_path)).add(docs)
    again = LineLedger(spark, str(tmp_path))
    assert by_id(again.clean(docs), "n_dropped") == {1: (0,), 2: (1,)}
    again.delete(docs.where("doc_id = 1").select("doc_id"))
    assert by_id(LineLedger(spark, str(tmp_path)).clean(docs.where("doc_id = 2")), "n_dropped") == {2: (0,)}


@pytest.mark.parametrize("call", [1, 2, 3])
def test_a_stopped_deletion_is_ignored_and_run_again(spark, make_documents, tmp_path, monkeypatch, call):
    docs = make_documents({1: "the common line\nfirst", 2: "the common line\nsecond"})
    LineLedger(spark, str(tmp_path)).add(docs)
    first, second = docs.where("doc_id = 1").select("doc_id"), docs.where("doc_id = 2")
    with monkeypatch.context() as patched, pytest.raises(Stop):
        patched.setattr(Journal, "write", stopping_at(Journal.write, call + 1))
        patched.setattr(Journal, "finish", stopping_at(Journal.finish, 1))
        LineLedger(spark, str(tmp_path)).delete(first)
    again = LineLedger(spark, str(tmp_path))
    assert again.step == 1 and by_id(again.clean(second), "n_dropped") == {2: (1,)}
    assert by_id(again.delete(first).clean(second), "n_dropped") == {2: (0,)}


def test_many_groups_of_filters_and_outgrown_ones_give_the_same_lines(spark, make_documents, monkeypatch):
    docs = make_documents({i: "\n".join(f"shared line number {k}" for k in range(i, 3000, 7)) for i in range(14)})
    want = by_id(LineLedger(spark).add(docs).clean(docs), "n_dropped")
    monkeypatch.setattr(lines, "KEYS_PER_SHARD", 300)
    monkeypatch.setattr(lines, "BROADCAST_BYTES", 3000)
    ledger = LineLedger(spark).add(docs.where("doc_id < 8")).add(docs.where("doc_id >= 8"))
    assert ledger.shards > 1 and by_id(ledger.clean(docs), "n_dropped") == want
    # Filters made for few keys are built anew when they overflow.
    monkeypatch.setattr(lines, "KEYS_PER_SHARD", 500_000)
    small = LineLedger(spark).add(docs.where("doc_id IN (0, 7)").withColumn("text", F.substring_index("text", "\n", 3)))
    assert by_id(small.add(docs.where("doc_id NOT IN (0, 7)")).add(docs.where("doc_id IN (0, 7)")).clean(docs), "n_dropped") == want


def test_the_next_scan_skips_known_contents(spark, tmp_path, monkeypatch):
    # Made-up credentials.
    versions = spark.createDataFrame([("a", "token=abcdef"), ("b", "token=abcdef"), ("c", "nothing")], "path string, text string")
    with monkeypatch.context() as patched, pytest.raises(Stop):
        patched.setattr(Journal, "write", stopping_at(Journal.write, 2))
        ContentLedger(spark, str(tmp_path)).update(versions)
    assert ContentLedger(spark, str(tmp_path)).findings().count() == 0
    ContentLedger(spark, str(tmp_path)).update(versions)
    scanned = []
    scan = secret_scan.scan
    monkeypatch.setattr(secret_scan, "scan", lambda texts, rules: scanned.append(texts.count()) or scan(texts, rules))
    again = ContentLedger(spark, str(tmp_path))
    more = spark.createDataFrame([("a", "token=abcdef"), ("d", "token=ghijkl " * 50_000)], "path string, text string").withColumn("content", F.lit(1))
    report = {r.path: len(r.findings or []) for r in again.report(again.update(more)).collect()}
    assert scanned == [1] and report == {"a": 1, "d": 50_000}
    assert again.report(again.update(more.limit(0))).count() == 0
