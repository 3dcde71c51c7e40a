import hashlib
import itertools
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.llm.fill_in_middle import SkipList, Transformation, middle_filling_texts, rearrange, unit_widths
from tests.llm.conftest import by_id


def units(text):
    return re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)


def expected(doc_id, text):
    """Units, form, characters of prefix and middle, and the output, by cutting a plain list."""
    text = text or ""
    parts, digest = units(text), hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(parts), "plain", None, None, text
    a, b = sorted((h1 % (len(parts) + 1), h2 % (len(parts) + 1)))
    prefix, middle, suffix = ("".join(p) for p in (parts[:a], parts[a:b], parts[b:]))
    if h4 % 100 < 20:
        return len(parts), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(parts), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@given(st.text("aZ[`{é漢😀́ \n0", max_size=60))
def test_units_are_runs_of_letters_and_single_characters(text):
    assert unit_widths(text).tolist() == [len(u) for u in units(text)]


@given(st.lists(st.integers(1, 9), max_size=900))
def test_every_rank_leads_to_its_character(widths):
    found = SkipList(np.array(widths, np.int64))
    assert [found.characters_before(k) for k in range(len(widths) + 1)] == [0, *itertools.accumulate(widths)]


def test_sample_documents_match_plain_cuts_and_are_rebuilt(spark, sf_small, sample_texts):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    want = {i: (*(e := expected(i, text))[:4], digest(e[4]), digest(text)) for i, text in sample_texts.items()}
    got = by_id(middle_filling_texts(spark, sf_small), "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
    assert got == want
    assert {form for _, form, *_ in got.values()} == {"plain", "psm", "spm"}


def test_odd_texts_are_rearranged_and_rebuilt(spark, make_documents):
    odd = [None, "", " ", "\n\n", "x", "é", "a<P>b", "<S", "<P", "P><M", "one\r\ntwo 3", "漢字 😀é", "word " * 100_000, "y" * 300_000]
    texts = {i * len(odd) + k: text for i in range(12) for k, text in enumerate(odd)}
    # Further columns with the names of results are ignored.
    docs = make_documents(texts).withColumn("form", F.lit("x")).withColumn("output", F.lit(None))
    out = rearrange(docs).withColumn("restored", Transformation().restored(F.col("form"), F.col("output")))
    got = by_id(out, "n_units", "form", "prefix_chars", "middle_chars", "output", "restored")
    assert got == {i: (*expected(i, text), text or "") for i, text in texts.items()}


def test_repeated_and_missing_ids_and_empty_tables(spark, make_documents):
    rows = rearrange(make_documents([(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (None, None)])).collect()
    assert len(rows) == 4 and len({r for r in rows if r.doc_id == 5}) == 1
    assert [r.n_units for r in rows if r.doc_id is None] == [7, 0]
    assert rearrange(make_documents({1: "x"}).limit(0)).count() == 0


def test_settings_change_forms_and_markers(spark, make_documents):
    how = Transformation(seed=7, changed=100, suffix_first=100, prefix="<|pre|>", suffix="<|suf|>", middle="<|mid|>")
    texts = {i: f"text {i} of <P> words" for i in range(30)}
    out = rearrange(make_documents(texts), how).withColumn("restored", how.restored(F.col("form"), F.col("output")))
    assert by_id(out, "form", "restored") == {i: ("spm", text) for i, text in texts.items()}
