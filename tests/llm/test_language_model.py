import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.language_model import STRENGTH, score, text_scores
from tests.llm.conftest import by_id
from tests.llm.test_words import split

COLUMNS = "n_tokens", "n_known", "base_score", "score"


def tokens(text):
    return [*split(text), "\n"]  # the end can't be a word


def expected(texts, learned, order=2, strength=STRENGTH):
    """Known words, sum of the words' own log-probabilities, and the model's, by plain counting of all sequences."""
    counts = Counter()
    for i in learned:
        row = ["\t", *tokens(texts[i])]
        counts.update(tuple(row[max(0, k - n + 1):k + 1]) for k in range(len(row)) for n in range(1, order + 1) if k - n + 1 >= 0)
    words = {k[0]: n for k, n in counts.items() if len(k) == 1 and k != ("\t",)}
    total = sum(words.values()) + len(words) + 1
    out = {}
    for i, text in texts.items():
        row, base, model = ["\t", *tokens(text)], 0.0, 0.0
        for k in range(1, len(row)):
            weight = (words.get(row[k], 0) + 1) / total
            base += math.log10(weight)
            for n in range(2, order + 1):
                state = tuple(row[max(0, k - n + 1):k])
                weight = (counts[(*state, row[k])] + strength * weight) / (counts[state] + strength)
            model += math.log10(weight)
        out[i] = len(row) - 1, sum(w in words for w in row[1:]), base, model
    return out, sum(words.values())


def test_sample_documents_match_plain_counts_and_context_helps(spark, sf_small, sample_texts):
    rows = text_scores(spark, sf_small).collect()
    assert len(rows) == len(sample_texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in rows)
    want, train_tokens = expected(sample_texts, [r.doc_id for r in rows if not r.held_out])
    for r in rows:
        assert (r.n_tokens, r.n_known, r.train_tokens) == (*want[r.doc_id][:2], train_tokens)
        assert (r.base_score, r.score) == pytest.approx(want[r.doc_id][2:], rel=1e-9)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_states_of_several_words(spark, make_documents):
    texts = {1: "a b a b c a b", 2: "a b c", 3: "b", 4: "", 5: "c never a b c"}
    got = by_id(score(make_documents(texts), F.col("doc_id") < 4, order=4, strength=2.0), *COLUMNS)
    want, _ = expected(texts, [1, 2, 3], 4, 2.0)
    assert all(got[i] == pytest.approx(want[i]) for i in texts)


def test_probabilities_after_any_word_sum_to_one(spark, make_documents):
    learned = {i: "a b a b c a b" for i in range(4)} | {9: "c c"}
    # All continuations of "a": known words, the end, and one unknown word for everything else.
    texts = learned | {100: "a a", 101: "a b", 102: "a c", 103: "a unknown", 104: "a"}
    got = by_id(score(make_documents(texts), F.col("doc_id") < 100), "score")
    want, _ = expected(texts, learned)
    assert all(got[i][0] == pytest.approx(want[i][3]) for i in texts)
    counts, total = {"a": 12, "b": 12, "c": 6, "\n": 5}, 35 + 4 + 1
    own = {w: (n + 1) / total for w, n in counts.items()} | {"unknown": 1 / total}
    assert sum(own.values()) == pytest.approx(1)
    after_a = {w: ((12 if w == "b" else 0) + STRENGTH * p) / (12 + STRENGTH) for w, p in own.items()}
    assert sum(after_a.values()) == pytest.approx(1)


def test_odd_rows(spark, make_documents):
    long = "one two three " * 300_000
    docs = make_documents([(1, None), (2, ""), (3, " \n "), (None, "word"), (3, " "), (4, long), (5, "word"), (5, "word")])
    docs = docs.withColumn("learned", F.lit("x")).withColumn("batch", F.lit(1)).withColumn("score", F.lit(None))
    rows = score(docs, F.col("doc_id") != 4).collect()
    assert len(rows) == 8 and {r.train_tokens for r in rows} == {8}
    assert {r.n_tokens for r in rows if r.doc_id in (1, 2, 3)} == {1}
    assert [r.learned for r in rows if r.doc_id is None] == [False]
    assert next(r for r in rows if r.doc_id == 4).n_tokens == 900_001
    assert len({r for r in rows if r.doc_id == 5}) == 1
    assert score(docs.limit(0), F.lit(True)).count() == 0


def test_nothing_learned(spark, make_documents):
    rows = by_id(score(make_documents({1: "a b"}), F.lit(False)), *COLUMNS)
    assert rows == {1: (3, 0, 0.0, 0.0)}


def test_many_batches_give_the_scores_of_one(spark, make_documents, sample_texts):
    docs = make_documents(sample_texts)
    one = by_id(score(docs.coalesce(1), F.lit(True)), *COLUMNS)
    many = by_id(score(docs.repartition(40), F.lit(True)), *COLUMNS)
    assert all(many[i] == pytest.approx(one[i]) for i in sample_texts)
