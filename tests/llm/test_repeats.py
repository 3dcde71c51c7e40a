"""Finding documents, passages and byte strings that repeat, each against a comparison of everything with everything."""

import hashlib
import pickle
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import decontaminate, repeated_bytes, sentence_spans, shingle_join
from ledgerlake.llm.graph import components
from tests.llm.conftest import by_id
from tests.llm.test_words import split

UPPER = str.maketrans({chr(c + 32): chr(c) for c in range(65, 91)})
ODD = {10**6: None, 10**6 + 1: "", 10**6 + 2: "two words", 10**6 + 3: "TWO  words", 10**6 + 4: " \n", 10**6 + 5: "x " * 3000}


def similar_classes(texts, width, percent):
    sets, held, label = {}, defaultdict(list), {}
    for i, text in sorted(texts.items()):
        words = split(text)
        grams = {tuple(words[k:k + width]) for k in range(max(len(words) - width + 1, bool(words)))}
        sets[i], label[i] = grams, i
        shared = Counter(j for g in grams for j in held[g])
        for j, n in shared.items():
            if 100 * n >= percent * (len(grams) + len(sets[j]) - n) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
        for g in grams:
            held[g].append(i)
    return {i: (len(sets[i]), label[i]) for i in texts}


def near_copies(rng, n=60):
    """Copies of one text, each with up to six words changed."""
    words = [f"w{rng.randrange(500)}" for _ in range(120)]
    out = {}
    for i in range(n):
        copy = list(words)
        for k in rng.sample(range(len(words)), rng.randrange(7)):
            copy[k] = f"new{i}x{k}"
        out[2 * 10**6 + i] = " ".join(copy)
    return out


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_similar_documents_match_all_pairs(spark, make_documents, sample_texts, width, percent):
    texts = {**sample_texts, **ODD, **near_copies(random.Random(percent))}
    got = shingle_join.classes(make_documents(texts), shingle_join.Similarity(width, percent))
    assert by_id(got, "n_shingles", "component_id") == similar_classes(texts, width, percent)


def test_similar_documents_with_shared_and_missing_ids(spark, make_documents):
    docs = make_documents([(3, "a b c d e f"), (3, "a b c d e f"), (5, "A b c d e f"), (None, "a b c d e f")])
    docs = docs.withColumn("size", F.lit("x")).withColumn("component_id", F.lit("y"))
    rows = shingle_join.classes(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(3, 3), (3, 3), (5, 3)]
    assert shingle_join.classes(docs.limit(0)).count() == 0


def test_components_of_long_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(1, 40)]
    star = [(100 + k, 99) for k in range(2, 30)]
    rows = components(spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {**{k: 1 for k in range(1, 41)}, 99: 99, **{100 + k: 99 for k in range(2, 30)}}


def without_repeated_bytes(texts, span):
    data = {i: (t or "").encode() for i, t in texts.items()}
    starts = Counter(d[k:k + span] for d in data.values() for k in range(len(d) - span + 1))
    out = {}
    for i, d in data.items():
        covered = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - span + 1):
            if starts[d[k:k + span]] > 1:
                covered[k:k + span] = True
        kept = bytes(b for b, c in zip(d, covered) if not c)
        out[i] = len(d), int(covered.sum()), int((np.diff(covered.astype(int)) == -1).sum()), hashlib.sha256(kept).hexdigest()
    return out


def test_repeated_bytes_match_a_direct_search(spark, make_documents, sample_texts):
    passage = sample_texts[max(sample_texts, key=lambda i: len(sample_texts[i]))][:700]
    texts = {i: t for i, t in sample_texts.items() if len(t) < 4000} | {
        **ODD, 1: "before " + passage + " after", 2: passage[150:] + "é", 3: "ü" + passage[:451], 4: passage[250:500], 5: "y" * 199}
    got = by_id(repeated_bytes.remove_repeated_bytes(make_documents(texts)), "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert got == without_repeated_bytes(texts, 200)


def test_repeated_bytes_of_empty_tables_and_rows_without_ids(spark, make_documents):
    docs = make_documents([(None, "z" * 500), (1, "ab" * 150)]).withColumn("start", F.lit(1)).withColumn("spans", F.lit(1))
    got = by_id(repeated_bytes.remove_repeated_bytes(docs), "n_bytes", "n_removed")
    assert got == {None: (500, 0), 1: (300, 300)}
    assert repeated_bytes.remove_repeated_bytes(docs.limit(0)).count() == 0


def test_the_first_document_keeps_a_repeated_passage(spark, make_documents):
    passage = "The quick fox jumps over it. Then the lazy dog sleeps on, all day long! Nobody minds."
    texts = {4: f"One own sentence here. {passage} And an own end.", 2: f"Some words before {passage}", 9: passage.upper(),
             1: "Short. Short. Short.", 5: None, 6: ""}
    got = by_id(sentence_spans.remove_repeats(make_documents(texts), least_words=10), "text", "n_removed")
    assert got[2] == (texts[2], 0) and got[1] == (texts[1], 0) and got[5] == (None, 0) and got[6] == ("", 0)
    assert got[4][0] == "One own sentence here. The quick fox jumps over it. And an own end."
    assert got[9][0] == ""
    assert sentence_spans.remove_repeats(make_documents(texts).limit(0)).count() == 0


def test_sample_documents_lose_long_passages_and_no_common_phrases(spark, sf_small, sample_texts):
    """Every fifty words in a row that an earlier document has, or the same one earlier, count as a repeated passage."""
    seen, repeated = set(), {}
    for i, text in sorted(sample_texts.items()):
        words = split(text)
        repeated[i] = set()
        for k in range(len(words) - 49):
            window = tuple(words[k:k + 50])
            repeated[i] |= set(range(k, k + 50)) if window in seen else set()
            seen.add(window)
    got = by_id(sentence_spans.repeated_passage_removal(spark, sf_small), "text", "n_removed")
    clean = [i for i in sample_texts if not repeated[i]]
    assert sum(got[i] == (sample_texts[i], 0) for i in clean) >= 0.95 * len(clean)
    lost = {i: len(split(sample_texts[i])) - len(split(got[i][0])) for i in sample_texts if repeated[i]}
    assert len(lost) > 5 and sum(lost[i] >= 0.5 * len(repeated[i]) for i in lost) >= 0.9 * len(lost)


def test_passages_of_odd_rows(make_documents):
    text = "one two three four five six seven eight nine ten. " * 4
    docs = make_documents([(None, text), (3, text), (3, text), (4, "x" * 10**6), (5, "word " * 200_000)]).withColumn("holder", F.lit("x")).withColumn("n_pieces", F.lit(None))
    rows = sentence_spans.remove_repeats(docs).collect()
    assert len(rows) == 5 and len({r for r in rows if r.doc_id == 3}) == 1
    assert {r.doc_id: r.text for r in rows}[4] == "x" * 10**6


def test_a_large_benchmark_has_a_small_index():
    rng = random.Random(4)
    # Made-up items of random letters, a million characters in all.
    items = decontaminate.Items([(i, "".join(rng.choices("abcdefgh ", k=500))) for i in range(2000)], 5)
    assert len(pickle.dumps(items)) < 25 * 10**6


@pytest.mark.parametrize("space", [" ", ""])
def test_passages_without_punctuation_or_spaces_are_found(make_documents, space):
    rng = random.Random(3)
    # Made-up texts: words of letters, or Chinese letters in a row.
    word = (lambda: "".join(rng.choices("abcdefgh", k=5))) if space else (lambda: chr(rng.randrange(0x4E00, 0x9FA0)))
    own = [space.join(word() for _ in range(60)) for _ in range(4)]
    passage, dull = space.join(word() for _ in range(80)), space.join([word(), word()] * 40)
    texts = {1: space.join([own[0], passage, own[1]]), 2: space.join([own[2], passage, own[3]]), 3: dull, 4: dull, 5: passage}
    got = by_id(sentence_spans.remove_repeats(make_documents(texts)), "text")
    assert got[1] == (texts[1],) and got[4] == ("",)
    assert got[2][0].startswith(own[2]) and got[2][0].endswith(own[3])
    # Pieces at the edges of a passage differ with what surrounds it, and stay.
    assert len(got[2][0]) < len(texts[2]) - len(passage) / 2 and len(got[5][0]) < len(passage) / 2


def test_benchmark_items_are_found_despite_edits_and_only_they(spark, sf_small, make_documents, sample_texts):
    benchmark = spark.read.parquet(f"{sf_small}/benchmark.parquet")
    items = {r.item_id: r.text for r in benchmark.collect()}
    exact = {(i, k) for i, t in sample_texts.items() for k, item in items.items() if item in t}
    rng, edited, wanted = random.Random(5), {}, set()
    for n, (k, item) in enumerate(items.items()):
        text = list(item.translate(UPPER) if n % 3 == 0 else item)
        for _ in range(len(text) // 50):
            text[rng.randrange(len(text))] = rng.choice("qxz")
        edited[10**6 + n] = f"é own words {''.join(text)} more"
        wanted.add((10**6 + n, k))
    found = decontaminate.find_items(make_documents({**sample_texts, **edited, 7 * 10**6: None, 7 * 10**6 + 1: ""}), benchmark, block_chars=2000)
    rows = found.collect()
    assert {(r.doc_id, r.item_id) for r in rows} == exact | wanted
    hit = next(r for r in rows if r.doc_id == 10**6 + 1)
    assert abs(hit.start - len("é own words ")) <= 2 and hit.edits <= len(items[1]) // 20
    assert decontaminate.find_items(make_documents(edited), benchmark.limit(0)).count() == 0


def test_parts_of_long_items_and_short_items_are_found(spark, make_documents):
    # Made-up benchmark items.
    question = "Which of the seven bridges over the old river was the first to carry a railway line?"
    answer = "It was the northern one, opened by the mayor in the spring after the great flood."
    benchmark = spark.createDataFrame([(1, f"{question} {answer}"), (2, "Name the red planet."), (3, "É 42")], "item_id long, text string")
    texts = {1: f"é Quiz night! {question} Nobody knew.", 2: f"He said: {answer[10:70]}", 3: "é So, name  the RED planet", 4: "Rename the red planet.",
             5: "name the red planets", 6: "Which of the seven bridges is it?", 7: "name the red", 8: "planet", 9: "It cost É 42", 10: "name the red ",
             11: "planet", 12: f"{question} {answer}"}
    found = {(r.doc_id, r.item_id): (r.start, r.end) for r in decontaminate.find_items(make_documents(texts).coalesce(1), benchmark).collect()}
    assert set(found) == {(1, 1), (2, 1), (3, 2), (9, 3), (12, 1)}
    start, end = found[1, 1]
    assert abs(start - texts[1].index("Which")) <= 3 and abs(end - texts[1].index(" Nobody")) <= 12
    assert texts[3][slice(*found[3, 2])] == "name  the RED planet"
    assert found[12, 1] == (0, len(texts[12]) - 1)
