import hashlib
import os
import re
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from ledgerlake.llm import token_alignment
from tests.llm.conftest import by_id

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def models():
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{FOLDER}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


@pytest.fixture(scope="module")
def plain(models):
    """Groups of a text as pairs of lists of ids, from whole texts and the tokens' own bytes."""
    first = tokenizers.Tokenizer.from_str(models[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=models[1])
    byte_of = token_alignment._byte_of_character()

    def piece_bytes(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", name) else name.replace("▁", " ").encode()

    def groups(text):
        if not text:
            return []
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, piece_bytes(i)) for i in second.encode(text)]
        if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
            return []
        out, at_a, at_b = [([], [])], 0, 0
        while a or b:
            if at_a <= at_b:
                at_a += len(a[0][1])
                out[-1][0].append(a.pop(0)[0])
            else:
                at_b += len(b[0][1])
                out[-1][1].append(b.pop(0)[0])
            if at_a == at_b:
                out.append(([], []))
        return out[:-1]
    return groups


def written(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


ODD = [None, "", " ", "  ", "\n", "a", " a", "a  b   c", "x\n y \n\n z ", "tab\t and\r\n line", "é", "漢字かな交じり文 と 空白", "😀👍🏽 a👩‍👩‍👧b ",
       "▁", "a ▁b c", "a▁", "<s> <|endoftext|> </s> <0x41>", "1234567890 3.14", "it's we'll  ", "a  b　 c", "é ﻿x",
       "don’t stop", "\x00\x01 \x1c a", "ﬁ Å ½", "()!! ?? ...", "x" * 3000, "αβγ δεζ. Привет, мир", "༺\U00010348 \U0010ffff!"]


def test_odd_texts_give_the_groups_of_whole_texts(spark, make_documents, models, plain):
    texts = dict(enumerate(ODD)) | {100: " ".join(t for t in ODD if t and "▁" not in t)}
    docs = make_documents(texts).withColumn("groups", F.lit("ignored")).withColumn("links", F.lit(1))
    got = by_id(token_alignment.align(docs, *models), "n_first", "n_second", "n_groups", "groups")
    for i, text in texts.items():
        want = plain(text)
        assert got[i] == (sum(len(a) for a, _ in want), sum(len(b) for _, b in want), len(want), written(want)), text


def test_sample_documents_and_their_counts_match_plain_counting(spark, sf_small, sample_texts, plain):
    groups = {i: plain(text) for i, text in sample_texts.items()}
    counts = Counter((a[-1], b[-1]) for found in groups.values() for a, b in found)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    got = by_id(token_alignment.aligned_tokens(spark, sf_small), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    for i, found in groups.items():
        links = [(a[-1], b[-1]) for a, b in found]
        assert got[i] == (sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(links),
                          sum(counts[k] == most[k[1]] for k in links), sum(counts[k] for k in links),
                          hashlib.sha256(written(found).encode()).hexdigest() if found else "")


def test_long_texts_repeated_ids_and_empty_tables(spark, make_documents, models, plain):
    long = "One two, three. " * 60_000
    docs = make_documents([(1, long), (1, long), (None, "a b"), (2, None)])
    aligned = token_alignment.align(docs, *models)
    counted = token_alignment.with_link_counts(aligned, token_alignment.link_counts(aligned, 32_000)).collect()
    assert len(counted) == 4
    assert len({r for r in counted if r.doc_id == 1}) == 1
    assert next(r.n_first for r in counted if r.doc_id == 1) > 240_000
    none = token_alignment.align(docs.limit(0), *models)
    assert token_alignment.with_link_counts(none, token_alignment.link_counts(none, 32_000)).count() == 0
