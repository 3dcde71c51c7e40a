import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from ledgerlake.llm import sampled_suffixes, words
from ledgerlake.llm.cuckoo import CuckooFilter
from ledgerlake.llm.front_coding import common_prefix, encode, merge

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


@given(st.lists(st.none() | st.text("aAbBéß \n\t.", max_size=30), max_size=8))
def test_equal_words_and_only_they_have_equal_hashes(texts):
    hashes, offsets = words.word_hashes(pa.array(texts, pa.string()))
    expected = [split(t) for t in texts]
    assert np.diff(offsets).tolist() == [len(e) for e in expected]
    flat = [w for e in expected for w in e]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))


def test_words_over_block_edges_hash_like_short_texts():
    word = "x" * 700_000
    hashes, _ = words.word_hashes(pa.array([f"a {word} b", word, f"{word} {word}"]))
    assert len(set(hashes.tolist())) == 3
    assert hashes[1] == hashes[3] == hashes[4] == hashes[5]


def test_small_batches_keep_all_rows():
    batch = pa.record_batch({"text": ["a" * n for n in (10, 5000, 1, 70_000, 3)]})
    parts = list(words.small_batches([batch], 4_000))
    assert [t for p in parts for t in p["text"].to_pylist()] == batch["text"].to_pylist()
    assert len(parts) > 1


@given(st.lists(st.lists(st.binary(max_size=12), max_size=10).map(sorted), max_size=7))
def test_merged_runs_are_sorted_and_know_their_prefixes(runs):
    out = list(merge([encode(run) for run in runs]))
    texts = [text for _, text, _, _ in out]
    assert texts == sorted(t for run in runs for t in run)
    assert all(runs[run][place] == text for _, text, run, place in out)
    assert [n for n, *_ in out[1:]] == [common_prefix(a, b) for a, b in zip(texts, texts[1:])]


def test_cuckoo_filter_holds_its_keys_until_they_are_removed():
    keys = words.mix(np.arange(1, 50_001, dtype=np.uint64))
    held = CuckooFilter.for_keys(len(keys))
    held.add(keys)
    held = CuckooFilter.from_bytes(held.to_bytes())
    assert held.contains(keys).all()
    assert held.contains(words.mix(np.arange(60_000, 160_000, dtype=np.uint64))).mean() < 0.001
    held.remove(keys[:25_000])
    assert held.contains(keys[25_000:]).all()
    assert held.contains(keys[:25_000]).mean() < 0.001


def test_equal_windows_have_their_anchor_at_the_same_place():
    rng = np.random.default_rng(3)
    shared = rng.integers(97, 123, 900).astype(np.uint8)
    texts = [np.concatenate([rng.integers(97, 123, n).astype(np.uint8), shared]) for n in (50, 333)]

    def anchors(text):
        first, last, anchor, _ = sampled_suffixes.samples(text, 200)
        return np.repeat(anchor, last - first + 1)[-700:] - (len(text) - 900)

    assert (anchors(texts[0]) == anchors(texts[1])).all()
