"""Removing passages that repeat across documents, by runs of consecutive sentences.

A text is cut after sentence ends, line ends and the commas, semicolons and
colons between clauses, so that a passage copied into the middle of a sentence
still shares whole pieces with its source. Pieces of many words are cut further,
at places that depend only on the words around them, so a passage inside one is
cut alike wherever it stands. In scripts without spaces, every two letters count
as a word. From every piece, the shortest run
of at least two pieces and thirty words is hashed. Where a run occurs more than
once, all its occurrences but the first lose their sentences. The first one is
that in the document with the smallest id, and there the earliest.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import read, stored

LEAST_PIECES = 2
# Shorter runs are often common phrases. A repeated passage of fifty words nearly always holds a whole run of this length.
LEAST_WORDS = 30
# Pieces of more words are cut, before the word with the least hash of every so many in a row.
LONG_PIECE = 20
_WINDOW = 10
_CUT = re.compile(rb"[.!?,;:|]\s+|\n\s*")
# Letters of scripts without spaces: Thai and Lao, Burmese and Khmer, Chinese and Japanese.
_LETTER = (rb"(?:\xe0[\xb8-\xbb][\x80-\xbf]|\xe1[\x80-\x82\x9e\x9f][\x80-\xbf]|[\xe3-\xe9][\x80-\xbf]{2}"
           rb"|\xf0[\xa0-\xb3][\x80-\xbf]{2})")
_UNSPACED = re.compile(_LETTER)
_UNIT = re.compile(_LETTER + rb"|(?:(?!" + _LETTER + rb")\S)+")
_WORD = re.compile(_LETTER + rb"{1,2}|(?:(?!" + _LETTER + rb")\S)+")
_KEYS = ["run_high", "run_low"]


def _places_to_cut(piece: bytes) -> list[int]:
    """Where a lower-cased piece of many words is cut. Of equal hashes, the last one counts."""
    units = list(_UNIT.finditer(piece))
    if len(units) <= LONG_PIECE:
        return []
    keys = [(crc32(m[0]) << 32) - k for k, m in enumerate(units)]
    least = {-min(keys[k:k + _WINDOW]) & 0xFFFFFFFF for k in range(len(keys) - _WINDOW + 1)}
    return [units[k].start() for k in sorted(least - {0})]


def pieces(text: bytes) -> tuple[list[int], list[list[bytes]]]:
    """The offsets of the pieces' edges, and each piece's lower-cased words."""
    edges = sorted({0, len(text), *(m.end() for m in _CUT.finditer(text))})
    lower = text.lower()
    split = _WORD.findall if not text.isascii() and _UNSPACED.search(text) else bytes.split
    words, cuts = [], []
    for a, b in zip(edges, edges[1:]):
        piece = lower[a:b]
        own = split(piece)
        places = _places_to_cut(piece) if len(own) > LONG_PIECE or split is not bytes.split else ()
        if places:
            cuts += [a + k for k in places]
            words += [split(piece[i:j]) for i, j in zip([0, *places], [*places, len(piece)])]
        else:
            words.append(own)
    return sorted(edges + cuts) if cuts else edges, words


def runs(words: list[list[bytes]], least_words: int = LEAST_WORDS) -> Iterator[tuple[int, int, bytes]]:
    """First piece, end and digest of the shortest long enough run from each piece."""
    lengths = np.cumsum([0, *map(len, words)])
    ends = np.maximum(np.searchsorted(lengths, lengths[:-1] + least_words), np.arange(len(words)) + LEAST_PIECES)
    joined = [b" ".join(w) for w in words]
    for start, end in enumerate(ends.tolist()):
        if end > len(words):
            return
        yield start, end, hashlib.blake2b(b" ".join(joined[start:end]), digest_size=16).digest()


def _references(least_words: int):
    """The distinct runs of each document."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, holders = [], []
            for holder, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if holder is not None and text.is_valid:
                    own = {digest for _, _, digest in runs(pieces(text.as_py().encode())[1], least_words)}
                    digests.extend(own)
                    holders.extend([holder] * len(own))
            pairs = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(holders, pa.int64())],
                                             names=[*_KEYS, "holder"])
    return extract


def without_repeats(text: bytes, elsewhere: set[bytes], least_words: int = LEAST_WORDS) -> tuple[bytes, int, int]:
    """``text`` without runs that are ``elsewhere`` or earlier in it; how many pieces it had and lost."""
    edges, words = pieces(text)
    drop, seen = np.zeros(len(words), bool), set(elsewhere)
    for start, end, digest in runs(words, least_words):
        if digest in seen:
            drop[start:end] = True
        seen.add(digest)
    return b"".join(text[edges[k]:edges[k + 1]] for k in np.flatnonzero(~drop)), len(words), int(drop.sum())


def _rewrite(least_words: int):
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for text, repeated in zip(batch.column("text"), batch.column("repeated")):
                elsewhere = {np.array([r["run_high"], r["run_low"]], np.int64).tobytes() for r in repeated.as_py() or ()}
                kept, n, lost = without_repeats((text.as_py() or "").encode(), elsewhere, least_words)
                texts.append(kept.decode() if text.is_valid else None)
                before.append(n)
                dropped.append(lost)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(before, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.string())],
                names=["doc_id", "n_pieces", "n_removed", "text"])
    return rewrite


def remove_repeats(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``n_removed`` and the remaining ``text``, one row per row of ``documents``.

    Repeated runs have at least ``least_words``. A null text stays null. Rows without an id lose only what they repeat
    themselves. Rows that share an id count as one document.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    held = stored(texts.mapInArrow(_references(least_words), "run_high long, run_low long, holder long"), "passage-runs")
    shared = stored(held.groupBy(*_KEYS).agg(F.min("holder").alias("first"), F.max("holder").alias("last"))
                    .where("first < last").drop("last"), "repeated-runs")
    lost = (held.join(shared.hint("shuffle_hash"), _KEYS).where("holder > first")
            .groupBy("holder").agg(F.collect_set(F.struct(*_KEYS)).alias("repeated")))
    joined = texts.join(lost.hint("shuffle_hash").withColumnRenamed("holder", "doc_id"), "doc_id", "left")
    return joined.mapInArrow(_rewrite(least_words), "doc_id long, n_pieces long, n_removed long, text string")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document, or an earlier part of them, holds."""
    return remove_repeats(read(spark, folder, "documents"))
