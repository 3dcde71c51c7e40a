"""Aligning two tokenizers over a corpus: which tokens of one end where tokens of the other end.

One tokenizer works on bytes, the other on sentence pieces with byte fallback.
Both report spans, but only in whole characters. The spans give coarse cuts. Where
several tokens share one character, the bytes that the tokens stand for refine them.
Ends that both have in common cut a text into groups of corresponding tokens, and
the last tokens of each group are linked.

Both tokenizers always cut before a space that follows a visible ASCII character. A
text is a row of stretches between such places, and each distinct stretch of a batch
is encoded and aligned once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import read, stored
from ledgerlake.llm.words import small_batches, text_bytes

# A batch is large, so that most of its stretches repeat; what is made from it is kept in smaller parts.
_BATCH_BYTES = 16 << 20
_PART_BYTES = 1 << 18
_TEXT_BYTES = 1 << 18
_SPACE = "▁"


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, and all others as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@dataclass
class Tokens:
    """Tokens of joined stretches: ids, ends in bytes, and whether each stands for the bytes it covers."""

    ids: np.ndarray
    ends: np.ndarray
    exact: np.ndarray


def refined_ends(starts: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Exact ends from spans of whole characters and the tokens' numbers of bytes.

    An end holds where the token has a span and the next one starts behind it. Any
    other token lies inside a character, and ends its own bytes after the token before it.
    """
    sure = (ends > starts) & (ends <= np.append(starts[1:], ends[-1:]))
    last = np.maximum.accumulate(np.where(sure, np.arange(len(ends)), -1))
    total = np.cumsum(lengths)
    known = np.where(last >= 0, ends[last] - total[last], 0)
    return known + total


class TokenizerPair:
    """Both tokenizers and the bytes of each of their tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.first = tokenizers.Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        size, byte_of = self.first.get_vocab_size(), _byte_of_character()
        first = [bytes(byte_of[c] for c in self.first.id_to_token(i)) for i in range(size)]
        names = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        if any(_SPACE in name.lstrip(_SPACE) for name in names):
            raise ValueError("a piece has a space behind other characters, so stretches can't be encoded apart")
        second = [bytes([int(name[1:-1], 16)]) if self.second.is_byte(i) else name.replace(_SPACE, " ").encode()
                  for i, name in enumerate(names)]
        self.first_bytes, self.second_bytes = pa.array(first, pa.large_binary()), pa.array(second, pa.large_binary())
        # Each id with the separators that may follow it.
        self.written = pa.array([f"{i}{mark}" for i in range(max(len(first), len(second))) for mark in ",|;"], pa.large_string())

    def encode(self, data: np.ndarray, edges: np.ndarray) -> tuple[Tokens, Tokens]:
        """Tokens of the texts between ``edges``, each of which begins with a space."""
        texts = [data[a:b].tobytes().decode() for a, b in zip(edges[:-1], edges[1:])]
        first, second = [], []
        for text, edge in zip(texts, edges[:-1]):
            found = self.first.encode(text, add_special_tokens=False)
            spans = np.array(found.offsets, np.int64).reshape(-1, 2)
            if len(text) < len(text.encode()):
                of_text = data[edge:edge + len(text.encode())]
                spans = np.append(np.flatnonzero((of_text & 0xC0) != 0x80), len(of_text))[spans]
            first.append((np.array(found.ids, np.int64), *spans.T + edge))
            # The second tokenizer adds the space in front by itself.
            pieces = self.second.encode(text[1:], return_type="proto").pieces
            ids, ends = (np.fromiter(map(attrgetter(name), pieces), np.int64, len(pieces)) for name in ("id", "end"))
            starts = np.fromiter(map(attrgetter("begin"), pieces), np.int64, len(pieces))
            starts[:1] = -1
            second.append((ids, starts + edge + 1, ends + edge + 1))
        return self._tokens(data, first, self.first_bytes), self._tokens(data, second, self.second_bytes)

    @staticmethod
    def _tokens(data: np.ndarray, parts: list[tuple[np.ndarray, ...]], bytes_of: pa.Array) -> Tokens:
        ids, starts, ends = map(np.concatenate, zip(*parts))
        text, offsets = text_bytes_of(bytes_of.take(pa.array(ids)))
        lengths = np.diff(offsets)
        ends = refined_ends(starts, ends, lengths)
        starts = np.append(0, ends[:-1])
        at = np.repeat(starts - offsets[:-1], lengths) + np.arange(len(text))
        wrong = np.append(0, np.cumsum(data[np.clip(at, 0, len(data) - 1)] != text))
        return Tokens(ids, ends, (lengths == ends - starts) & (wrong[offsets[1:]] == wrong[offsets[:-1]]))


def text_bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an array of large binary or string values, and the n + 1 offsets of the values within them."""
    return text_bytes(column.cast(pa.large_binary()).view(pa.large_string()))


@lru_cache(maxsize=1)
def _pair(byte_level: str, pieces: bytes) -> TokenizerPair:
    return TokenizerPair(byte_level, pieces)


def _slices(values: pa.Array, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Strings or bytes that follow each other in one array's bytes, cut anew at ``offsets``."""
    data, _ = text_bytes_of(values)
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[offsets])


@dataclass
class Aligned:
    """Stretches with their numbers of tokens, written groups and links; only exact ones have any."""

    exact: np.ndarray
    n_first: np.ndarray
    n_second: np.ndarray
    groups: pa.Array
    links: np.ndarray
    n_links: np.ndarray


def align_stretches(pair: TokenizerPair, stretches: pa.Array) -> Aligned:
    """Align distinct stretches, each of which begins with a space."""
    data, offsets = text_bytes_of(stretches)
    # Stretches that end visibly can follow each other in one text; the others are texts of their own.
    visible = (data[offsets[1:] - 1] > 32) & (data[offsets[1:] - 1] < 127)
    begins = np.ones(len(offsets), bool)
    begins[1:-1] = ~visible[:-1] | ~visible[1:] | (np.diff(offsets[:-1] // _TEXT_BYTES) > 0)
    first, second = pair.encode(data, offsets[begins])
    exact, counts = np.ones(len(stretches), bool), []
    for tokens in (first, second):
        of = np.searchsorted(offsets[1:], tokens.ends)
        exact[np.minimum(of, len(exact) - 1)[~tokens.exact]] = False
        counts.append(of)
    kept = [exact[np.minimum(of, len(exact) - 1)] for of in counts]
    (ids_a, ends_a), (ids_b, ends_b) = ((t.ids[k], t.ends[k]) for t, k in zip((first, second), kept))
    common = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
    last_a, last_b = np.searchsorted(ends_a, common), np.searchsorted(ends_b, common)
    # Groups are written one after the other: the first tokenizer's ids, then the second's.
    order = np.empty(len(ids_a) + len(ids_b), np.int64)
    mark_a, mark_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    mark_a[last_a], mark_b[last_b] = 1, 2
    order[np.arange(len(ids_a)) + np.append(0, last_b + 1)[group_a]] = ids_a * 3 + mark_a
    order[np.arange(len(ids_b)) + (last_a + 1)[group_b]] = ids_b * 3 + mark_b
    written = pair.written.take(pa.array(order))
    n_first, n_second = (np.bincount(of[k], minlength=len(exact)) for of, k in zip(counts, kept))
    at = np.append(0, np.cumsum(n_first + n_second))
    return Aligned(exact, n_first, n_second, _slices(written, text_bytes_of(written)[1][at], pa.large_string()),
                   ids_a[last_a] * len(pair.second_bytes) + ids_b[last_b], np.diff(np.searchsorted(common, offsets, "right")))


def _in_parts(pair: TokenizerPair, stretches: pa.Array) -> Aligned:
    """All distinct stretches of a batch, aligned in parts of bounded size."""
    offsets = text_bytes_of(stretches)[1]
    edges = np.flatnonzero(np.diff(offsets[:-1] // _PART_BYTES, prepend=-1)).tolist() + [len(stretches)]
    parts = [align_stretches(pair, stretches.slice(a, b - a)) for a, b in zip(edges[:-1], edges[1:])]
    return Aligned(*(pa.concat_arrays(x) if isinstance(x[0], pa.Array) else np.concatenate(x)
                     for x in zip(*(vars(part).values() for part in parts))))


def _stretches(column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """All stretches of the texts, each with a space in front, then the n + 1 offsets of the texts in stretches and in bytes."""
    texts = column.fill_null("").cast(pa.large_string())
    fronts = pc.if_else(pc.equal(texts, ""), "", " ").cast(pa.large_string())
    data, offsets = text_bytes_of(pc.binary_join_element_wise(fronts, texts, pa.scalar("", pa.large_string())))
    cut = np.zeros(len(data), bool)
    cut[1:] = (data[1:] == 32) & (data[:-1] > 32) & (data[:-1] < 127)
    cut[offsets[1:][offsets[1:] > 0] - 1] = False  # a space alone isn't encoded like one behind a word
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.append(np.flatnonzero(cut), len(data))
    stretches = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1,
                                      [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)])
    return stretches.dictionary_encode(), np.searchsorted(starts, offsets), offsets


def _align_batch(pair: TokenizerPair, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    coded, bounds, offsets = _stretches(batch.column("text"))
    of = coded.indices.to_numpy().astype(np.int64)
    found = _in_parts(pair, coded.dictionary) if len(of) else None
    rows = np.flatnonzero(np.diff(offsets[:-1] // _PART_BYTES, prepend=-1)).tolist() + [batch.num_rows]
    for a, b in zip(rows[:-1], rows[1:]):
        yield _described(batch.column("doc_id").slice(a, b - a), found, of[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a])


def _described(ids: pa.Array, found: Aligned | None, of: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    """Texts put together again from their stretches; ``bounds`` are the n + 1 offsets of the texts in ``of``."""
    if len(of):
        whole = _sums(~found.exact[of], bounds) == 0
        of, bounds = of[np.repeat(whole, np.diff(bounds))], np.append(0, np.cumsum(np.diff(bounds) * whole))
        n_first, n_second, n_links = (_sums(n[of], bounds) for n in (found.n_first, found.n_second, found.n_links))
        written = found.groups.take(pa.array(of))
        groups = pc.utf8_rtrim(_slices(written, text_bytes_of(written)[1][bounds], pa.large_string()), ";")
        begin = np.cumsum(found.n_links) - found.n_links
        step = np.arange(n_links.sum()) - np.repeat(np.cumsum(found.n_links[of]) - found.n_links[of], found.n_links[of])
        links = found.links[np.repeat(begin[of], found.n_links[of]) + step]
    else:
        n_first = n_second = n_links = np.zeros(len(ids), np.int64)
        groups, links = pa.array([""] * len(ids), pa.string()), np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(n_first), pa.array(n_second), pa.array(n_links), groups.cast(pa.string()),
         pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_links)).astype(np.int32)), pa.array(links))],
        names=["doc_id", "n_first", "n_second", "n_groups", "groups", "links"])


def _digests(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The same rows with SHA-256 digests for groups, which are several times as long as the texts."""
    found = [sha256(text.as_buffer()).hexdigest() if len(text.as_buffer()) else "" for text in batch.column("groups")]
    return batch.set_column(batch.schema.get_field_index("groups"), "groups", pa.array(found, pa.string()))


def align(documents: DataFrame, byte_level: str, pieces: bytes, digests: bool = False) -> DataFrame:
    """Every row's text as groups of corresponding tokens.

    ``byte_level`` is the JSON of a byte-level tokenizer, ``pieces`` a sentencepiece model that adds a space
    in front. Returns ``doc_id``, ``n_first`` and ``n_second`` (tokens of each), ``n_groups``, ``groups`` (ids
    written as ``a1,a2|b1;a3|b2,b3``) and ``links``: for each group its last token of the first tokenizer times
    the second one's vocabulary size, plus its last token of the second. With ``digests``, groups that aren't
    empty are given as their hexadecimal SHA-256. A null text, an empty one, and one that
    either tokenizer can't give back byte by byte have no tokens. Other columns are ignored.
    """
    sent = documents.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(*sent.value)
        for batch in small_batches(batches, _BATCH_BYTES):
            yield from map(_digests, _align_batch(pair, batch)) if digests else _align_batch(pair, batch)
            pa.default_memory_pool().release_unused()

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        aligned, "doc_id long, n_first long, n_second long, n_groups long, groups string, links array<long>")


def link_counts(links: DataFrame, n_second: int) -> DataFrame:
    """How often each pair of ids is linked in the whole corpus, and whether no other pair with its second id has more.

    One token of a pair ends with the bytes of the other. So there are at most as many pairs as tokens times
    the bytes of the longest token, whatever the size of the corpus.
    """
    counts = links.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    most = F.max("n").over(Window.partitionBy(F.col("link") % n_second))
    return counts.withColumn("best", F.col("n") == most)


def with_link_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best``, its links that are the best of their second id, and ``count_sum``, instead of its links."""
    table = counts.select("link", "n", "best").toArrow().sort_by("link")
    sent = aligned.sparkSession.sparkContext.broadcast(
        tuple(table.column(c).to_numpy() for c in ("link", "n", "best")))
    kept = [c for c in aligned.columns if c != "links"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, best = sent.value
        for batch in batches:
            links = batch.column("links")
            offsets = links.offsets.to_numpy()
            at = np.searchsorted(keys, links.flatten().to_numpy())
            sums = [pa.array(_sums(x[at].astype(np.int64), offsets - offsets[0])) for x in (best, n)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *sums], names=[*kept, "n_best", "count_sum"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links")
    return aligned.mapInArrow(count, f"{schema}, n_best long, count_sum long")


def aligned_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Per document: how a byte-level and a sentence-piece tokenizer correspond, and how usual its links are in the corpus.

    ``tokenizer_folder`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; its default is the environment's TOKENIZER_DIR.
    """
    tokenizer_folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizer_folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level = file.read()
    with open(os.path.join(tokenizer_folder, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    n_second = sentencepiece.SentencePieceProcessor(model_proto=pieces).vocab_size()
    aligned = stored(align(read(spark, folder, "documents"), byte_level, pieces, digests=True), "aligned-tokens")
    out = with_link_counts(aligned, link_counts(aligned, n_second))
    return out.select("doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups",
                      F.col("n_groups").alias("n_links"), "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
