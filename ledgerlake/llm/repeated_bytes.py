"""Removing every byte that lies in a long string found twice, by merging sorted suffixes.

Texts are sampled at anchors that depend on their contents (see
``sampled_suffixes``). Most repeats show at once: samples that are equal as a
whole are counted. What remains are samples that share their anchor but differ
further on, such as the ends of a copied passage. One of each is cut into the
text from its anchor on and the text before it. These suffixes are sorted where
they are read, exchanged as front-coded runs and merged. Neighbours in the
merged order show how far each suffix has a partner, and the strings of the
wanted length within that reach are compared as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.front_coding import encode, merge
from ledgerlake.llm.marks import marked, marks_of
from ledgerlake.llm.sampled_suffixes import GRAM, Rolling, samples
from ledgerlake.llm.tables import read, stored
from ledgerlake.llm.words import mix

SPAN = 200
_PIECE = 1 << 19
_RUN_BYTES = 32 << 20
_RANGE_BYTES = 16 << 20
_SAMPLE = "gram long, whole long, place long, doc_id long, start long, end long"
_RUN = "range int, shared binary, rest array<binary>, before array<binary>, first array<int>, doc_id array<long>, anchor array<long>"


def _pieces(text: bytes, span: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, Rolling]]:
    """Samples of a text, in pieces that overlap so that no string of ``span`` bytes is left out."""
    data = np.frombuffer(text, np.uint8)
    for low in range(0, len(data) - span + 1, _PIECE):
        piece = data[low:low + _PIECE + span - 1]
        yield low, piece, *samples(piece, span)


def _keys(doc_id: int, low: int, first: np.ndarray, last: np.ndarray, anchor: np.ndarray, rolling: Rolling, span: int):
    """Hashes of the samples' anchors, of the whole samples, and of their places."""
    grams = rolling.parts(anchor, anchor + GRAM)
    whole = mix(rolling.parts(first, last + span) + (anchor - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    place = mix(mix(np.uint64(doc_id & (1 << 64) - 1) + (low + first).astype(np.uint64) * np.uint64(0xD1342543DE82EF95)))
    return grams, whole, place


def _samples(span: int, repeated: Broadcast | None):
    """One row per sample, or per sample that may be repeated as a whole."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[np.zeros(0, np.int64)] * 6]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                for low, _, first, last, anchor, rolling in _pieces((text.as_py() or "").encode(), span):
                    gram, whole, place = _keys(doc_id, low, first, last, anchor, rolling, span)
                    keep = slice(None) if repeated is None else np.flatnonzero(marked(repeated, gram ^ whole))
                    rows.append([*(x.view(np.int64)[keep] for x in (gram, whole, place)),
                                 np.full(len(first), doc_id)[keep], (low + first)[keep], (low + last + span)[keep]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rows)],
                                             names=["gram", "whole", "place", "doc_id", "start", "end"])
    return emit


def _runs(span: int, ranges: int, wanted: Broadcast):
    """The marked samples as suffixes from their anchors, in sorted and front-coded runs by range of the anchors' hashes."""
    def flush(held: list) -> pa.RecordBatch:
        held.sort(key=lambda s: s[:2])
        edges = [k for k in range(len(held)) if k == 0 or held[k][0] != held[k - 1][0]] + [len(held)]
        columns: list[list] = [[] for _ in range(7)]
        for a, b in zip(edges, edges[1:]):
            shared, rest = encode([s[1] for s in held[a:b]])
            values = (held[a][0], np.array(shared, np.int32).tobytes(), rest, *(list(x) for x in list(zip(*held[a:b]))[2:]))
            for column, value in zip(columns, values):
                column.append(value)
        kinds = (pa.int32(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.binary()), pa.list_(pa.int32()),
                 pa.list_(pa.int64()), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          names=["range", "shared", "rest", "before", "first", "doc_id", "anchor"])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                for low, piece, first, last, anchor, rolling in _pieces((text.as_py() or "").encode(), span):
                    gram, _, place = _keys(doc_id, low, first, last, anchor, rolling, span)
                    data = piece.tobytes()
                    for k in np.flatnonzero(marked(wanted, place)).tolist():
                        a, b, m = int(first[k]), int(last[k]), int(anchor[k])
                        held.append((int(gram[k] % np.uint64(ranges)), data[m:b + span], data[a:m], m - b, doc_id, low + m))
                        size += b + span - a + 100
                if size > _RUN_BYTES:
                    yield flush(held)
                    held, size = [], 0
        yield flush(held)
    return emit


def repeated_in_group(suffixes: list[tuple[int, bytes, bytes, int]], span: int) -> Iterator[tuple[int, int, int]]:
    """For suffixes in order that share their anchor: number, and first and last distance before the anchor,
    of runs of strings of ``span`` bytes that another of the suffixes has too.

    Each suffix has the prefix shared with the one before, its text, the text
    before the anchor, and the least distance its strings start at.
    """
    reach = [max(s[0] if k else 0, suffixes[k + 1][0] if k + 1 < len(suffixes) else 0) for k, s in enumerate(suffixes)]
    owner: dict[bytes, int] = {}
    hits: list[set[int]] = [set() for _ in suffixes]
    for k, (_, after, before, least) in enumerate(suffixes):
        # Any partner of a string shares its part from the anchor on, so no string needs more than the reach.
        for back in range(max(least, span - reach[k]), len(before) + 1):
            text = back.to_bytes(2) + before[len(before) - back:] + after[:span - back]
            other = owner.setdefault(text, k)
            if other != k:
                hits[other].add(back)
                hits[k].add(back)
    for k, found in enumerate(hits):
        backs = sorted(found)
        start = 0
        for i in range(1, len(backs) + 1):
            if i == len(backs) or backs[i] != backs[i - 1] + 1:
                yield k, backs[i - 1], backs[start]
                start = i


def _merge(span: int):
    def spans(table: pa.Table) -> pa.Table:
        columns = {name: table.column(name).to_pylist() for name in ("rest", "before", "first", "doc_id", "anchor")}
        runs = [(np.frombuffer(s.as_buffer(), np.int32).tolist(), rest) for s, rest in zip(table.column("shared"), columns["rest"])]
        out: list[tuple[int, int, int]] = []
        group: list[tuple[int, bytes, bytes, int]] = []
        where: list[tuple[int, int]] = []

        def close() -> None:
            if len(group) > 1:
                for k, most, least in repeated_in_group(group, span):
                    doc_id, anchor = where[k]
                    out.append((doc_id, anchor - most, anchor - least + span))

        for shared, text, run, k in merge(runs):
            if shared < GRAM:
                close()
                group, where = [], []
            group.append((shared, text, columns["before"][run][k], columns["first"][run][k]))
            where.append((columns["doc_id"][run][k], columns["anchor"][run][k]))
        close()
        parts = list(zip(*out)) or [()] * 3
        return pa.table({name: pa.array(x, pa.int64()) for name, x in zip(("doc_id", "start", "end"), parts)})
    return spans


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sizes, and a digest of what is left of each text."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data = (text.as_py() or "").encode()
            kept, done, runs, removed = hashlib.sha256(), 0, 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                if start > done or not runs:
                    kept.update(data[done:start])
                    runs += 1
                removed += max(0, end - max(start, done))
                done = max(done, end)
            kept.update(data[done:])
            rows.append((len(data), removed, runs, kept.hexdigest()))
        parts = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(x, pa.int64()) for x in parts[:3]], pa.array(parts[3], pa.string())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_spans(texts: DataFrame, span: int = SPAN) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of pieces that together cover all repeated bytes; they may overlap."""
    texts = texts.where("doc_id IS NOT NULL")
    found = texts.mapInArrow(_samples(span, None), _SAMPLE)
    kinds = stored(found.groupBy("gram", "whole").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("place"))
                   .withColumn("more", F.col("n") > 1), "sample-kinds")
    equal = kinds.where("more").select("gram", "whole")
    both = equal.select(F.col("gram").bitwiseXOR(F.col("whole")))
    whole = (texts.mapInArrow(_samples(span, marks_of(both)), _SAMPLE).join(equal, ["gram", "whole"], "left_semi")
             .select("doc_id", "start", "end"))

    mixed = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("gram")
    apart = stored(kinds.join(mixed, "gram", "left_semi").select("place"), "mixed-samples")
    ranges = 1 + apart.count() * (span + 100) // _RANGE_BYTES
    ends = (texts.mapInArrow(_runs(span, ranges, marks_of(apart)), _RUN).groupBy("range")
            .applyInArrow(_merge(span), "doc_id long, start long, end long"))
    return whole.union(ends)


def remove_repeated_bytes(documents: DataFrame, span: int = SPAN) -> DataFrame:
    """Per row of ``documents``: its size in bytes, what is removed in how many pieces, and a digest of the rest.

    A byte goes if a string of ``span`` bytes that covers it starts anywhere
    else too. A null text is an empty one. Rows without an id stay whole and
    aren't compared.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = repeated_spans(texts, span).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = texts.join(spans.hint("shuffle_hash"), "doc_id", "left")
    return joined.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many bytes lie in strings of 200 bytes found twice, and a digest of the others."""
    return remove_repeated_bytes(read(spark, folder, "documents"))
