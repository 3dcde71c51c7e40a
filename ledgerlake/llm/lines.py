"""Reversible line deduplication over a ledger of line references.

A line's key is the line without white space at its ends, A-Z lower-cased.
Keys of at least ``min_chars`` characters that occur in two or more documents
are shared: every document but the one with the smallest id loses those lines.

The ledger stores one row per document and key, in append-only batches, so
documents can be added and deleted at any time and the sharing stays exact.
Shared keys are also kept in cuckoo filters, one per shard of the key space.
They let cleaning skip nearly all lines that no other document has before
anything is shuffled. References are stored in key order, so that each group of
filters is held against its own stretch of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.cuckoo import CuckooFilter, FilterFull
from ledgerlake.llm.journal import Journal
from ledgerlake.llm.tables import read
from ledgerlake.session import run_folder

MIN_CHARS = 10
SPACE = b" \t\n\v\f\r"
KEYS_PER_SHARD = 500_000
# Filters are sent to all executors in groups of up to this size.
BROADCAST_BYTES = 64 << 20

_REFERENCE = "key_high long, key_low long, holder long, step int"
_DELETION = "holder long, step int"
_COUNT = "key_high long, key_low long, references long, first_holder long"
_FILTER = "shard int, cells binary"


def _shard(shards: int) -> Column:
    """Shards are equal ranges of the keys' upper half."""
    return F.shiftright((F.shiftright("key_high", 32) + (1 << 31)) * shards, 32).cast("int")


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """A 16-byte digest of the line's key, or None where the key is too short."""
    key = line.strip(SPACE).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def _references(min_chars: int, step: int):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, holders = [], []
            for holder, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if holder is None or not text.is_valid:
                    continue
                keys = {line_key(line, min_chars) for line in text.as_py().encode().split(b"\n")} - {None}
                digests.extend(keys)
                holders.extend([holder] * len(keys))
            pairs = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(holders, pa.int64()),
                 pa.array(np.full(len(holders), step, np.int32))],
                names=["key_high", "key_low", "holder", "step"])
    return extract


def _rewrite(min_chars: int):
    """Texts without the lines whose digests are listed beside them."""
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_lines, n_dropped = [], [], []
            for text, shared in zip(batch.column("text"), batch.column("shared_lines")):
                lines = (text.as_py() or "").encode().split(b"\n")
                n_lines.append(len(lines))
                if shared.is_valid:
                    drop = {np.array([k["key_high"], k["key_low"]], np.int64).tobytes() for k in shared.as_py()}
                    lines = [line for line in lines if line_key(line, min_chars) not in drop]
                n_dropped.append(n_lines[-1] - len(lines))
                kept.append(b"\n".join(lines).decode() if text.is_valid else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()),
                 pa.array(n_dropped, pa.int64())], names=["row", "text", "n_lines", "n_dropped"])
    return rewrite


class LineLedger:
    """Which documents hold which lines, kept in ``folder``.

    ``add`` and ``delete`` each append one batch, numbered by ``step``. A
    deletion covers what its document added in earlier steps, so a document
    can come back later. Another ledger on the same folder goes on where the
    last one ended.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, min_chars: int = MIN_CHARS):
        self.spark, self.min_chars = spark, min_chars
        self.folder = folder or run_folder(spark, "line-ledger")
        self._journal = Journal(spark, self.folder, "kind string, rows string, counts string, filters string, shards int")

    @property
    def step(self) -> int:
        return len(self._journal.entries)

    @property
    def shards(self) -> int:
        return self._journal.entries[-1].shards if self.step else 1

    def _batches(self, kind: str) -> list[str]:
        return [e.rows for e in self._journal.entries if e.kind == kind]

    def references(self, new: str | None = None, deleted: str | None = None) -> DataFrame:
        """One row per document and distinct key, without deleted documents; ``new`` and ``deleted`` name batches to count in."""
        rows = self._journal.read(_REFERENCE, *self._batches("references"), *filter(None, [new]))
        deletions = [*self._batches("deletions"), *filter(None, [deleted])]
        if not deletions:
            return rows
        last = self._journal.read(_DELETION, *deletions).groupBy("holder").agg(F.max("step").alias("deleted"))
        return rows.join(last, "holder", "left").where("deleted IS NULL OR step > deleted").drop("deleted")

    def counts(self) -> DataFrame:
        """Exact reference counts of the shared keys, and each key's first document."""
        return self._journal.read(_COUNT, *[e.counts for e in self._journal.entries[-1:]])

    def add(self, documents: DataFrame) -> "LineLedger":
        """Insert documents (``doc_id``, ``text``). Rows without an id or a text hold no lines."""
        rows = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _references(self.min_chars, self.step + 1), _REFERENCE)
        batch = self._journal.write(rows.sortWithinPartitions("key_high"), "references")
        return self._finish("references", batch, self.references(new=batch))

    def delete(self, doc_ids: DataFrame) -> "LineLedger":
        """Take back all lines of the documents listed in ``doc_id``."""
        rows = doc_ids.select(F.col("doc_id").cast("long").alias("holder"), F.lit(self.step + 1).alias("step"))
        batch = self._journal.write(rows.where("holder IS NOT NULL"), "deletions")
        return self._finish("deletions", batch, self.references(deleted=batch))

    def _finish(self, kind: str, batch: str, references: DataFrame) -> "LineLedger":
        """Store the new counts, apply to each shard's filter the keys that became or ceased to be shared, and record the batch."""
        shared = (references.groupBy("key_high", "key_low")
                  .agg(F.count(F.lit(1)).alias("references"), F.min("holder").alias("first_holder"), F.max("holder").alias("last_holder"))
                  .where("first_holder < last_holder").drop("last_holder"))
        stored_counts = self._journal.write(shared, "counts")
        counts, before, keys = self._journal.read(_COUNT, stored_counts), self.counts(), ["key_high", "key_low"]
        n, shards = counts.count(), self.shards
        if self.step and n <= shards * KEYS_PER_SHARD * 2:
            added = counts.join(before, keys, "left_anti").withColumn("added", F.lit(True))
            removed = before.join(counts, keys, "left_anti").withColumn("added", F.lit(False))
            changes = added.unionByName(removed).select("key_low", "added", _shard(shards).alias("shard"))
            try:
                filters = self._journal.write(self._apply(self.filters(), changes), "filters")
            except Exception as error:
                if FilterFull.__name__ not in str(error):
                    raise
                filters = self._rebuilt(counts, shards)
        else:
            shards = 1 + n // KEYS_PER_SHARD
            filters = self._rebuilt(counts, shards)
        self._journal.finish(kind, batch, stored_counts, filters, shards)
        return self

    def _rebuilt(self, counts: DataFrame, shards: int) -> str:
        """All filters built anew from the exact table."""
        whole = counts.select("key_low", F.lit(True).alias("added"), _shard(shards).alias("shard"))
        return self._journal.write(self._apply(self.spark.createDataFrame([], _FILTER), whole), "filters")

    def filters(self) -> DataFrame:
        """One cuckoo filter per shard that has had a shared key."""
        return self._journal.read(_FILTER, *[e.filters for e in self._journal.entries[-1:]])

    @staticmethod
    def _apply(filters: DataFrame, changes: DataFrame) -> DataFrame:
        def update(key, old: pa.Table, new: pa.Table) -> pa.Table:
            changed, added = new.column("key_low").to_numpy(), new.column("added").to_numpy()
            cells = (CuckooFilter.from_bytes(old.column("cells")[0].as_py()) if len(old)
                     else CuckooFilter.for_keys(2 * int(added.sum())))
            cells.remove(changed[~added])
            cells.add(changed[added])
            return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "cells": [cells.to_bytes()]})

        return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(update, _FILTER)

    def _maybe_shared(self, rows: DataFrame) -> DataFrame:
        """``rows`` without most of the keys that are not shared, one group of neighbouring shards after the other."""
        groups, filled = [], BROADCAST_BYTES
        for shard, size in self.filters().select("shard", F.length("cells")).orderBy("shard").collect():
            if filled + size > BROADCAST_BYTES:
                groups.append([])
                filled = 0
            groups[-1].append(shard)
            filled += size
        found = [self._probed(rows, group[0], group[-1]) for group in groups]
        return reduce(DataFrame.union, found) if found else rows.limit(0)

    def _probed(self, rows: DataFrame, first: int, last: int) -> DataFrame:
        shards, here = self.shards, F.col("shard").between(first, last)
        cells = self.spark.sparkContext.broadcast({r.shard: r.cells for r in self.filters().where(here).collect()})

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            loaded = {shard: CuckooFilter.from_bytes(data) for shard, data in cells.value.items()}
            for batch in batches:
                high, low = (batch.column(name).to_numpy() for name in ("key_high", "key_low"))
                shard = ((high >> 32) + (1 << 31)) * shards >> 32
                hit = np.zeros(len(low), bool)
                for k, held in loaded.items():
                    at = np.flatnonzero(shard == k)
                    hit[at] = held.contains(low[at])
                yield batch.filter(pa.array(hit))

        # Keys of these shards lie between two values, which lets the scan skip all others.
        low, high = ((-(-(k << 32) // shards) << 32) - (1 << 63) for k in (first, last + 1))
        return rows.where(F.col("key_high").between(low, high - 1)).mapInArrow(probe, rows.schema)

    def clean(self, documents: DataFrame) -> DataFrame:
        """``documents`` without their repeated lines, plus ``n_lines`` and ``n_dropped``.

        All other columns stay as they are, unless they have one of these two
        names. A null text stays null and counts as one empty line.
        Documents without an id, or that the ledger doesn't hold, keep all lines.
        """
        drop = (self._maybe_shared(self.references()).join(self.counts(), ["key_high", "key_low"])
                .where("holder > first_holder")
                .groupBy("holder").agg(F.collect_set(F.struct("key_high", "key_low")).alias("shared_lines")))
        row = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c not in ("text", "n_lines", "n_dropped")])
        slim = documents.select(row.alias("row"), "text", F.col("doc_id").cast("long").alias("holder"))
        joined = slim.join(drop.hint("shuffle_hash"), "holder", "left").select("row", "text", "shared_lines")
        kind = slim.schema["row"].dataType.simpleString()
        out = joined.mapInArrow(_rewrite(self.min_chars), f"row {kind}, text string, n_lines long, n_dropped long")
        names = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
        return out.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in names],
                          "n_lines", "n_dropped")


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many go because an earlier document has them, and a digest of the rest."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return LineLedger(spark).add(documents).clean(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
