"""Exact Jaccard self-join of documents as sets of word n-grams.

Documents with equal sets form a class; only one of each class is compared.
Each set's n-grams are put in a common order, rarest first. Two sets that are
similar enough share one of their first n-grams, so only those are indexed.
An index list holds each set's size and the n-gram's position in it, and blocks
of entries whose size or position rules out enough overlap are skipped.

The lists of n-grams that thousands of near copies share would make too many
pairs. So the sets are compared in two steps. First each set is compared with
one leader of its lists: the set in which the list's n-gram comes first, which
therefore has the fewest n-grams of its own. Among near copies that is the one
closest to all others. Sets found alike then share their answers: in the second
step only pairs from different groups are left, and for those, what is known of
both sets' overlap with a common leader bounds their own.

Pairs are also ruled out by the sets' parity bits: each n-gram flips one of 256
bits, so two sets differ in at least as many n-grams as their bits differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.graph import components
from ledgerlake.llm.tables import read, stored
from ledgerlake.llm.words import mix, small_batches, window_hashes, word_hashes

# Counters for n-gram frequencies and for marking documents. Their number is fixed, so
# they can be sent to all executors; sharing a counter costs time, never a result.
COUNTERS = 1 << 20
_SLICE = 1 << 16
# Postings of an n-gram that fills over this many shares of the average counter are cut into blocks.
_HOT = 16
_BITS = ["bits_0", "bits_1", "bits_2", "bits_3"]



@dataclass(frozen=True)
class Similarity:
    """Sets of ``words`` consecutive words are alike at a Jaccard similarity of ``percent`` or more."""

    words: int = 5
    percent: int = 80

    def enough(self, overlap: Column, a: Column, b: Column) -> Column:
        return (100 + self.percent) * overlap >= self.percent * (a + b)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-gram hashes, sorted. Texts under ``width`` words have one for all words."""
    hashes, words = word_hashes(column)
    grams = window_hashes(hashes, width)
    for start, end in zip(words[:-1].tolist(), words[1:].tolist()):
        if end - start >= width:
            yield np.unique(grams[start:end - width + 1])
        elif end > start:
            yield window_hashes(hashes[start:end], end - start) ^ np.uint64(end - start)
        else:
            yield hashes[:0]


def _counter_rows(counters: np.ndarray) -> pa.RecordBatch:
    slices = np.flatnonzero(counters.reshape(-1, _SLICE).any(1))
    return pa.RecordBatch.from_arrays(
        [pa.array(slices.astype(np.int32)), pa.array([counters[k * _SLICE:(k + 1) * _SLICE].tobytes() for k in slices],
                                                     pa.binary())], names=["slice", "counts"])


def _gather(rows: DataFrame) -> np.ndarray:
    """The sums of counters (``part``, ``slice``, ``counts``), added up in two levels of groups."""
    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(_SLICE, np.int64)
        for counts in table.column("counts"):
            total += np.frombuffer(counts.as_buffer(), np.int64)
        return pa.table({"part": pa.array([0], pa.int32()), "slice": table.column("slice")[:1],
                         "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "part int, slice int, counts binary"
    total = np.zeros(COUNTERS, np.int64)
    for row in rows.groupBy("part", "slice").applyInArrow(add, schema).groupBy("slice").applyInArrow(add, schema).collect():
        total[row["slice"] * _SLICE:(row["slice"] + 1) * _SLICE] = np.frombuffer(row["counts"], np.int64)
    return total


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(COUNTERS - 1)).astype(np.int64)


def _describe(width: int):
    """Size and 128-bit digest of each set, and counters of its n-grams."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(COUNTERS, np.int64)
        names = ["doc_id", "size", "sum", "mark", *_BITS, "slice", "counts"]
        for batch in small_batches(batches):
            sets = list(shingle_sets(batch.column("text"), width))
            sums = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            marks = np.array([np.bitwise_xor.reduce(mix(s + np.uint64(1))) for s in sets], np.uint64).view(np.int64)
            odd = np.zeros((len(sets), 64 * len(_BITS)), bool)
            for row, grams in enumerate(sets):
                odd[row] = np.bincount((grams >> np.uint64(56)).astype(np.int64), minlength=odd.shape[1]) & 1
            bits = np.packbits(odd, axis=1).view(np.int64).reshape(-1, len(_BITS))
            counters += np.bincount(_counter(np.concatenate(sets)), minlength=COUNTERS) if sets else 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(sums), pa.array(marks),
                 *[pa.array(np.ascontiguousarray(column)) for column in bits.T],
                 pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())], names=names)
        rows = _counter_rows(counters)
        none = pa.nulls(len(rows), pa.int64())
        yield pa.RecordBatch.from_arrays([none] * (len(names) - 2) + rows.columns, names=names)
    return describe


def _prefixes(join: Similarity, counts):
    """The first n-grams of each set in the common order."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = counts.value
        hot = _HOT * max(1, int(frequency.mean()))
        for batch in small_batches(batches):
            firsts, blocks, sizes = [], [], []
            for grams in shingle_sets(batch.column("text"), join.words):
                often = frequency[_counter(grams)]
                n = len(grams) - -(-join.percent * len(grams) // 100) + 1 if len(grams) else 0
                order = np.argsort(often, kind="stable")[:n]
                firsts.append(grams[order].view(np.int64))
                blocks.append((often[order] // hot).astype(np.int32))
                sizes.append(len(grams))
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(f) for f in firsts])]), pa.int32())
            join_all = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(join_all(firsts, np.int64))),
                 pa.ListArray.from_arrays(offsets, pa.array(join_all(blocks, np.int32)))],
                names=["doc_id", "size", "grams", "blocks"])
    return emit


def _sets_of(width: int, wanted):
    """The whole sets of the documents that are marked."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = wanted.value
        for batch in small_batches(batches):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array(marked[_counter(mix(ids.astype(np.uint64)))]))
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), width)]
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(s) for s in sets])]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(
                    offsets, pa.array(np.concatenate(sets) if sets else np.zeros(0, np.int64)))],
                names=["doc_id", "grams"])
    return emit


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counters = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        counters[_counter(mix(batch.column(0).to_numpy().astype(np.uint64)))] = 1
    yield _counter_rows(counters)


def _part() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(1000)).alias("part")


def _overlaps(texts: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """``pairs`` (``a``, ``b`` and more) with the exact number of n-grams that both have."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    marked = _gather(nodes.mapInArrow(_marks, "slice int, counts binary").select(_part(), "slice", "counts")) > 0
    wanted = texts.sparkSession.sparkContext.broadcast(marked)
    sets = texts.mapInArrow(_sets_of(width, wanted), "doc_id long, grams array<long>")
    left = sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("grams_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("grams_b"))
    return (pairs.join(left, "a").join(right, "b")
            .withColumn("overlap", F.size(F.array_intersect("grams_a", "grams_b")).cast("long")).drop("grams_a", "grams_b"))


def _possible(join: Similarity, a: str, b: str) -> Column:
    """Whether two entries of one list can belong to sets that are alike, by size and position."""
    left = F.least(F.col(f"{a}.size") - F.col(f"{a}.place"), F.col(f"{b}.size") - F.col(f"{b}.place"))
    return join.enough(left, F.col(f"{a}.size"), F.col(f"{b}.size"))


def _differing_bits(a: str, b: str) -> Column:
    return sum(F.bit_count(F.col(f"{a}.{k}").bitwiseXOR(F.col(f"{b}.{k}"))) for k in _BITS)


def _bits_allow(join: Similarity, a: str, b: str) -> Column:
    """Whether the parity bits of two sets leave them enough overlap."""
    total = F.col(f"{a}.size") + F.col(f"{b}.size")
    return (100 + join.percent) * (total - _differing_bits(a, b)) >= 2 * join.percent * total


def _leaders(index: DataFrame, join: Similarity) -> DataFrame:
    """For each set, the likeliest of the leaders of its lists."""
    entry = F.struct("place", (-F.col("size")).alias("order"), "doc_id", "size", *_BITS)
    pairs = index.select("gram", entry.alias("x")).join(index.groupBy("gram").agg(F.min(entry).alias("y")), "gram").where(
        (F.col("x.doc_id") != F.col("y.doc_id")) & _possible(join, "x", "y") & _bits_allow(join, "x", "y"))
    best = F.min(F.struct(_differing_bits("x", "y").alias("differ"), F.col("y.doc_id").alias("b"),
                          F.col("x.size").alias("size_a"), F.col("y.size").alias("size_b"))).alias("best")
    return pairs.groupBy(F.col("x.doc_id").alias("a")).agg(best).select("a", "best.b", "best.size_a", "best.size_b")


def classes(documents: DataFrame, join: Similarity = Similarity()) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, one row per row of ``documents`` that has an id.

    ``component_id`` is the smallest id that can be reached over links.
    Documents without words have no shingles and no links. Rows that share an
    id count as linked with each other; one of them is compared with others.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    described = stored(texts.mapInArrow(
        _describe(join.words), "doc_id long, size long, sum long, mark long, "
        + ", ".join(f"{k} long" for k in _BITS) + ", slice int, counts binary"), "shingle-sets")
    counts = spark.sparkContext.broadcast(_gather(described.where("slice IS NOT NULL").select(_part(), "slice", "counts")))
    described = described.where("slice IS NULL").drop("slice", "counts")

    digest = ["size", "sum", "mark"]
    chosen = described.where("size > 0").groupBy("doc_id").agg(F.min(F.struct(*digest, *_BITS)).alias("set")).select("doc_id", "set.*")
    same = stored(chosen.groupBy("size", "sum", "mark").agg(
        F.min("doc_id").alias("first"), *[F.first(k).alias(k) for k in _BITS]), "equal-sets")

    # The index: each class's first n-grams with their positions, without those that no other class has.
    firsts = texts.mapInArrow(_prefixes(join, counts), "doc_id long, size long, grams array<long>, blocks array<int>")
    firsts = firsts.join(same.select(F.col("first").alias("doc_id"), "size"), ["doc_id", "size"], "left_semi")
    entries = (firsts.select("doc_id", "size", F.posexplode(F.arrays_zip("grams", "blocks")).alias("place", "g"))
               .select("doc_id", "size", "place", F.col("g.grams").alias("gram"),
                       F.pmod(F.xxhash64("doc_id"), F.col("g.blocks") + 1).cast("int").alias("block"),
                       (F.col("g.blocks") > 0).alias("hot")))
    listed = Window.partitionBy("gram", "block").orderBy("doc_id")
    others = F.coalesce(F.lag("doc_id").over(listed), F.lead("doc_id").over(listed)).isNotNull()
    index = (entries.withColumn("others", others).where("others OR hot").drop("others", "hot")
             .join(same.select(F.col("first").alias("doc_id"), *_BITS), "doc_id"))
    index = stored(index, "shingle-index")

    # First step: each set against a leader.
    alike = stored(_overlaps(texts, stored(_leaders(index, join), "leader-pairs"), join.words), "leader-overlaps")
    linked = components(alike.where(join.enough(F.col("overlap"), F.col("size_a"), F.col("size_b"))).select("a", "b"))
    groups = stored(same.select(F.col("first").alias("node")).join(linked, "node", "left")
                    .withColumn("component", F.coalesce("component", "node")), "groups")

    # Second step: what is left between different groups.
    known = alike.select(F.col("a").alias("doc_id"), F.struct(F.col("b").alias("leader"), "overlap").alias("known"))
    grouped = stored(index.drop("block").join(groups.withColumnRenamed("node", "doc_id"), "doc_id")
                     .join(known, "doc_id", "left"), "grouped-index")
    mixed = grouped.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_lists = grouped.join(mixed.select("gram"), "gram")
    a, b = F.col("x.known"), F.col("y.known")
    most = F.least(a["overlap"], b["overlap"]) + F.least(F.col("x.size") - a["overlap"], F.col("y.size") - b["overlap"])
    sizes = F.col("x.size"), F.col("y.size")
    rest = (open_lists.alias("x").join(open_lists.alias("y"), (F.col("x.gram") == F.col("y.gram"))
                                       & (F.col("x.component") < F.col("y.component")) & _possible(join, "x", "y")
                                       & _bits_allow(join, "x", "y")
                                       & F.coalesce((a["leader"] != b["leader"]) | join.enough(most, *sizes), F.lit(True)))
            .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"), sizes[0].alias("size_a"),
                    sizes[1].alias("size_b"), F.col("x.component").alias("group_a"), F.col("y.component").alias("group_b"))
            .distinct())
    found = _overlaps(texts, stored(rest, "open-pairs"), join.words).where(
        join.enough(F.col("overlap"), F.col("size_a"), F.col("size_b")))
    merged = components(stored(found.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")), "group-links"))

    whole = (same.join(groups.select(F.col("node").alias("first"), F.col("component").alias("node")), "first")
             .join(merged, "node", "left").select(*digest, F.coalesce("component", "node").alias("component_id")))
    by_id = chosen.join(whole, digest).select("doc_id", "component_id")
    return (described.join(by_id, "doc_id", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of word 4-grams and its class under links of similarity 0.85 or more."""
    return classes(read(spark, folder, "documents"), Similarity(words=4, percent=85))
