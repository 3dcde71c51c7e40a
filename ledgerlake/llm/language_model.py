"""Scoring texts with a smoothed n-gram model that is learned from the corpus itself.

The model is a weighted automaton. A state is the text's last words. An arc for
the next word weighs the smoothed share of those times that the word followed:
its count, plus ``strength`` times its probability in the state for one word
less, over the state's count plus ``strength``. A word without an arc is reached
over the failure arc to that shorter state, whose weight is what the smoothing
left over. A text is read once from left to right, adding up the logarithms.

The automaton is never gathered anywhere. Texts are packed into batches. Each
batch sends its distinct word sequences with their counts to the owners of the
key ranges, once, and gets back how often the whole corpus has them. These are
all the weights that reading its texts takes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import read, stored
from ledgerlake.llm.words import mix, small_batches, word_hashes

# Words in the longest counted sequence, the next word included.
ORDER = 2
# The weight of the shorter state, in words seen. Held-out texts were most probable near this value.
STRENGTH = 200.0
END = np.uint64(1)
START = np.uint64(2)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BATCH_BYTES = 8 << 20
_KEYS_PER_RANGE = 2_000_000
_PACKED = pa.schema([("doc_id", pa.int64()), ("learned", pa.bool_()), ("text", pa.large_string())])


def sequences(column: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Keys of the last one to ``order`` words at every place, and the n + 1 offsets of the texts.

    Each text has a start in front and an end behind its words. Sequences don't reach over the start.
    """
    hashes, words = word_hashes(column)
    offsets = words + 2 * np.arange(len(words))
    tokens = np.full(offsets[-1], END, np.uint64)
    is_word = np.ones(len(tokens), bool)
    is_word[offsets[:-1]] = is_word[offsets[1:] - 1] = False
    tokens[offsets[:-1]] = START
    tokens[is_word] = hashes | END  # only keys of single words and the end are odd
    keys = [tokens]
    for n in range(2, order + 1):
        before = np.append(np.uint64(0), keys[-1][:-1])
        before[offsets[:-1]] = 0
        keys.append(mix(before * _STEP + tokens + np.uint64(n)) & ~END)
    return keys, offsets


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _planes(values: np.ndarray) -> bytes:
    """Bytes of equal significance side by side, which compress well for ordered keys and for small counts."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in batches of bounded size, compressed."""
    for batch in (b for b in small_batches(batches, _BATCH_BYTES) if b.num_rows):
        columns = [batch.column(f.name).cast(f.type) for f in _PACKED]
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, _PACKED, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_batch(pa.RecordBatch.from_arrays(columns, schema=_PACKED))
        yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["texts"])


def _unpack(texts: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(texts.as_buffer()).read_all().combine_chunks()


def _counted(texts: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct sequences of a batch, and how often those of learned texts occur."""
    keys, offsets = sequences(texts.column("text"), order)
    learned = np.repeat(texts.column("learned").to_numpy().astype(np.int64), np.diff(offsets))
    return _totals(np.concatenate(keys), np.tile(learned, order))


def _ask(ranges: int, order: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, packed in zip(batch.column("batch"), batch.column("texts")):
                keys, counts = _counted(_unpack(packed), order)
                edges = np.searchsorted((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1))
                spans = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _ in spans], pa.int32()), pa.array([number.as_py()] * len(spans), pa.int64()),
                     *(pa.array([_planes(x[s]) for _, s in spans], pa.binary()) for x in (keys, counts))],
                    names=["range", "batch", "keys", "counts"])
    return ask


def _answer(table: pa.Table) -> pa.Table:
    """Corpus counts of one range of keys, for every batch in the order in which it sent its keys.

    The first row also has the range's learned tokens and distinct words.
    """
    keys = [_from_planes(x.as_buffer(), np.uint64) for x in table.column("keys")]
    known, totals = _totals(np.concatenate(keys), np.concatenate([_from_planes(x.as_buffer(), np.int64) for x in table.column("counts")]))
    answers = [_planes(totals[np.searchsorted(known, own)]) for own in keys]
    single = totals[(known & END).astype(bool)]
    tokens, words = np.zeros((2, len(keys)), np.int64)
    tokens[0], words[0] = single.sum(), (single > 0).sum()
    return pa.table({"batch": table.column("batch"), "range": table.column("range"), "totals": pa.array(answers, pa.binary()),
                     "tokens": pa.array(tokens), "words": pa.array(words)})


_SCORES = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"


def _read_texts(order: int, strength: float, total: float):
    def read_texts(packed: pa.Table, answers: pa.Table) -> pa.Table:
        texts = _unpack(packed.column("texts")[0])
        keys, offsets = sequences(texts.column("text"), order)
        known = _totals(np.concatenate(keys), np.zeros(order * len(keys[0]), np.int8))[0]
        totals = np.concatenate([_from_planes(x.as_buffer(), np.int64) for x in answers.sort_by("range").column("totals")])
        counts = [totals[np.searchsorted(known, k)] for k in keys]
        base = weight = (counts[0] + 1.0) / total
        for state, count in zip(counts, counts[1:]):
            weight = (count + strength * weight) / (np.append(0, state[:-1]) + strength)
        at = np.ones(len(base), bool)
        at[offsets[:-1]] = False  # a start is a state, but no word
        starts = offsets[:-1] - np.arange(len(offsets) - 1)
        sums = [np.add.reduceat(x[at], starts) for x in ((counts[0] > 0).astype(np.int64), np.log10(base), np.log10(weight))]
        return pa.table([texts.column("doc_id"), texts.column("learned"), pa.array(np.diff(offsets) - 1), *map(pa.array, sums)],
                        names=["doc_id", "learned", "n_tokens", "n_known", "base_score", "score"])
    return read_texts


def score(documents: DataFrame, learned: Column, order: int = ORDER, strength: float = STRENGTH) -> DataFrame:
    """The log10 probability of every text under a model of those rows for which ``learned`` is true.

    Returns per row ``doc_id``, ``learned``, ``n_tokens`` (words and one end), ``n_known`` (those in learned
    texts), ``base_score`` (each word by itself), ``score`` (each word after those before it) and
    ``train_tokens``. A null text is an empty one, which has only an end. Rows with equal ids are scored each
    by itself. Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(learned, F.lit(False)).alias("learned"),
                            F.coalesce("text", F.lit("")).alias("text"))
    packed = stored(rows.mapInArrow(_pack, "texts binary").withColumn("batch", F.monotonically_increasing_id()), "packed-texts")
    size = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    asked = packed.mapInArrow(_ask(1 + order * size // (5 * _KEYS_PER_RANGE), order), "range int, batch long, keys binary, counts binary")
    answers = stored(asked.groupBy("range").applyInArrow(_answer, "batch long, range int, totals binary, tokens long, words long"), "sequence-counts")
    tokens, words = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    scores = packed.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(
        _read_texts(order, strength, float(tokens + words + 1)), _SCORES)
    return scores.withColumn("train_tokens", F.lit(tokens).cast("long"))


def held_out(doc_id: Column, folds: int = 7, fold: int = 2) -> Column:
    """Whether a document is kept out of learning; those without an id always are."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(True))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a model of the documents that aren't held out."""
    scores = score(read(spark, folder, "documents"), ~held_out(F.col("doc_id")))
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
