"""A fixed-size set of marks that all executors can read: exact for "not marked", rarely wrong for "marked"."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import mix

BITS = 27
_SLICE_BITS = 22
_SCHEMA = "part int, slice int, marks binary"


def _slots(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.uint64)) >> np.uint64(64 - BITS)).astype(np.int64)


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    marked = np.zeros(1 << BITS, bool)
    for batch in batches:
        marked[_slots(batch.column(0).to_numpy())] = True
    slices = np.flatnonzero(marked.reshape(-1, 1 << _SLICE_BITS).any(1))
    packed = np.packbits(marked).reshape(-1, 1 << _SLICE_BITS - 3)
    yield pa.RecordBatch.from_arrays([pa.array(slices.astype(np.int32)), pa.array([packed[k].tobytes() for k in slices], pa.binary())],
                                     names=["slice", "marks"])


def _unite(table: pa.Table) -> pa.Table:
    total = np.zeros(1 << _SLICE_BITS - 3, np.uint8)
    for marks in table.column("marks"):
        total |= np.frombuffer(marks.as_buffer(), np.uint8)
    return pa.table({"part": pa.array([0], pa.int32()), "slice": table.column("slice")[:1],
                     "marks": pa.array([total.tobytes()], pa.binary())})


def marks_of(keys: DataFrame) -> Broadcast:
    """The marks of a table's only column, of 64-bit keys that aren't null: 16 MB for any number of keys."""
    parts = keys.mapInArrow(_mark, "slice int, marks binary").select(
        F.pmod(F.spark_partition_id(), F.lit(1000)).alias("part"), "slice", "marks")
    parts = parts.groupBy("part", "slice").applyInArrow(_unite, _SCHEMA).groupBy("slice").applyInArrow(_unite, _SCHEMA)
    packed = np.zeros((1 << BITS - _SLICE_BITS, 1 << _SLICE_BITS - 3), np.uint8)
    for row in parts.toLocalIterator():
        packed[row["slice"]] = np.frombuffer(row["marks"], np.uint8)
    return keys.sparkSession.sparkContext.broadcast(packed.reshape(-1))


def marked(marks: Broadcast, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be marked."""
    slots = _slots(keys)
    return (marks.value[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1).astype(bool)
