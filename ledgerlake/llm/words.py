"""Vectorized word hashing over Arrow string columns.

A word is a maximal run of bytes other than ASCII white space (0x20 and
0x09-0x0D) with A-Z lower-cased. These bytes never occur inside a multi-byte
UTF-8 character, so whole columns are split on their bytes at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_BYTE = np.arange(256, dtype=np.uint64)
LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
IS_SPACE = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A fixed random value per byte, with upper case mapped to lower case.
_VALUE = mix(LOWER.astype(np.uint64) + np.uint64(1))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, base, np.uint64))])


_POWER = _powers(_BASE, _BLOCK)
_INVERSE_POWER = _powers(np.uint64(pow(int(_BASE), -1, 1 << 64)), _BLOCK)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the n + 1 offsets of the texts within them; null is empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.fill_null("").cast(pa.large_string())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def small_batches(batches: Iterable[pa.RecordBatch], most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most_bytes`` of memory, but for single rows that are larger."""
    for batch in batches:
        rows = max(1, batch.num_rows * most_bytes // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            if part.num_rows > 1 and part.nbytes > 2 * most_bytes:
                yield from small_batches([part.slice(0, part.num_rows // 2), part.slice(part.num_rows // 2)], most_bytes)
            else:
                yield part


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the n + 1 offsets of each text's words."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(IS_SPACE[data], out=inside[:-1])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    ends_mask = np.zeros(len(data) + 1, bool)
    ends_mask[1:] = inside[:-1] & (~inside[1:] | begins[1:])
    return starts, np.flatnonzero(ends_mask), np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's lower-cased bytes.

    Spans must be in order and not overlap. Differences of a running
    polynomial sum give all hashes of a block of bytes in a few array passes.
    """
    out = np.zeros(len(starts), np.uint64)
    for low in range(0, len(data), _BLOCK):
        high = min(low + _BLOCK, len(data))
        first, last = np.searchsorted(ends, low, "right"), np.searchsorted(starts, high)
        if first >= last:
            continue
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_VALUE[data[low:high]] * _POWER[:high - low], out=total[1:])
        begin = np.maximum(starts[first:last], low)
        part = (total[np.minimum(ends[first:last], high) - low] - total[begin - low]) * _INVERSE_POWER[begin - low]
        shift = begin - starts[first:last]  # over 0 where the span began in an earlier block
        for k in np.flatnonzero(shift):
            part[k] = int(part[k]) * pow(int(_BASE), int(shift[k]), 1 << 64) % (1 << 64)
        out[first:last] += part
    return mix(out ^ (ends - starts).astype(np.uint64))


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and the n + 1 offsets of each text's words."""
    data, offsets = text_bytes(column)
    starts, ends, words = word_spans(data, offsets)
    return span_hashes(data, starts, ends), words


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every ``width`` consecutive values, by the first one's position."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    out = hashes[:len(hashes) - width + 1].copy()
    for k in range(1, width):
        out = mix(out * _BASE + hashes[k:len(hashes) - width + 1 + k])
    return out
