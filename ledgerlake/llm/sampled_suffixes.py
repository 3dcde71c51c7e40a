"""Sampling suffixes of texts so that equal passages are sampled at equal places.

Of all runs of ``GRAM`` bytes in a window of ``span`` bytes, the one with the
smallest hash is the window's anchor. It depends on the window's contents
alone, so equal windows have their anchors at the same place. Windows that start
next to each other mostly share theirs, and make up one sample: about one
for every ninety bytes at a span of 200.
"""

from __future__ import annotations

import numpy as np

from ledgerlake.llm.words import _powers, mix

GRAM = 32
_BASE = np.uint64(0xD1342543DE82EF95)
_CHUNK = 1 << 20
_POWER = _powers(_BASE, _CHUNK + 4096)
_INVERSE = _powers(np.uint64(pow(int(_BASE), -1, 1 << 64)), _CHUNK + 4096)
_PLACE = np.uint64((1 << 24) - 1)


class Rolling:
    """Hashes of any part of a piece of at most about a megabyte."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWER[:len(data)], out=self.sums[1:])

    def parts(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _INVERSE[starts] ^ (ends - starts).astype(np.uint64))


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def samples(data: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, Rolling]:
    """The first window start, the last one, and the anchor of each sample of a piece."""
    rolling = Rolling(data)
    at = np.arange(len(data) - GRAM + 1)
    keyed = rolling.parts(at, at + GRAM) & ~_PLACE | at.astype(np.uint64)
    anchors = (_window_minimum(keyed, span - GRAM + 1) & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    return first, np.append(first[1:], len(anchors)) - 1, anchors[first], rolling
