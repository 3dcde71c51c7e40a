"""A cuckoo filter over 64-bit keys: approximate membership that supports deletion."""

from __future__ import annotations

import numpy as np

from ledgerlake.llm.words import mix

SLOTS = 4
FULL = 0.85
_MOST_MOVES = 2000


class FilterFull(Exception):
    """The filter has no room for further keys; build a larger one."""


class CuckooFilter:
    """16-bit fingerprints in buckets of four; a key may lie in either of its two buckets.

    Keys must be distinct, and only keys that were added may be removed. The
    filter never misses a key that it holds; about one absent key in 8,000
    seems present.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def for_keys(cls, n: int) -> "CuckooFilter":
        buckets = 1 << max(2, int(np.ceil(np.log2(max(n, 1) / (SLOTS * FULL)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scrambled = mix(keys.astype(np.uint64))
        marks = np.maximum(scrambled >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        first = (scrambled & np.uint64(len(self.table) - 1)).astype(np.int64)
        return marks, first, self._other(marks, first)

    def _other(self, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (mix(marks.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(keys)
        wanted = marks[:, None]
        return (self.table[first] == wanted).any(1) | (self.table[second] == wanted).any(1)

    def add(self, keys: np.ndarray) -> None:
        marks, buckets, _ = self._places(keys)
        for move in range(_MOST_MOVES):
            for _ in range(2):
                marks, buckets = self._fill(marks, buckets)
                buckets = self._other(marks, buckets)
            if not len(marks):
                return
            # One key per bucket takes the place of an older one, which moves to its other bucket.
            _, chosen = np.unique(buckets, return_index=True)
            slot = move % SLOTS
            evicted = self.table[buckets[chosen], slot].copy()
            self.table[buckets[chosen], slot] = marks[chosen]
            marks[chosen] = evicted
            buckets[chosen] = self._other(evicted, buckets[chosen])
        raise FilterFull(f"{len(marks)} keys found no place")

    def _fill(self, marks: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put keys into free slots of their buckets; returns those that found none."""
        for slot in range(SLOTS):
            free = np.flatnonzero(self.table[buckets, slot] == 0)
            _, one = np.unique(buckets[free], return_index=True)
            placed = free[one]
            self.table[buckets[placed], slot] = marks[placed]
            left = np.ones(len(marks), bool)
            left[placed] = False
            marks, buckets = marks[left], buckets[left]
        return marks, buckets

    def remove(self, keys: np.ndarray) -> None:
        for mark, *places in zip(*self._places(keys)):
            for bucket in places:
                found = np.flatnonzero(self.table[bucket] == mark)
                if len(found):
                    self.table[bucket, found[0]] = 0
                    break
