"""Finding benchmark items in documents despite small edits.

Texts are compared without case, punctuation and runs of white space. If a
passage equals an item but for k edits, the two share at least
length - q + 1 - k * q substrings of q characters, on nearly the same diagonal
(position in the document minus position in the item). So shared substrings
are counted in overlapping bands of diagonals, bands with too few are dropped,
and the rest are verified by an alignment that stays within its band.

Documents often hold only a part of an item, such as a question without its
answer. So overlapping parts of each item are searched for in the same way.
Items too short for edits to be told from chance are found word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import read
from ledgerlake.llm.words import IS_SPACE, LOWER, mix, text_bytes

# Substring length, edits allowed in a hundred characters, and the shortest item that may have edits.
GRAM = 12
EDIT_PERCENT = 5
LEAST_CHARS = 40
# Parts of this length start at every so many characters of an item, so any 49 characters of it hold a whole part.
PART_CHARS = 40
PART_STEP = 10
# Items are sent to the executors in blocks of about this size, one pass over the documents each. The index
# of a block takes some 20 bytes for each character.
BLOCK_CHARS = 4_000_000
_FILTER_BITS = 22
# Texts are searched together up to about this many bytes.
_CHUNK_BYTES = 1 << 20
_FOUND = "doc_id long, item_id long, start long, end long, edits long"

_BYTE = np.arange(256)
_WORD_BYTE = (_BYTE >= 128) | ((_BYTE >= 48) & (_BYTE <= 57)) | ((_BYTE >= 65) & (_BYTE <= 90)) | (
    (_BYTE >= 97) & (_BYTE <= 122))


def plain(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters, digits and single spaces, and the place in ``data`` of each byte kept."""
    kept = np.flatnonzero(_WORD_BYTE[data] | IS_SPACE[data])
    out = np.where(IS_SPACE[data[kept]], 32, LOWER[data[kept]]).astype(np.uint8)
    single = np.ones(len(out), bool)
    single[1:] = (out[1:] != 32) | (out[:-1] != 32)
    return out[single], kept[single]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes at each position."""
    n = len(data) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    four = np.zeros(n + GRAM - 4, np.uint64)
    for k in range(4):
        four |= data[k:k + len(four)].astype(np.uint64) << np.uint64(8 * k)
    return mix(four[:n] * np.uint64(0x9E3779B97F4A7C15) + (four[4:n + 4] << np.uint64(32) | four[8:n + 8]))


class ShortItems:
    """Items that are found word for word, by a hash of all their bytes."""

    _BASE = 0x9E3779B97F4A7C15

    def __init__(self, items: list[tuple[int, bytes]]):
        self.ids: dict[bytes, list[int]] = {}
        for item, text in items:
            self.ids.setdefault(text, []).append(item)
        by_length: dict[int, list[int]] = {}
        for text in self.ids:
            sums, _ = self._sums(np.frombuffer(text, np.uint8))
            by_length.setdefault(len(text), []).append(int(sums[-1]))
        self.hashes = {length: np.array(hashes, np.uint64) for length, hashes in by_length.items()}

    def _sums(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Running sums of the bytes over powers of the base, and the powers that shift a sum to any place."""
        over, power = (np.full(len(text) + 1, b, np.uint64) for b in (pow(self._BASE, -1, 1 << 64), self._BASE))
        over[0] = power[0] = 1
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(text * np.cumprod(over)[:-1], out=sums[1:])
        return sums, np.cumprod(power)

    def find(self, text: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Row, item id, start and end of every item between word edges in joined plain texts that end at ``ends``."""
        if not self.ids or not len(text):
            return
        sums, power = self._sums(text)
        edge = np.zeros(len(text) + 1, bool)
        edge[:-1] = text == 32
        edge[ends] = True
        first = np.zeros(len(text) + 1, bool)
        first[1:] = edge[:-1] & (text == 32)
        first[0] = first[ends] = True
        starts = np.flatnonzero(first)
        for length, hashes in self.hashes.items():
            at = starts[starts + length <= len(text)]
            at = at[edge[at + length]]
            for start in at[np.isin((sums[at + length] - sums[at]) * power[at], hashes)].tolist():
                row = int(np.searchsorted(ends, start, "right"))
                if start + length <= ends[row]:
                    for item in self.ids.get(text[start:start + length].tobytes(), ()):
                        yield row, item, start, start + length


def aligned(text: bytes, item: bytes, most: int) -> tuple[int, int, int] | None:
    """Where ``item`` lies in ``text`` with the fewest edits, as edits, start and end; None if over ``most``.

    ``text`` is the region of a band, so the item may start at any of its
    first 2 * ``most`` + 1 places, and cells further off the diagonal are left out.
    """
    width = max(len(text) - len(item), 0) + most
    far = most + 1
    before = {j: (0, j) for j in range(0, min(len(text), width + most) + 1)}
    for i, letter in enumerate(item, 1):
        row: dict[int, tuple[int, int]] = {}
        for j in range(max(0, i - most), min(len(text), i + width) + 1):
            cost, start = before.get(j, (far, 0))
            best = (cost + 1, start)
            if j:
                cost, start = before.get(j - 1, (far, 0))
                best = min(best, (cost + (text[j - 1] != letter), start))
                cost, start = row.get(j - 1, (far, 0))
                best = min(best, (cost + 1, start))
            if best[0] <= most:
                row[j] = best
        if not row:
            return None
        before = row
    (edits, start), end = min((v, j) for j, v in before.items())
    return edits, start, end


class Items:
    """A block of benchmark items, indexed by their substrings.

    Parts are numbered behind the whole items. They have no entries of their own
    in the index: a substring of an item lies in those parts that cover its place.
    """

    def __init__(self, items: list[tuple[int, str]], edit_percent: int, least_chars: int = LEAST_CHARS):
        plains = [(i, plain(np.frombuffer((text or "").encode(), np.uint8))[0]) for i, text in items]
        plains = [(i, text[int(text[0] == 32):len(text) - int(text[-1] == 32)]) for i, text in plains if len(text)]
        plains = [(i, text) for i, text in plains if len(text)]
        self.short = ShortItems([(i, text.tobytes()) for i, text in plains if len(text) < least_chars])
        plains = [(i, text) for i, text in plains if len(text) >= least_chars]
        self.wholes = len(plains)
        self.ids, self.texts = [i for i, _ in plains], [text.tobytes() for _, text in plains]
        lengths = np.array([len(t) for t in self.texts], np.int64)
        # Parts begin at every PART_STEP characters, and the last one ends with the item.
        last = lengths - PART_CHARS
        self.steps = np.where(last > 0, -(-last // PART_STEP), 0)
        self.first_part = self.wholes + np.cumsum(self.steps + (last > 0)) - self.steps - (last > 0)
        self.parent = np.repeat(np.arange(self.wholes, dtype=np.int32), self.steps + (last > 0))
        number = np.arange(self.wholes, self.wholes + len(self.parent)) - self.first_part[self.parent]
        self.start = np.minimum(number * PART_STEP, last[self.parent]).astype(np.int32)
        self.lengths = np.append(lengths, np.full(len(self.parent), PART_CHARS)).astype(np.int32)
        self.budget = self.lengths * edit_percent // 100
        self.least = np.maximum(1, self.lengths - GRAM + 1 - self.budget * GRAM)
        grams = [gram_hashes(text) for _, text in plains]
        hashes = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(grams), dtype=np.int32), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g), dtype=np.int32) for g in grams] or [np.zeros(0, np.int32)])[order]
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self._slot(self.hashes)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def shared(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position, item and diagonal of every substring that the text and an item or a part share."""
        at = np.flatnonzero(self.seen[self._slot(hashes)])
        first, last = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
        times = last - first
        at = np.repeat(at, times)
        entry = np.repeat(first - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(len(at))
        item, place = self.item[entry].astype(np.int64), self.place[entry].astype(np.int64)
        found = [(at, item, at - place)]
        inside = PART_CHARS - GRAM  # the last place in a part where a substring fits
        for back in range(inside // PART_STEP + 1):
            step = place // PART_STEP - back
            fits = (step >= 0) & (step < self.steps[item]) & (place - step * PART_STEP <= inside)
            found.append((at[fits], (self.first_part[item] + step)[fits], (at - place + step * PART_STEP)[fits]))
        end = self.lengths[item] - PART_CHARS
        fits = (end > 0) & (place >= end)
        found.append((at[fits], (self.first_part[item] + self.steps[item])[fits], (at - place + end)[fits]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def described(self, which: int) -> tuple[int, bytes]:
        """The item's id and the text of a whole item or a part."""
        if which < self.wholes:
            return self.ids[which], self.texts[which]
        item, start = self.parent[which - self.wholes], self.start[which - self.wholes]
        return self.ids[item], self.texts[item][start:start + PART_CHARS]

    def regions(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Item, and lowest and highest diagonal, of bands that share enough substrings."""
        at, item, diagonal = self.shared(hashes)
        width = 2 * self.budget[item] + 1
        for shift in (0, 1):  # two layers of bands, each half a band apart from the other
            band = (diagonal + shift * width) // (2 * width)
            key = np.stack([item, band])
            order = np.lexsort(key[::-1])
            edges = np.flatnonzero(np.concatenate([[True], (np.diff(key[:, order]) != 0).any(0)])) if len(at) else at
            for start, end in zip(edges.tolist(), [*edges[1:].tolist(), len(at)]):
                here = order[start:end]
                which = int(item[here[0]])
                if len(here) >= self.least[which] and len(np.unique(at[here])) >= self.least[which]:
                    yield which, int(diagonal[here].min()), int(diagonal[here].max())

    def worth_searching(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Which of several joined plain texts may share enough substrings with any item."""
        hits, found = np.flatnonzero(self.seen[self._slot(gram_hashes(text))]), [np.zeros(0, np.int64)]
        for kind in (slice(None, self.wholes), slice(self.wholes, None)):
            if len(self.least[kind]):
                least = int(self.least[kind].min())
                first, last = hits[:max(0, len(hits) - least + 1)], hits[least - 1:]
                dense = last - first <= (self.lengths + self.budget)[kind].max()
                rows = np.searchsorted(ends, first[dense], "right")
                found.append(rows[(last[dense] < ends[np.minimum(rows, len(ends) - 1)]) & (rows < len(ends))])
        return np.unique(np.concatenate(found))

    def find(self, text: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Item id, start, end and edits of every item in a plain text, at its best place in each region.

        Parts that overlap are one stretch, with the most edits that any of
        them has. Parts of an item that is there as a whole are left out.
        """
        found: dict[tuple[int, int, int], int] = {}
        parts: list[tuple[int, int, int, int]] = []
        for which, low, high in self.regions(gram_hashes(text)):
            most = int(self.budget[which])
            start = max(0, low - most)
            item, wanted = self.described(which)
            region = text[start:high + len(wanted) + most].tobytes()
            exact = region.find(wanted)
            hit = (0, exact, exact + len(wanted)) if exact >= 0 else aligned(region, wanted, most)
            if hit and which < self.wholes:
                found[item, start + hit[1], start + hit[2]] = hit[0]
            elif hit:
                parts.append((item, start + hit[1], start + hit[2], hit[0]))
        wholes: dict[int, list[tuple[int, int]]] = {}
        for item, start, end in found:
            wholes.setdefault(item, []).append((start, end))
        stretches: list[tuple[int, int, int, int]] = []
        for item, start, end, edits in sorted(parts):
            if any(start < b and a < end for a, b in wholes.get(item, ())):
                continue
            if stretches and stretches[-1][0] == item and start <= stretches[-1][2]:
                _, start, last, before = stretches.pop()
                end, edits = max(end, last), max(edits, before)
            stretches.append((item, start, end, edits))
        return [*((*where, edits) for where, edits in found.items()), *stretches]


def _occurrences(items: Items, column: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
    """Row, item id, start, end and edits of every item in a column of texts."""
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _CHUNK_BYTES)))
        last = min(last, len(column))
        low = offsets[first]
        text, places = plain(data[low:offsets[last]])
        ends = np.searchsorted(places, offsets[first + 1:last + 1] - low)
        for row, item, start, end in items.short.find(text, ends):
            own = data[offsets[first + row]:offsets[first + row + 1]]
            chars = np.cumsum(np.concatenate([[0], (own & 0xC0) != 0x80]))
            begin = offsets[first + row] - low
            yield first + row, item, int(chars[places[start] - begin]), int(chars[places[end - 1] - begin + 1]), 0
        for row in first + items.worth_searching(text, ends):
            own = data[offsets[row]:offsets[row + 1]]
            text_of_row, places_of_row = plain(own)
            for item, start, end, edits in items.find(text_of_row):
                chars = np.cumsum(np.concatenate([[0], (own & 0xC0) != 0x80]))
                yield int(row), item, int(chars[places_of_row[start]]), int(chars[places_of_row[end - 1] + 1]), edits
        first = last


def _search(items):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = items.value
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            rows = [(ids[row], *found) for row, *found in _occurrences(block, batch.column("text"))]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=["doc_id", "item_id", "start", "end", "edits"])
    return search


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size, read one after the other."""
    block, size = [], 0
    for row in benchmark.where(F.length("text") > 0).select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_items(documents: DataFrame, benchmark: DataFrame, edit_percent: int = EDIT_PERCENT,
               least_chars: int = LEAST_CHARS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Where benchmark items, or parts of them, occur in documents: ``doc_id``, ``item_id``, ``start``, ``end`` and ``edits``.

    ``start`` and ``end`` count characters of the text, end exclusive. Null and
    empty texts hold nothing. Items under ``least_chars`` are found only as
    whole words without edits. Repeated items are found once each.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = spark.createDataFrame([], _FOUND)
    for block in _blocks(benchmark, block_chars):
        items = spark.sparkContext.broadcast(Items(block, edit_percent, least_chars))
        found = found.union(texts.mapInArrow(_search(items), _FOUND))
    return found


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the place of the item."""
    return find_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
