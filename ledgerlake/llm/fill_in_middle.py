"""Rearranging texts so that a language model learns to fill in their middle.

A text is a row of units: a run of the letters A-Z and a-z, or any other single
character. Two cuts between units, drawn from the document's id, part it into
prefix, middle and suffix. The middle is moved to the end, behind markers, so
that a model reading from left to right sees both sides before it.

Cuts are drawn as ranks of units but made at characters. An indexable skip list
leads from one to the other. Each link of its express lanes carries how many
units and how many characters it spans, and a search adds both up on its way down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import read
from ledgerlake.llm.words import small_batches

# Each link of a lane spans this many links of the lane below.
SPAN = 16
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def unit_widths(text: str) -> np.ndarray:
    """The number of characters of each unit."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    letter = (points | 32) - np.uint32(ord("a")) < 26
    inside = letter.copy()
    inside[1:] &= letter[:-1]
    inside[:1] = False
    return np.diff(np.flatnonzero(~inside), append=len(points))


class SkipList:
    """Units in order, found by rank in a number of steps that grows with the logarithm of their count."""

    def __init__(self, widths: np.ndarray):
        units = np.ones(len(widths), np.int64)
        self.lanes = [(units, widths)]
        while len(units) > SPAN:
            starts = np.arange(0, len(units), SPAN)
            units, widths = np.add.reduceat(units, starts), np.add.reduceat(widths, starts)
            self.lanes.append((units, widths))

    def characters_before(self, rank: int) -> int:
        """The number of characters in the first ``rank`` units."""
        node = units = characters = 0
        for unit_lane, width_lane in reversed(self.lanes):
            node *= SPAN
            while node < len(unit_lane) and units + unit_lane[node] <= rank:
                units += int(unit_lane[node])
                characters += int(width_lane[node])
                node += 1
        return characters


@dataclass(frozen=True)
class Transformation:
    """How documents are rearranged.

    ``changed`` of 100 documents are rearranged, and ``suffix_first`` of 100 of
    those begin with their suffix. Another ``seed`` draws other cuts and forms.
    """

    seed: int = 1
    changed: int = 90
    suffix_first: int = 20
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def draws(self, doc_id: int | None) -> list[int]:
        """Four numbers below 2**32 that depend on the id alone; a missing id counts as an empty one."""
        digest = hashlib.sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        return np.frombuffer(digest[:16], ">u4").tolist()

    def apply(self, doc_id: int | None, text: str) -> tuple[int, str, int | None, int | None, str]:
        """Number of units, form, characters of prefix and middle, and the rearranged text."""
        widths = unit_widths(text)
        first, second, form, order = self.draws(doc_id)
        if not text or form % 100 >= self.changed or any(m in text for m in (self.prefix, self.suffix, self.middle)):
            return len(widths), PLAIN, None, None, text
        units = SkipList(widths)
        start, end = sorted(units.characters_before(h % (len(widths) + 1)) for h in (first, second))
        prefix, middle, suffix = text[:start], text[start:end], text[end:]
        if order % 100 < self.suffix_first:
            return (len(widths), SUFFIX_FIRST, start, end - start,
                    f"{self.suffix}{suffix}{self.prefix}{prefix}{self.middle}{middle}")
        return (len(widths), PREFIX_FIRST, start, end - start,
                f"{self.prefix}{prefix}{self.suffix}{suffix}{self.middle}{middle}")

    def restored(self, form: Column, output: Column) -> Column:
        """The original text, rebuilt from a rearranged one and its form."""
        def between(opening: str, closing: str) -> Column:
            rest = F.split_part(output, F.lit(opening), F.lit(2))
            return F.split_part(rest, F.lit(closing), F.lit(1))

        middle = F.split_part(output, F.lit(self.middle), F.lit(2))
        return (F.when(form == PREFIX_FIRST, F.concat(
                    between(self.prefix, self.suffix), middle, between(self.suffix, self.middle)))
                .when(form == SUFFIX_FIRST, F.concat(
                    between(self.prefix, self.middle), middle, between(self.suffix, self.prefix)))
                .otherwise(output))


def rearrange(documents: DataFrame, how: Transformation = Transformation()) -> DataFrame:
    """Every row's text with its middle moved to the end.

    Returns ``doc_id``, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``. A null text
    is an empty one. Empty texts, texts that contain a marker and a share of the others stay ``plain``:
    their output is the text itself, and the two counts are null. Rows with equal ids are cut alike.
    Other columns are ignored.
    """
    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids = batch.column("doc_id")
            rows = [how.apply(i, text or "") for i, text in zip(ids.to_pylist(), batch.column("text").to_pylist())]
            columns = list(zip(*rows)) or [()] * 5
            kinds = pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()
            yield pa.RecordBatch.from_arrays(
                [ids, *map(pa.array, columns, kinds)],
                names=["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        rearranged, "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string")


def middle_filling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in the middle: its form and cuts, and digests of the result and of the text rebuilt from it."""
    how = Transformation()
    restored = how.restored(F.col("form"), F.col("output"))
    return rearrange(read(spark, folder, "documents"), how).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
