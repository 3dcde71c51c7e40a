"""Finding personal data with patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
The random field then looks at what the patterns leave: everything in a text
that is built like such data. Each of these spots is a node. It has a potential
from its shape, and shares potentials with other spots of the text that repeat
its digits or its name, however far away. Messages between them settle labels
that agree across the document. A phone number written once in full and later
without its prefix is found both times.

Potentials are estimated from all documents, by how often the patterns confirm
spots of a shape and how often linked spots have the same label.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import read

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Numbers start after a non-digit, which changes no match and keeps long runs of digits linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"(?<![0-9])[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile("[0-9@]")
_NOT_DIGIT = re.compile("[^0-9]+")
_NUMBER_LIKE = re.compile(r"[0-9().\x20-]{6,}")
_NUMBER_START = re.compile("[(0-9]")
_WORD = re.compile(r"\S+")

# Messages are final when none of them changes by more than this.
SETTLED = 1e-3
_TAIL = 7  # digits that two numbers must share at either end to be linked
_MOST_DIGITS = 20
_SMOOTHING = 1.0

Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their @ so that long words cost no more than others."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(_LOCAL))
        host = _HOST.match(text, at + 1) if local else None
        if host:
            yield at - local, host.end()
        free = host.end() if host else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """All matches of the patterns, by start and kind. Matches of one kind never overlap."""
    if not _HINT.search(text):
        return []
    found = [(start, 0, end) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(part.lstrip("0").rjust(3, "0") <= "255" and len(part.lstrip("0")) <= 3 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def _number_spots(text: str) -> Iterator[tuple[int, int]]:
    """Six characters or more of numbers, with a plus sign or a bracket in front; each run of such characters is read once."""
    for run in _NUMBER_LIKE.finditer(text):
        first = _NUMBER_START.search(run[0])
        end = run.start() + len(run[0].rstrip("(). -"))
        if first and end - run.start() - first.start() >= 6:
            start = run.start() + first.start()
            yield start - (text[start - 1:start] == "+"), end


def _address_spots(text: str) -> Iterator[tuple[int, int]]:
    """Every @ with what stands around it up to white space or the next @; the part between two belongs to the first."""
    if "@" not in text:
        return
    for word in _WORD.finditer(text):
        first, *rest = word[0].split("@")
        start, at = word.start(), word.start() + len(first)
        for part in rest:
            yield start, at + 1 + len(part)
            start = at = at + 1 + len(part)


@dataclass
class Spots:
    """The nodes of one text: where they lie, their shapes, links between them, and labels that patterns gave."""

    places: list[tuple[int, int]]
    shapes: list[str]
    links: list[tuple[int, int]]
    labels: np.ndarray


def spots(text: str, found: list[Span]) -> Spots:
    """Everything built like personal data. Each spot is linked with the last one that shares an end or a name."""
    places, shapes, links, last = [], [], [], {}
    for node, (start, end) in enumerate(sorted([*_number_spots(text), *_address_spots(text)])):
        spot = text[start:end]
        if "@" in spot:
            name, _, host = spot.lower().partition("@")
            keys = [("@", name.strip(".,;:()<>\"'"))] if name else []
            shape = f"@ {bool(name):d}{'.' in host.strip('.'):d}"
        else:
            digits = _NOT_DIGIT.sub("", spot)
            keys = [("first", digits[:_TAIL]), ("last", digits[-_TAIL:])] if len(digits) >= _TAIL else []
            shape = f"{min(len(digits), _MOST_DIGITS)} {spot[0] == '+':d}{spot.count('.') == 3:d}{'(' in spot:d}{'-' in spot:d}"
            if 12 <= len(digits) <= 19:  # a wrong check digit speaks against a card
                shape += f" {luhn(digits):d}"
        places.append((start, end))
        shapes.append(shape)
        links += sorted({(last[k], node) for k in keys if k in last})
        last.update(dict.fromkeys(keys, node))
    labels, k = np.full(len(places), -1), 0
    for node, (start, end) in enumerate(places):
        while k < len(found) and found[k][2] <= start:
            k += 1
        if k < len(found) and found[k][0] < end:
            labels[node] = found[k][1]
    return Spots(places, shapes, links, labels)


@dataclass
class Potentials:
    """Log-probabilities of the labels by shape, and how strongly linked spots agree."""

    shapes: dict[str, np.ndarray]
    agreement: float


def further_spans(text: str, found: list[Span], potentials: Potentials) -> list[Span]:
    """Spots that the patterns missed and that the random field labels as personal data."""
    nodes = spots(text, found)
    if (nodes.labels >= 0).all():
        return []
    flat = np.log(np.full(NONE + 1, 1 / (NONE + 1)))
    own = np.array([potentials.shapes.get(shape, flat) for shape in nodes.shapes])
    seen = np.flatnonzero(nodes.labels >= 0)
    own[seen] = -50.0
    own[seen, nodes.labels[seen]] = 0.0
    a, b = np.array(nodes.links, np.int64).reshape(-1, 2).T
    source, target = np.concatenate([a, b]), np.concatenate([b, a])
    back = np.concatenate([np.arange(len(a)) + len(a), np.arange(len(a))])
    messages, change, step = np.zeros((len(source), NONE + 1)), float(len(source)), 0.5
    while change > SETTLED:
        total = own.copy()
        np.add.at(total, target, messages)
        sent = total[source] - messages[back]
        # A link favours equal labels: either the label itself, or any label at a penalty.
        rest = np.logaddexp.reduce(sent, axis=1, keepdims=True) - potentials.agreement
        new = np.logaddexp(sent, rest)
        moved = step * (new - np.logaddexp.reduce(new, axis=1, keepdims=True) - messages)
        messages, change = messages + moved, np.abs(moved).max()
        step *= 0.99  # messages that go round in circles settle too
    total = own.copy()
    np.add.at(total, target, messages)
    best = total.argmax(1)
    return [(start, int(best[k]), end) for k, (start, end) in enumerate(nodes.places)
            if nodes.labels[k] < 0 and best[k] != NONE]


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each shape has each label, and linked spots have equal or different ones."""
    counts: Counter[tuple[str, int]] = Counter()
    for batch in batches:
        for text in batch.column("text").to_pylist():
            if text and _HINT.search(text):
                nodes = spots(text, pattern_spans(text))
                counts.update(zip(nodes.shapes, np.where(nodes.labels < 0, NONE, nodes.labels).tolist()))
                for a, b in nodes.links:
                    if min(nodes.labels[a], nodes.labels[b]) >= 0:
                        counts["link", int(nodes.labels[a] == nodes.labels[b])] += 1
    yield pa.RecordBatch.from_arrays(
        [pa.array([k for k, _ in counts], pa.string()), pa.array([v for _, v in counts], pa.int32()),
         pa.array(counts.values(), pa.int64())], names=["shape", "label", "n"])


def estimate(texts: DataFrame) -> Potentials:
    """Potentials from all of ``text``. There are a few hundred shapes at most, whatever the number of texts."""
    rows = texts.select("text").mapInArrow(_evidence, "shape string, label int, n long")
    tables: dict[str, np.ndarray] = {}
    for shape, label, n in rows.groupBy("shape", "label").agg(F.sum("n")).collect():
        tables.setdefault(shape, np.full(NONE + 1, _SMOOTHING))[label] += n
    differ, equal = tables.pop("link", np.full(NONE + 1, _SMOOTHING))[:2]
    return Potentials({k: np.log(v / v.sum()) for k, v in tables.items()}, float(np.log((equal + 9) / differ)))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _find(potentials: Potentials):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                found = pattern_spans(text)
                more = further_spans(text, found, potentials) if _HINT.search(text) else []
                counts = Counter(kind for _, kind, _ in found)
                rows.append([*(counts[k] for k in range(NONE)), _joined(found), _joined(sorted(found + more))])
            columns = list(zip(*rows)) or [()] * (NONE + 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns[:NONE]],
                 *[pa.array(c, pa.string()) for c in columns[NONE:]]],
                names=["doc_id", *[f"n_{k}" for k in KINDS], "pattern_spans", "spans"])
    return find


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Per row: counts of pattern matches by kind, their spans, and all spans, as kind:start:end.

    Positions count characters from 0, ends exclusive. A null text is an empty one.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return texts.mapInArrow(_find(estimate(texts)), f"doc_id long, {counts}, pattern_spans string, spans string")


def personal_data_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much personal data of each kind its text holds, and where all of it lies."""
    found = find_personal_data(read(spark, folder, "documents"))
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2("pattern_spans", 256).alias("base_sha256"), "spans")
