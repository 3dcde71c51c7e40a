"""Telling the language of texts, first by family and then among the languages of that family.

A text is described by how often short runs of bytes occur in it. Between every two
families, and between every two languages of one family, stands a linear support
vector machine that has learned from labelled texts. The family that wins most of its
contests is chosen, and then its language that does. So languages that are hard to
tell apart are only compared with each other, on what separates just these two.

Each machine learns in a task of its own, from a bounded number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.language_model import held_out
from ledgerlake.llm.tables import read, stored
from ledgerlake.llm.words import mix, small_batches, text_bytes

# Languages of each family, by ISO 639 code. A language that isn't listed is a family of its own.
FAMILIES = {
    "Germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "Romance": "ca es fr gl it la oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd gv",
    "Indic": "as bn gu hi mr ne or pa sa si ur",
    "Iranian": "fa ku ps tg",
    "Turkic": "az ba kk ky tk tr tt ug uz",
    "Uralic": "et fi hu",
    "Semitic": "am ar he mt ti",
    "Dravidian": "kn ml ta te",
    "Austronesian": "id jv mg mi ms su tl",
    "Bantu": "rw sn sw xh zu",
}
UNKNOWN = "und"
# About so many labelled texts are drawn of each language, and of each family evenly among its languages.
TEXTS_PER_CLASS = 400
LONGEST_RUN = 4
SLOTS = 1 << 13
COST = 10.0
TOLERANCE = 0.01
_DRAWS = 1_000_000
_ROWS = 1024
_LETTER = r"\p{L}"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Few enough rows at a time for their profiles to fit in memory."""
    for batch in small_batches(batches, 1 << 20):
        for start in range(0, max(1, batch.num_rows), _ROWS):
            yield batch.slice(start, _ROWS)


def profiles(column: pa.Array) -> np.ndarray:
    """One row per text: the square roots of the shares of its runs of one to four bytes, hashed into slots.

    Upper case counts as lower case, and everything between ASCII letters and other characters as one space.
    """
    data, offsets = text_bytes(pc.utf8_lower(column.cast(pa.large_string())))
    blank = ((data < 97) | (data > 122)) & (data < 128)
    kept = np.append(True, ~(blank[1:] & blank[:-1])) if len(data) else blank
    letters = np.where(blank, 32, data)[kept].astype(np.uint64)
    offsets = np.append(0, np.cumsum(kept))[offsets]
    runs, codes = np.zeros(len(letters), np.uint64), []
    for n in range(1, LONGEST_RUN + 1):
        runs = (runs[:len(letters) - n + 1] << np.uint64(8)) | letters[n - 1:]
        codes.append((mix(runs + np.uint64(n << 40)) % np.uint64(SLOTS)).astype(np.int32))
    out = np.zeros((len(column), SLOTS), np.float32)
    for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        for n, code in enumerate(codes):
            if end - n > start:
                out[row] += np.bincount(code[start:end - n], minlength=SLOTS)
    return np.sqrt(out / np.maximum(out.sum(1, keepdims=True), 1))


def separate(rows: np.ndarray, sides: np.ndarray, cost: float = COST) -> np.ndarray:
    """Weights of the linear support vector machine that tells rows of side 1 from those of side -1, the offset last.

    Each step sets one row's multiplier to its best value, until a pass over all rows changes none of them much.
    """
    rows = np.column_stack([rows, np.ones(len(rows))]).astype(np.float64)
    alike = rows @ rows.T * np.outer(sides, sides)
    multipliers, margins, change = np.zeros(len(rows)), np.zeros(len(rows)), cost
    while change > TOLERANCE * cost:
        change = 0.0
        for k in range(len(rows)):
            new = min(max(multipliers[k] + (1 - margins[k]) / alike[k, k], 0.0), cost)
            if new != multipliers[k]:
                change = max(change, abs(new - multipliers[k]))
                margins += (new - multipliers[k]) * alike[k]
                multipliers[k] = new
    return (multipliers * sides) @ rows


@dataclass
class Contests:
    """Classes, and the machines between every two of them: first and second class, and weights in favour of the first."""

    classes: list[str]
    pairs: np.ndarray
    weights: np.ndarray

    def decide(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class that wins most contests, by the sum of its margins where equal, and its narrowest margin."""
        margins = np.full((len(rows), len(self.classes), len(self.classes)), np.nan)
        if len(self.pairs):
            found = rows @ self.weights[:, :-1].T + self.weights[:, -1]
            first, second = self.pairs.T
            margins[:, first, second], margins[:, second, first] = found, -found
        won = (margins > 0).sum(2) + np.tanh(np.nansum(margins, 2) / len(self.classes)) / 2.01
        best = won.argmax(1)
        own = margins[np.arange(len(rows)), best]
        return best, np.where(np.isnan(own), np.inf, own).min(1)


@dataclass
class Model:
    """Contests between the families, and between the languages of each family."""

    families: Contests
    languages: dict[str, Contests]

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Each text's language, and a score from 0 to 1 that is 0.5 where its narrowest contest was even."""
        rows = profiles(column)
        family, margin = self.families.decide(rows)
        names = np.full(len(rows), UNKNOWN, object)
        for k, name in enumerate(self.families.classes):
            of = np.flatnonzero(family == k)
            best, own = self.languages[name].decide(rows[of])
            names[of] = np.array(self.languages[name].classes, object)[best]
            margin[of] = np.minimum(margin[of], own)
        return names.tolist(), 1 / (1 + np.exp(-np.clip(3 * margin, -30, 30)))


def _family(language: str, families: dict[str, str]) -> str:
    code = language.lower().replace("_", "-").split("-")[0]
    return next((name for name, codes in families.items() if code in codes.split()), language)


def _packed_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _blocks(batches):
        rows = profiles(batch.column("text")).astype(np.float16)
        yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("draw"), pa.array([r.tobytes() for r in rows], pa.binary())],
                                         names=["lang", "draw", "profile"])


def _learn_contest(table: pa.Table) -> pa.Table:
    rows = np.frombuffer(b"".join(table.column("profile").to_pylist()), np.float16).reshape(-1, SLOTS)
    order = np.lexsort((rows @ np.arange(SLOTS, dtype=np.float32), table.column("draw").to_numpy()))  # the same on every run
    weights = separate(rows[order], table.column("side").to_numpy()[order])
    return pa.table({"contest": table.column("contest")[:1], "weights": pa.array([weights.astype(np.float32).tobytes()], pa.binary())})


def learn(labelled: DataFrame, families: dict[str, str] | None = None, texts_per_class: int = TEXTS_PER_CLASS) -> Model:
    """Learn from ``doc_id``, ``text`` and ``lang``. Rows without a language or a letter are left out.

    Texts are drawn by a hash of their id, about ``texts_per_class`` of each language. The number of machines
    grows with the square of the number of languages, which are codes and therefore few.
    """
    spark = labelled.sparkSession
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    members: dict[str, list[str]] = {}
    for language in sorted(counts):
        members.setdefault(_family(language, families or FAMILIES), []).append(language)
    # Each contest: its place, the languages on either side, and the share of their drawn texts that it takes.
    names = sorted(members)
    pairs = [(members[a], members[b]) for a, b in combinations(names, 2)]
    pairs += [([a], [b]) for name in names for a, b in combinations(members[name], 2)]
    entries = [(k, language, side, 1.0 / len(languages)) for k, pair in enumerate(pairs)
               for side, languages in zip((1, -1), pair) for language in languages]
    weights = np.zeros((len(pairs), SLOTS + 1), np.float32)
    if pairs:
        rates = spark.createDataFrame([(k, min(1.0, texts_per_class / n)) for k, n in counts.items()], "lang string, rate double")
        draw = F.pmod(F.xxhash64("doc_id"), F.lit(_DRAWS)) / _DRAWS
        drawn = known.select("lang", "text", draw.alias("draw")).join(F.broadcast(rates), "lang").where("draw < rate")
        drawn = drawn.select("lang", "text", (F.col("draw") / F.col("rate")).alias("draw"))
        packed = stored(drawn.mapInArrow(_packed_profiles, "lang string, draw double, profile binary"), "language-profiles")
        contests = spark.createDataFrame(entries, "contest int, lang string, side int, share double")
        rows = packed.join(F.broadcast(contests), "lang").where("draw < share").select("contest", "side", "draw", "profile")
        for r in rows.groupBy("contest").applyInArrow(_learn_contest, "contest int, weights binary").collect():
            weights[r["contest"]] = np.frombuffer(r["weights"], np.float32)

    def contest(classes: list[str], start: int) -> Contests:
        within = np.array(list(combinations(range(len(classes)), 2)), np.int64).reshape(-1, 2)
        return Contests(classes, within, weights[start:start + len(within)])

    start, languages = len(names) * (len(names) - 1) // 2, {}
    for name in names:
        languages[name] = contest(members[name], start)
        start += len(languages[name].pairs)
    return Model(contest(names, 0), languages)


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """Every row's ``doc_id``, ``language`` and ``score``, from its text alone.

    A text without letters, a null one included, is ``und`` with a score of 0, and so is every text if the
    model has learned no language. Other columns are ignored.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            has_letter = batch.column("has_letter").to_numpy(zero_copy_only=False) & bool(sent.value.languages)
            names, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            if has_letter.any():
                names[has_letter], scores[has_letter] = sent.value.predict(batch.column("text").filter(pa.array(has_letter)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                             names=["doc_id", "language", "score"])

    has_letter = F.coalesce(F.col("text").rlike(_LETTER), F.lit(False))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", has_letter.alias("has_letter")).mapInArrow(
        found, "doc_id long, language string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the labels of three quarters of the documents."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    unseen = held_out(F.col("doc_id"), 4)
    return identify(documents, learn(documents.where(~unseen))).select(
        "doc_id", unseen.alias("held_out"), F.col("language").alias("lang_pred"), "score")
