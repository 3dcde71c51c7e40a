"""Text quality by weak supervision: rules vote, and an expectation-maximisation weighs them.

Each rule votes that a document is good (+1), bad (-1), or abstains (0). How
often good and bad documents draw each vote from each rule is estimated from
the votes alone, starting from counts that stand for what is known beforehand.
A document is kept if its posterior probability of being good is at least one
half. So a rule that often errs loses its say, however many documents it votes against.

Everything that grows with the documents runs as DataFrame expressions. The
estimation itself takes one row per distinct combination of votes, of which there
are at most 3 to the number of rules.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import read, stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
# What is known beforehand, as numbers of documents or votes that are added to the counted ones:
# good and bad documents, and votes against and for good and bad ones.
DOCUMENTS = 90, 10
VOTES_ON_GOOD = 1, 99
VOTES_ON_BAD = 1, 1
_GAIN = 1e-4


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0).cast("int")


def default_rules() -> dict[str, Column]:
    """Each rule's vote, from the columns that ``measured`` adds."""
    words, lines = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("n_lines"), F.lit(1))
    letters = F.col("word_chars") / words
    return {
        "length": _vote(F.col("n_words") >= 20, F.col("n_words") < LEAST_WORDS),
        "word_length": _vote(letters.between(3, 12), ~letters.between(2, 20)),
        "symbols": _vote(F.col("n_symbols") <= 0.02 * words, F.col("n_symbols") > 0.2 * words),
        "repeated_lines": _vote(F.col("n_dup_lines") <= 0.05 * lines, F.col("n_dup_lines") > 0.5 * lines),
        "repeated_words": _vote(F.col("n_repeat_words") <= 0.05 * words,
                                100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * words),
        "sentences": _vote(F.col("n_stops").between(words / 60, words / 2), (F.col("n_stops") < words / 300) & (words >= 50)),
    }


def measured(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the measures that the rules read. A null text has no words.

    ``n_repeat_words`` counts the words that lie in a run of five words found
    twice or more in the text. Runs are compared by 64-bit hash within one text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = documents.select(
        "doc_id", F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\u000b\f\r"))) > 0).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[.!?](?=\s|$)")).cast("long").alias("n_stops"))
    counted = split.select(
        "doc_id", "n_symbols", "n_stops",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    runs = F.when(F.size("hashes") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("hashes") - (WINDOW - 1)),
        lambda i: F.xxhash64(*[F.get("hashes", i + (k - 1)) for k in range(WINDOW)])))
    counted = counted.select("*", runs.alias("runs")).drop("hashes")
    return counted.withColumn("n_repeat_words", _covered_words(F.col("runs"))).drop("runs")


def _covered_words(runs: Column) -> Column:
    """How many words lie in runs whose hash occurs twice or more."""
    ordered = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # In hash order, equal runs are neighbours. Collect the places of those with an equal neighbour.
    pairs = F.arrays_zip(ordered.alias("it"), F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), ordered).alias("last"),
                         F.slice(ordered, 2, F.greatest(F.size(ordered), F.lit(1))).alias("next"))
    repeated = F.filter(pairs, lambda p: (p["it"]["h"] == p["last"]["h"]) | (p["it"]["h"] == p["next"]["h"]))
    places = F.array_sort(F.transform(repeated, lambda p: p["it"]["i"]))
    start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
    covered = F.aggregate(places, start, lambda s, i: F.struct(
        (s["words"] + F.least(F.lit(WINDOW), i - s["last"])).alias("words"), i.alias("last")), lambda s: s["words"])
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered).otherwise(0).cast("long")


@dataclass
class VoteModel:
    """How often good and bad documents draw each vote from each rule, and the share of good ones."""

    good_share: float
    good: dict[str, dict[int, float]] = field(default_factory=dict)
    bad: dict[str, dict[int, float]] = field(default_factory=dict)

    def posterior(self) -> Column:
        """The probability that a document with the votes in the rules' columns is good."""
        odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for rule, good in self.good.items():
            weigh = {v: math.log(good[v] / self.bad[rule][v]) for v in (-1, 0, 1)}
            odds = odds + F.when(F.col(rule) == 1, weigh[1]).when(F.col(rule) == -1, weigh[-1]).otherwise(weigh[0])
        return 1 / (1 + F.exp(-odds))


Patterns = list[tuple[tuple[int, ...], int]]


def _shares(patterns: Patterns, beliefs: list[float], known: tuple[int, int], rule: int) -> tuple[float, float]:
    """The shares of a rule's votes that are against and for documents of one class."""
    against, for_them = (prior + sum(n * p for (votes, n), p in zip(patterns, beliefs) if votes[rule] == vote)
                         for prior, vote in zip(known, (-1, 1)))
    return against / (against + for_them), for_them / (against + for_them)


def _maximise(patterns: Patterns, rules: list[str], doubted: frozenset[int]) -> tuple[float, VoteModel]:
    """Expectation-maximisation from the belief that a vote against a document is right unless its rule is doubted.

    Returns the log-probability of the votes and of the model, which grows with each step, and the model.
    """
    beliefs = [0.05 if any(v == -1 for r, v in enumerate(votes) if r not in doubted) else 0.95 for votes, _ in patterns]
    reached, gain = -math.inf, math.inf
    while gain > _GAIN:
        good = DOCUMENTS[0] + sum(n * p for (_, n), p in zip(patterns, beliefs))
        share = good / (sum(DOCUMENTS) + sum(n for _, n in patterns))
        on_good = [_shares(patterns, beliefs, VOTES_ON_GOOD, r) for r in range(len(rules))]
        on_bad = [_shares(patterns, [1 - p for p in beliefs], VOTES_ON_BAD, r) for r in range(len(rules))]
        classes = (share, DOCUMENTS[0], on_good, VOTES_ON_GOOD), (1 - share, DOCUMENTS[1], on_bad, VOTES_ON_BAD)
        found = sum(
            count * math.log(part) + sum(k * math.log(p) for shares in table for k, p in zip(known, shares))
            for part, count, table, known in classes)
        beliefs = []
        for votes, n in patterns:
            of_good, of_bad = (math.log(part) + sum(math.log(table[r][v > 0]) for r, v in enumerate(votes) if v)
                               for part, _, table, _ in classes)
            both = max(of_good, of_bad) + math.log1p(math.exp(-abs(of_good - of_bad)))
            found += n * both
            beliefs.append(math.exp(of_good - both))
        reached, gain = found, found - reached
    sides = ({rule: {-1: against, 0: 1.0, 1: for_them} for rule, (against, for_them) in zip(rules, table)} for table in (on_good, on_bad))
    return reached, VoteModel(share, *sides)


def fit(votes: DataFrame, rules: list[str]) -> VoteModel:
    """Estimate the vote model from a table of votes, one column per rule.

    The estimation starts with trust in all rules. Then it doubts one more rule
    at a time, as long as that explains all votes better. An empty table gives
    the model that is known beforehand. Abstentions carry no evidence.
    """
    counted = votes.groupBy(*rules).agg(F.count(F.lit(1)).alias("n")).orderBy(*rules).collect()
    patterns = [(tuple(row[r] for r in rules), row["n"]) for row in counted]
    doubted: frozenset[int] = frozenset()
    reached, model = _maximise(patterns, rules, doubted)
    while len(doubted) < len(rules):
        tries = [doubted | {r} for r in range(len(rules)) if r not in doubted]
        found = [(*_maximise(patterns, rules, t), t) for t in tries]
        best = max(found, key=lambda x: x[0])
        if best[0] <= reached + 10 * _GAIN:
            break
        reached, model, doubted = best
    return model


def assess(documents: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Measures, votes' posterior ``quality`` and the verdict ``kept``, one row per row of ``documents``.

    Documents under ten words, or with over 20 % of their words in repeated
    runs, fail outright (``base_failed``) and take no part in the estimation.
    """
    rules = rules or default_rules()
    measures = stored(measured(documents), "text-measures")
    votes = measures.select("*", *[vote.alias(name) for name, vote in rules.items()])
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (votes.withColumn("quality", fit(votes.where(~failed), list(rules)).posterior())
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its measures, whether it fails outright, its quality, and whether it is kept."""
    return assess(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "quality")


def verdicts_with_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every document that is labelled poor (0) or good (1), beside that label. No verdict uses a label."""
    labels = read(spark, folder, "labels").where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    verdicts = assess(read(spark, folder, "documents")).select("doc_id", F.col("kept").cast("int").alias("verdict"))
    return labels.join(verdicts, "doc_id").select("doc_id", "quality", "verdict")


def accuracy(verdicts: DataFrame) -> DataFrame:
    """The share of right verdicts for each label, and over all rows under a null label."""
    right = F.avg((F.col("verdict") == F.col("quality")).cast("int"))
    return verdicts.rollup("quality").agg(F.count(F.lit(1)).alias("documents"), right.alias("accuracy"))
