"""Secret scanning over an incremental ledger of text versions.

Every version of every path is addressed by the digest of its contents. The
ledger remembers which rules, in which version, have scanned which contents,
so a scan reads only what is new for a rule, and copies are read once. The
findings are then joined back to all paths that hold the same contents.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.journal import Journal
from ledgerlake.llm.tables import read, stored
from ledgerlake.session import run_folder


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret.

    Matches count only if ``group`` has at least ``least`` characters. A new
    ``version`` makes the ledger scan all contents again for this rule.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
FURTHER_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("url_login", r"(?<![A-Za-z0-9+.-])[A-Za-z][A-Za-z0-9+.-]*://[^\s/:@]+:[^\s/:@]+@"),
)
RULES = BASE_RULES + FURTHER_RULES

_FINDING = "content string, kind string, start long, end long"
_SCAN = "content string, rules array<string>"


def _matches(rule: Rule) -> Column:
    """For each match: the characters before it since the last one, its length, and whether it counts."""
    def lengths(parts: Column) -> Column:
        return F.transform(parts, lambda part: F.length(part))

    zipped = F.arrays_zip(lengths(F.split("text", rule.pattern, -1)).alias("gap"),
                          lengths(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))).alias("length"),
                          lengths(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group))).alias("value"))
    found = F.transform(zipped, lambda m, i: F.struct(
        F.lit(rule.kind).alias("kind"), i.alias("nth"), m["gap"].alias("gap"), m["length"].alias("length"),
        (m["value"] >= rule.least).alias("counts")))
    return F.when(F.array_contains("due", rule.key) & F.col("text").rlike(rule.pattern), found)


def scan(contents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The matches in ``contents`` (``content``, ``text``, ``due``: the keys of the rules to apply).

    Positions count characters from 0; ``end`` is exclusive. Matches of one
    kind never overlap: each search goes on after the last match.
    """
    each = contents.select("content", F.explode(F.array_compact(F.array(*[_matches(r) for r in rules]))).alias("found"))
    each = each.select("content", F.explode("found").alias("m")).select("content", "m.*")
    each = each.where("length IS NOT NULL").distinct()  # repeated rows bring the same contents twice
    so_far = Window.partitionBy("content", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    return (each.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far)).where("counts")
            .select("content", "kind", (F.col("end") - F.col("length")).alias("start"), "end"))


class ContentLedger:
    """What has been scanned by which rules, and what was found, kept in ``folder``.

    Another ledger on the same folder goes on where the last one ended.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, rules: Sequence[Rule] = RULES):
        self.spark, self.rules = spark, tuple(rules)
        self.folder = folder or run_folder(spark, "content-ledger")
        self._journal = Journal(spark, self.folder, "findings string, scans string, rules array<string>")

    def _scanned(self) -> DataFrame:
        return self._journal.read(_SCAN, *[e.scans for e in self._journal.entries])

    def findings(self) -> DataFrame:
        """All findings of the rules in their present versions."""
        current = {r.key: r.kind for r in self.rules}
        parts = self.spark.createDataFrame([], _FINDING)
        for entry in self._journal.entries:
            kinds = [current[k] for k in entry.rules if k in current]
            parts = parts.union(self._journal.read(_FINDING, entry.findings).where(F.col("kind").isin(kinds)))
        return parts

    def update(self, versions: DataFrame) -> DataFrame:
        """Scan what is new in ``versions`` (``path``, ``text``); returns each row's path and content address.

        A null text counts as an empty one.
        """
        text = F.coalesce(F.col("text"), F.lit(""))
        addressed = versions.select("path", F.sha2(text, 256).alias("content"), text.alias("text"))
        paths = stored(addressed.select("path", "content"), "content-paths")
        wanted = F.array(*[F.lit(r.key) for r in self.rules])
        contents = paths.groupBy("content").agg(F.min("path").alias("path"))
        if not self._journal.entries:
            due = contents.withColumn("due", wanted)
        else:
            done = self._scanned().groupBy("content").agg(F.flatten(F.collect_set("rules")).alias("done"))
            due = (contents.join(done, "content", "left")
                   .withColumn("due", F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>"))))
                   .where(F.size("due") > 0).select("content", "path", "due"))
        due = stored(due, "contents-due")
        # The first path of each new content brings its text; a path without a name only matches itself.
        same = F.col("a.path").eqNullSafe(F.col("b.path")) & (F.col("a.content") == F.col("b.content"))
        texts = (addressed.alias("a").join(due.alias("b").hint("shuffle_hash"), same)
                 .select("a.content", "a.text", "b.due"))
        found = self._journal.write(scan(texts, self.rules), "findings")
        scans = self._journal.write(due.select("content", F.col("due").alias("rules")), "scans")
        self._journal.finish(found, scans, [r.key for r in self.rules])
        return paths

    def report(self, paths: DataFrame) -> DataFrame:
        """Each path with its ``findings``: start, rank of the kind among the rules, end and kind, in that order."""
        rank = F.array_position(F.array(*[F.lit(r.kind) for r in self.rules]), F.col("kind"))
        by_content = self.findings().groupBy("content").agg(F.array_sort(F.collect_list(
            F.struct("start", rank.alias("rank"), "end", "kind"))).alias("findings"))
        return paths.join(by_content, "content", "left")


def spans_text(findings: Column) -> Column:
    """Findings as kind:start:end, comma-joined."""
    return F.coalesce(F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ","),
                      F.lit(""))


def secrets_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each base kind its text holds, and where all of them lie."""
    ledger = ContentLedger(spark)
    paths = ledger.update(read(spark, folder, "documents").select(F.col("doc_id").alias("path"), "text"))
    kinds = [r.kind for r in BASE_RULES]
    found_kinds = F.transform("findings", lambda f: f["kind"])
    counts = [(F.size("findings") - F.size(F.array_remove(found_kinds, k))).cast("long").alias(f"n_{k}") for k in kinds]
    base = F.filter("findings", lambda f: f["kind"].isin(kinds))
    reported = ledger.report(paths)
    none = F.array().cast(reported.schema["findings"].dataType)
    return reported.withColumn("findings", F.coalesce("findings", none)).select(
        F.col("path").alias("doc_id"), *counts, F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("findings")).alias("spans"))
