"""Secrets in texts: known patterns, and strings with the format of a secret.

Patterns find assigned passwords and tokens, access keys and long hexadecimal
strings.  What they find also serves as labelled examples: for each kind, a
probabilistic automaton learns the format of its values, and another one that
of ordinary strings.  Every other string that could be a credential is scored by
how much likelier the format of a secret makes it.  So secrets are found without
the word ``token`` in front of them, or with letters that no pattern names.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.automata import Automaton
from quarry.session import stored
from quarry.tables import read_table

#: Each kind with its pattern, the group that holds the secret, and the fewest characters of that group.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
#: The kind of spans that only their format gives away.
BY_FORMAT = "format"
KINDS = [*PATTERNS, BY_FORMAT]
#: Strings that could be credentials.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")

SPAN = "struct<kind:string,start:int,end:int,value:string>"


def known_spans(text: str) -> list[tuple[str, int, int, str]]:
    """What the patterns find: kind, start, end (exclusive) and the secret itself, by start and kind."""
    found = [(kind, m.start(), m.end(), m[group]) for kind, (pattern, group, least) in PATTERNS.items()
             for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def other_candidates(text: str, known: list[tuple[str, int, int, str]]) -> list[tuple[str, int, int, str]]:
    """All strings that could be credentials and touch no known span."""
    merged: list[list[int]] = []
    for _, start, end, _ in known:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    found, at = [], 0
    for m in CANDIDATE.finditer(text):
        while at < len(merged) and merged[at][1] <= m.start():
            at += 1
        if at == len(merged) or merged[at][0] >= m.end():
            found.append((BY_FORMAT, m.start(), m.end(), m[0]))
    return found


@dataclass
class Formats:
    """Automata of the kinds of secrets and of ordinary strings.  ``odds``: how
    many ordinary candidates there are for each known secret."""

    secrets: dict[str, Automaton] = field(default_factory=dict)
    ordinary: Automaton | None = None
    odds: float = 1.0

    def score(self, string: str) -> float:
        """The log odds that ``string`` is a secret."""
        if not self.secrets or self.ordinary is None:
            return -math.inf
        return (max(a.likelihood(string) for a in self.secrets.values()) - self.ordinary.likelihood(string)
                - math.log(self.odds))


def learn(secrets: dict[str, list[str]], ordinary: list[str], odds: float = 1.0, support: int = 20) -> Formats:
    """Learn the format of each kind with at least ``support`` different examples.

    Some of the ``ordinary`` strings are secrets that no pattern names.  Those
    that the first automata recognise do not teach the second ones."""
    formats = Formats({kind: Automaton(values) for kind, values in secrets.items() if len(set(values)) >= support},
                      Automaton(ordinary) if ordinary else None, max(1.0, odds))
    for _ in range(2):
        clean = [s for s in ordinary if formats.score(s) < 0]
        if 0 < len(clean) < len(ordinary):
            formats.ordinary = Automaton(clean)
    return formats


def scan(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as a struct ``doc``, with the ``known`` spans of its
    text and the ``others`` that could be credentials."""

    @F.pandas_udf(f"struct<known:array<{SPAN}>,others:array<{SPAN}>>")
    def spans(texts: pd.Series) -> pd.DataFrame:
        known = [known_spans(t or "") for t in texts]
        return pd.DataFrame({"known": known, "others": [other_candidates(t or "", k) for t, k in zip(texts, known)]})

    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       spans(F.col(text_col)).alias("found")).select("doc", "found.*")


def fit(scanned: DataFrame, per_kind: int = 2000, max_chars: int = 200) -> Formats:
    """Learn formats from scanned documents: for each kind from at most
    ``per_kind`` different examples, those that come first by hash, none longer
    than ``max_chars``.  Ordinary strings are a kind, too."""
    examples = scanned.select(F.explode(F.concat("known", "others")).alias("span")).select("span.kind", "span.value")
    kinds = examples.groupBy("kind").agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct("value").alias("different")).collect()
    counts = {r["kind"]: r["n"] for r in kinds}
    # Most of a frequent kind's examples are left out before any of them moves.
    share = F.coalesce(*[F.when(F.col("kind") == r["kind"], F.lit((2 * per_kind + 100) / r["different"])) for r in kinds], F.lit(0.0))
    near = examples.where((F.length("value") <= max_chars) & (F.pmod(F.xxhash64("value"), F.lit(1_000_000_000)) <= share * 1e9))
    first = Window.partitionBy("kind").orderBy(F.pmod(F.xxhash64("value"), F.lit(1_000_000_000)), "value")
    rows = (near.distinct().withColumn("place", F.row_number().over(first))
            .where(F.col("place") <= per_kind).orderBy("kind", "place")).collect()
    values = {kind: [r["value"] for r in rows if r["kind"] == kind] for kind in KINDS}
    ordinary = values.pop(BY_FORMAT)
    return learn(values, ordinary, counts.get(BY_FORMAT, 0) / max(1, sum(counts.get(k, 0) for k in PATTERNS)))


def find_secrets(docs: DataFrame, text_col: str = "text", least_score: float = math.log(100)) -> DataFrame:
    """Every row of ``docs`` as a struct ``doc``, with ``secrets``: an array of
    ``kind``, ``start``, ``end`` (exclusive, in characters) and ``value``, by start and kind.

    Spans of the kinds in ``PATTERNS`` match their patterns.  Spans of kind
    ``format`` are other strings that are secrets by odds of at least
    ``exp(least_score)``; without at least 20 different examples of a kind there are none.

    Missing and empty texts have no secrets.  Repeated rows stay, and very long texts are
    searched whole.  An empty table gives an empty result; other columns may have any name.
    """
    scanned = stored(scan(docs, text_col), "credential-candidates")
    shared = docs.sparkSession.sparkContext.broadcast(fit(scanned))

    @F.pandas_udf("array<double>")
    def scores(values: pd.Series) -> pd.Series:
        score = lru_cache(100_000)(shared.value.score)
        return pd.Series([[score(v) for v in row] for row in values], dtype="object")

    likely = F.filter(F.arrays_zip("others", "scores"), lambda s: s["scores"] >= least_score)
    rank = lambda s: F.struct(s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"),
                              s.alias("span"))
    spans = F.concat("known", F.transform(likely, lambda s: s["others"]))
    return scanned.withColumn("scores", scores(F.col("others.value"))).select(
        "doc", F.transform(F.array_sort(F.transform(spans, rank)), lambda s: s["span"]).alias("secrets"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many secrets of each kind it holds and where, so that
    they can be masked before the text is used."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")

    def of_kind(kind: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"] == kind)

    known = F.filter("secrets", lambda s: s["kind"] != BY_FORMAT)
    return find_secrets(docs).select(
        "doc.doc_id",
        *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(_listed(known).cast("binary"), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
