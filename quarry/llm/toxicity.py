"""Toxicity scores from a weighted lexicon.

Texts are folded first: letters that look alike in other alphabets, accents and
digits in place of letters become one plain letter.  An Aho-Corasick automaton
then finds all entries of the lexicon in one pass.  An entry is a whole word or
the start of a word, and its weight says how much more frequent it is in toxic
texts.  Exception phrases cancel the entries inside them.  The sum of weights is
divided by the square root of the text's length in words - chance hits grow
with the length, and their spread with its root - and turned into a probability.

Lexicon, exceptions and probabilities are learned from a bounded sample of
labelled texts.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import fold as fold_of
from quarry.llm.common import labelled_sample, thinned
from quarry.llm.languages import training_rows
from quarry.tables import read_table

#: Cyrillic and Greek letters, and the Latin letters that they look like.
LOOK_ALIKES = ("авеезіјкмнорсԁтухѕһԛԝ" "αβεηικνορτυχ",
               "abee3ijkmhopcdtyxshqw" "abenikvoptux")
#: Digits and signs that stand for letters, and these letters.
SIGNS = ("013457@$!|", "oieastasii")
_SIGN_RUN = re.compile(r"[013457@$!|]+(?=[^\W\d_])")
_SIGNS_AT_END = re.compile(r"(?<=[^\W\d_])[013457@$!|]+(?![^\W\d_])")
PREFIXES = range(3, 9)


@lru_cache(maxsize=1)
def _plain() -> dict[int, str]:
    """Accented, wide and ornamental letters to plain ones, other signs to spaces."""
    table = {c: " " for c in range(0x80) if not chr(c).isalnum()}
    for c in (*range(0x80, 0x250), *range(0x1E00, 0x1F00), *range(0x2000, 0x2070), *range(0xFF00, 0xFF5F),
              *range(0x1D400, 0x1D6A4)):
        base = unicodedata.normalize("NFKD", chr(c))[0].lower()
        table[c] = (base if base.isalpha() else " ") if base != chr(c) or not base.isalpha() else chr(c)
    table |= {ord(a): b for a, b in zip(*LOOK_ALIKES)}
    return table | {c: "" for c in (0x300, 0x301, 0x302, 0x303, 0x308, 0x200B, 0x200C, 0x200D, 0xAD)} | {ord("l"): "i"}


def plain(text: str | None, ends: bool = False) -> str:
    """A text as the lexicon sees it: lower-case words between single or more
    spaces.  ``l`` and ``i`` are one letter, since ``1`` stands for both.  Signs
    at the end of a word are letters only with ``ends``; all words begin at the
    same places either way."""
    text = (text or "").lower()
    if ends:
        text = _SIGNS_AT_END.sub(lambda m: m[0].translate(str.maketrans(*SIGNS)), text)
    text = _SIGN_RUN.sub(lambda m: m[0].translate(str.maketrans(*SIGNS)), text)
    return f" {text.translate(_plain())} "


@dataclass
class ToxicityModel:
    """``entries``: weights of words (`` word ``) and word starts (`` wor``);
    ``exceptions``: phrases (`` two words ``).  The probability is logistic in
    the normalised sum of weights."""

    entries: dict[str, float] = field(default_factory=dict)
    exceptions: list[str] = field(default_factory=list)
    slope: float = 0.0
    offset: float = -5.0

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    @cached_property
    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        for entry, weight in self.entries.items():
            found.add_word(entry, (len(entry), weight))
        found.make_automaton()
        return found

    def density(self, text: str | None) -> float:
        """The sum of weights over the square root of the number of words."""
        if not self.entries:
            return 0.0
        words = plain(text)
        hits: dict[int, float] = {}
        excused = []
        # Digits and signs at the end of a word may be letters or not, so both readings are looked up.
        for reading in (words, plain(text, ends=True)) if _SIGNS_AT_END.search((text or "").lower()) else (words,):
            for end, (size, weight) in self.automaton.iter(reading):
                start = end - size + 1
                if weight is None:
                    excused.append((start, end))
                else:  # of several entries at the start of one word, the heaviest counts
                    hits[start] = max(weight, hits.get(start, 0.0))
        total = sum(w for at, w in hits.items() if not any(a <= at < b for a, b in excused)) if excused \
            else sum(hits.values())
        return total / max(1, len(words.split())) ** 0.5 if total else 0.0

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.offset + self.slope * self.density(text)))))


def _counts(text: str) -> Counter:
    """How often each word and word start occurs."""
    found: Counter = Counter()
    for word, n in Counter(text.split()).items():
        found[f" {word} "] += n
        for size in PREFIXES:
            if size < len(word):
                found[f" {word[:size]}"] += n
    return found


def learn(texts: list[str], toxic: list[int], prior: float | None = None, support: int = 3,
          least_ratio: float = 8.0) -> ToxicityModel:
    """Learn a model from texts and labels.

    Entries are chosen one after the other: the one that tells the toxic texts
    not yet explained best from all clean ones, until fewer than ``support``
    texts or rates less than ``least_ratio`` apart are left.  Words that are as
    telling on their own follow.  ``prior`` is the share of toxic texts in the
    corpus, if it differs from the sample's.  Without toxic or clean texts, all
    texts score low.
    """
    folded = [plain(t) for t in texts]
    bad = [t for t, y in zip(folded, toxic) if y]
    good = [t for t, y in zip(folded, toxic) if not y]
    if not bad or not good:
        return ToxicityModel()
    excused = _exceptions(folded, toxic, support)
    good = [_without(t, excused) for t in good]
    spread = Counter()
    for text in bad:  # counts are made anew when needed: those of all texts would take much memory
        spread.update(_counts(text).keys())
    names = sorted((p for p, n in spread.items() if n >= support), key=lambda p: (-len(p), p))
    place = {p: i for i, p in enumerate(names)}
    del spread
    clean = np.zeros(len(names))
    for text in good:
        for p, n in _counts(text).items():
            if (i := place.get(p)) is not None:
                clean[i] += n
    bad_words, good_words = (sum(len(t.split()) for t, y in zip(folded, toxic) if bool(y) == want) + 1
                             for want in (True, False))
    rows = []
    for text in bad:
        known = {i: n for p, n in _counts(text).items() if (i := place.get(p)) is not None}
        rows.append((np.array([*known], dtype=np.int32), np.array([*known.values()], dtype=np.int32)))

    def totals(left: list[int]) -> tuple[np.ndarray, np.ndarray]:
        hits, docs = np.zeros(len(names)), np.zeros(len(names))
        for i in left:
            hits[rows[i][0]] += rows[i][1]
            docs[rows[i][0]] += 1
        return hits, docs

    all_hits, all_docs = totals(list(range(len(rows))))
    ratio = (all_hits + 0.5) / bad_words / ((clean + 0.5) / good_words)
    left, chosen = list(range(len(rows))), []
    while left:
        hits, docs = totals(left)
        # Twice the log likelihood ratio of "more frequent in toxic texts" to "equally frequent".
        both = (hits + clean) / (bad_words + good_words)
        gain = np.where((docs >= support) & (ratio >= least_ratio),
                        hits * np.log(np.maximum(hits, 0.5) / (bad_words * np.maximum(both, 1e-12)))
                        + clean * np.log(np.maximum(clean, 0.5) / (good_words * np.maximum(both, 1e-12))), 0)
        best = int(gain.argmax()) if len(gain) else 0
        if not len(gain) or gain[best] <= 0:
            break
        chosen.append(best)
        left = [i for i in left if best not in rows[i][0]]
    taken = tuple(names[i] for i in chosen)
    own = [i for i, p in enumerate(names) if p.endswith(" ") and all_docs[i] >= max(support, 0.05 * len(bad))
           and ratio[i] >= least_ratio ** 2 and not p.startswith(taken)]
    entries = {names[i]: float(np.log(ratio[i])) for i in [*chosen, *own]}
    starts = tuple(entries)
    model = ToxicityModel(entries, sorted(
        p for p in excused if any(f" {w} ".startswith(starts) for w in p.split())))
    density = np.array([model.density(t) for t in texts])
    model.slope, model.offset = _logistic(density, np.array(toxic, dtype=float), prior)
    return model


def _exceptions(folded: list[str], toxic: list[int], support: int) -> set[str]:
    """Phrases of two words that many clean texts and no toxic one have, though
    one of the words is at least twice as frequent in toxic texts."""
    words, phrases = (Counter(), Counter()), (Counter(), Counter())
    for text, y in zip(folded, toxic):
        own = text.split()
        words[bool(y)].update(own)
        phrases[bool(y)].update({f" {a} {b} " for a, b in zip(own, own[1:])})
    clean, bad = (max(1, c.total()) for c in words)
    least = max(support, sum(not y for y in toxic) / 100)
    return {p for p, n in phrases[0].items() if n >= least and not phrases[1][p]
            and any(words[1][w] / bad >= 2 * words[0][w] / clean for w in p.split())}


def _without(text: str, phrases: set[str]) -> str:
    words = text.split()
    gone = {i + k for i, (a, b) in enumerate(zip(words, words[1:])) if f" {a} {b} " in phrases for k in (0, 1)}
    return " ".join(w for i, w in enumerate(words) if i not in gone) if gone else text


def _logistic(x: np.ndarray, y: np.ndarray, prior: float | None) -> tuple[float, float]:
    """Slope and offset of a logistic curve, with a little shrinkage, by Newton's method."""
    share = y.mean()
    prior = share if prior is None else prior
    weight = np.where(y == 1, prior / share, (1 - prior) / (1 - share))
    features, beta = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        slope = features.T @ (weight * (y - p)) - [1e-2 * beta[0], 1e-2 * beta[1]]
        curve = (features * (weight * p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return max(0.0, float(beta[0])), float(beta[1])


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 2000, max_chars: int = 100_000) -> ToxicityModel:
    """Learn from a sample of ``docs`` (``doc_id``, ``text``) with ``labels``
    (``doc_id``, ``toxic``): at most ``per_label`` texts with either label, none
    longer than ``max_chars``.  The labels are thinned out before they meet the
    texts, so only texts near the sample move.  Rows without a text or a label
    teach nothing."""
    share = labels.agg(F.avg("toxic")).first()[0]
    few = F.broadcast(thinned(labels.select("doc_id", "toxic"), "toxic", per_label))
    rows = labelled_sample(docs.join(few, "doc_id"), "toxic", per_label, max_chars).collect()
    return learn([r["text"] for r in rows], [r["toxic"] for r in rows], prior=share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as a struct ``doc``, with its ``score`` from 0 to
    1.  Missing and empty texts score as texts without an entry.  Repeated rows
    stay, and an empty table gives an empty result."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       score(F.col(text_col)).alias("score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether it reaches 0.3."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where("toxic is not null")
    model = fit(docs, training_rows(labels))
    return score_toxicity(docs, model).select(
        "doc.doc_id", (fold_of(F.col("doc.doc_id"), 4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
