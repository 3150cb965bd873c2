"""Language identification from hashed subwords.

Every run of letters gives its character 2- to 4-grams, with marks for the
start and end of the word.  Each n-gram is hashed to a row of an embedding
table; a text is the average of its rows, and a linear softmax turns that into
language probabilities.  Both layers are trained by stochastic gradient
descent in numpy on a bounded sample of labelled texts, cut into snippets so
that short texts are as familiar as long ones.

Part of the sample is set aside to calibrate the model: a temperature is fitted
so that scores are probabilities, and its texts show which probabilities and which share of
familiar n-grams a text in a learned language reaches.  A text is rejected if it
has no letter or stays far below either; a text in two learned languages stays.

The two layers are multiplied once after training.  What tasks receive is one
small table whose size depends on the number of languages, not on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import fold, labelled_sample
from quarry.tables import read_table

BUCKETS = 1 << 16
ORDERS = (2, 3, 4)
#: Characters handled at a time, so that a very long text needs little memory.
BLOCK = 1 << 18
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def subwords(text: str) -> Iterator[np.ndarray]:
    """The buckets of the n-grams in a text, block by block."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    for at in range(0, len(codes), BLOCK):
        block = codes[at:at + BLOCK]
        block = np.concatenate([[0], np.where(_letters()[block], block, 0), [0]]).astype(np.uint32)
        gap, mixed = block == 0, np.zeros(len(block), dtype=np.uint32)
        found = []
        for n in range(1, max(ORDERS) + 1):
            if n > len(block):
                break
            size = len(block) - n + 1
            mixed = (mixed[:size] ^ block[n - 1:]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
            # No gap inside; a gap at either end marks the start or end of a word.
            inside = np.ones(size, dtype=bool) if n < 3 else inside[:size] & ~gap[n - 2:n - 2 + size]
            if n in ORDERS:
                whole = inside & ~(gap[:size] & gap[n - 1:]) if n == 2 else inside
                found.append((mixed[whole] + np.uint32(n)) % np.uint32(BUCKETS))
        yield np.concatenate(found)


@dataclass
class LanguageModel:
    """``table`` holds, for each bucket, the logits of all languages and whether
    training saw the bucket."""

    languages: list[str]
    table: np.ndarray
    least_known: float = 0.0
    least_score: float = 0.0

    def averages(self, text: str | None) -> tuple[int, np.ndarray]:
        """The number of n-grams of a text, and the average of their table rows."""
        total, count = np.zeros(self.table.shape[1]), 0
        for ids in subwords(text or ""):
            total += np.take(self.table, ids, axis=0).sum(axis=0, dtype=np.float64)
            count += len(ids)
        return count, total / max(count, 1)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, calibrated probability, and whether the text is rejected."""
        count, row = self.averages(text)
        if not count or not self.languages:
            return UNKNOWN, 0.0, True
        odds = np.exp(row[:-1] - row[:-1].max())
        best = int(odds.argmax())
        score = float(odds[best] / odds.sum())
        return self.languages[best], score, bool(score < self.least_score or row[-1] < self.least_known)


def train(texts: list[str], labels: list[str], dimensions: int = 16, epochs: int = 3, rate: float = 0.5,
          snippet: int = 200, seed: int = 0) -> LanguageModel:
    """Fit a model; every fifth text only serves to calibrate it.  Without any
    labelled text with letters, the model knows no language."""
    languages = sorted(set(labels))
    bags = []
    for i, (text, label) in enumerate(zip(texts, labels)):
        for at in range(0, len(text), snippet):
            ids = np.concatenate([*subwords(text[at:at + snippet])])
            if len(ids):
                ids, counts = np.unique(ids, return_counts=True)
                bags.append((i % 5 == 4, languages.index(label), ids, (counts / counts.sum()).astype(np.float32)))
    learn = [b for b in bags if not b[0]]
    if not learn:
        return LanguageModel([], np.zeros((BUCKETS, 1), np.float32))
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    weights = rng.normal(0, 0.1, (dimensions, len(languages))).astype(np.float32)
    known = np.zeros(BUCKETS, dtype=np.float32)
    steps, batch = 0, 32
    total = epochs * -(-len(learn) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(learn))
        for at in range(0, len(order), batch):
            _, y, ids, shares = zip(*(learn[i] for i in order[at:at + batch]))
            starts = np.cumsum([0, *map(len, ids[:-1])])
            sizes, ids, shares = [*map(len, ids)], np.concatenate(ids), np.concatenate(shares)[:, None]
            hidden = np.add.reduceat(embed[ids] * shares, starts, axis=0)
            logits = hidden @ weights
            slope = np.exp(logits - logits.max(axis=1, keepdims=True))
            slope /= slope.sum(axis=1, keepdims=True)
            slope[np.arange(len(y)), list(y)] -= 1
            now = rate * (1 - steps / total)
            back = slope @ weights.T
            weights -= now / len(y) * (hidden.T @ slope)
            np.subtract.at(embed, ids, now * shares * np.repeat(back, sizes, axis=0))
            known[ids] = 1
            steps += 1
    return _calibrated(LanguageModel(languages, np.column_stack([embed @ weights, known])),
                       [b for b in bags if b[0]] or learn)


def _calibrated(model: LanguageModel, bags: list) -> LanguageModel:
    rows = np.array([(model.table[ids] * shares[:, None]).sum(axis=0) for _, _, ids, shares in bags])
    truth = np.array([b[1] for b in bags])

    def loss(sharpness: float) -> float:
        z = sharpness * rows[:, :-1]
        top = z.max(axis=1)
        return float((np.log(np.exp(z - top[:, None]).sum(axis=1)) + top - z[np.arange(len(z)), truth]).mean())

    sharpest = min(np.geomspace(0.05, 20, 61), key=loss)
    model.table[:, :-1] *= sharpest
    # Half of what nearly all texts reach: clean texts stay, another alphabet or noise goes.
    model.least_known = float(np.quantile(rows[:, -1], 0.01)) / 2
    odds = np.exp(rows[:, :-1] * sharpest - (rows[:, :-1] * sharpest).max(axis=1, keepdims=True))
    model.least_score = float(np.quantile(1 / odds.sum(axis=1), 0.01)) / 2
    return model


def fit(docs: DataFrame, per_language: int = 500, max_chars: int = 100_000) -> LanguageModel:
    """Fit on a sample of ``docs`` (``doc_id``, ``text``, ``lang``): at most
    ``per_language`` texts a language, none longer than ``max_chars``.  Rows
    without a text or a language teach nothing."""
    rows = labelled_sample(docs, "lang", per_language, max_chars).collect()
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as a struct ``doc``, with ``language``, ``score``
    and ``rejected``.  Texts that are missing, empty or without a letter have
    language ``und``, score 0, and are rejected.  Only the text counts; repeated
    rows stay, and an empty table gives an empty result."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["language", "score", "rejected"])

    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       predict(F.col(text_col)).alias("found")).select("doc", "found.*")


def training_rows(docs: DataFrame) -> DataFrame:
    """The documents that models may learn from; every fourth, by id, is held out."""
    return docs.where(fold(F.col("doc_id"), 4) != 2)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, with its probability."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit(training_rows(docs.select("doc_id", "text", "lang")))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc.doc_id", (fold(F.col("doc.doc_id"), 4) == 2).alias("held_out"),
        F.col("language").alias("lang_pred"), "score", "rejected")
