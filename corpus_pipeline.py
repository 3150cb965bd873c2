"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` has the columns of
the ``documents`` table and ``sf_dir`` is the folder of the tables, and returns
the documents that stay; the last one returns pieces of packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import languages
from quarry.llm.decontamination import drop_contaminated
from quarry.llm.exact_duplicates import drop_exact_duplicates
from quarry.llm.near_duplicates import drop_near_duplicates
from quarry.llm.packing import pack
from quarry.llm.tokens import TokenEncoder, vocabulary_path
from quarry.session import stored
from quarry.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that their labels name.
    The model is fitted on a sample of these documents."""
    model = languages.fit(languages.training_rows(docs.select("doc_id", "text", "lang")))
    return languages.identify(docs, model).where("not rejected").select("doc.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text: the one with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every token of the remaining documents lies in sequences of 2,048
    tokens, with all sources spread evenly."""
    return pack(docs, TokenEncoder(vocabulary_path(), special_tokens=True)).drop("ids")


STAGES = [
    ("language identification", known_languages),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_fingerprints),
    ("benchmark decontamination", without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table below ``sf_dir``; each reads what
    the one before has written to the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
