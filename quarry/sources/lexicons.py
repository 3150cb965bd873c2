"""Word-list files as lexicon tables.

Both loaders return the raw line table that the lexicon operators in
``quarry.operators.text`` take, so lexicons can come from plain files or
from tables alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.text import pos_lexicon_entries, sentiment_lexicon


def _numbered(spark: SparkSession, path: str) -> DataFrame:
    """Lines of one word-list file with 1-based ``line_no`` in file order.

    A word list is a small, fixed file, so it is read whole as one value
    and split with positions; a final newline does not start another line.
    """
    whole = spark.read.text(path, wholetext=True)
    pieces = F.split(F.col("value"), "\n", -1)
    lines = F.when(F.element_at(pieces, -1) == "", F.slice(pieces, F.lit(1), F.size(pieces) - 1)).otherwise(pieces)
    return whole.select(F.posexplode(lines).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def read_opinion_words(spark: SparkSession, positive: str, negative: str) -> DataFrame:
    """``list, line_no, entry`` rows from one positive and one negative
    word-per-line file, entries exactly as written."""
    parts = [_numbered(spark, path).select(F.lit(name).alias("list"), "line_no", F.col("line").alias("entry"))
             for name, path in (("positive", positive), ("negative", negative))]
    return parts[0].unionByName(parts[1])


def read_pos_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line`` rows of a ``word@tags`` file in file order."""
    return _numbered(spark, path)


def load_sentiment_lexicon(spark: SparkSession, positive: str, negative: str) -> DataFrame:
    """``word, polarity`` from a positive and a negative word-list file; a
    word on both lists is negative."""
    return sentiment_lexicon(read_opinion_words(spark, positive, negative))


def load_pos_lexicon(spark: SparkSession, path: str, sep: str = "@") -> DataFrame:
    """``word, tags, pos`` from a ``word@tags`` file; the last line of a word wins."""
    return pos_lexicon_entries(read_pos_lexicon(spark, path), sep)
