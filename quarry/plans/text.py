"""Corpus jobs over ``book_lines``, ``opinion_words`` and ``pos_lexicon``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.fields import file_name
from quarry.functions.text import format_pos_report
from quarry.operators import sketches
from quarry.operators import text as ops
from quarry.session import new_run_dir
from quarry.sources.corpus import read_lines
from quarry.sources.sinks import write_key_value
from quarry.tables import read_table


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "book_lines")


def _lexicon(spark, tables_dir):
    return ops.sentiment_lexicon(read_table(spark, tables_dir, "opinion_words"))


def _entries(spark, tables_dir):
    return ops.pos_lexicon_entries(read_table(spark, tables_dir, "pos_lexicon"))


def _export(spark, result: DataFrame, purpose: str, output_dir, cols, sep) -> DataFrame:
    """Materialize ``result`` once in the checkpoint folder, write it as
    text, and return the materialized rows (no second computation)."""
    stored = result.checkpoint(eager=True)
    write_key_value(stored, new_run_dir(spark, purpose, output_dir), cols, sep)
    return stored


def word_count_alnum(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Alphanumeric word frequencies, also written as ``word n`` text lines."""
    result = ops.word_counts(_lines(spark, tables_dir), "alnum")
    return _export(spark, result, "word_count_alnum", output_dir, ["word", "n"], " ")


def word_count_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies over white-space pieces reduced to ASCII letters."""
    return ops.word_counts(_lines(spark, tables_dir), "letters")


def sentiment_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged sentiment lexicon; a word on both lists is negative."""
    return _lexicon(spark, tables_dir)


def sentiment_totals(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Positive and negative occurrences, also written as ``polarity<TAB>n``."""
    result = ops.sentiment_totals(_lines(spark, tables_dir), _lexicon(spark, tables_dir))
    return _export(spark, result, "sentiment_totals", output_dir, ["polarity", "n"], "\t")


def sentiment_by_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative lexicon matches and all tokens per book."""
    return ops.sentiment_by_book(_lines(spark, tables_dir), _lexicon(spark, tables_dir))


def sentiment_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every lexicon word found in the corpus."""
    return ops.sentiment_word_counts(_lines(spark, tables_dir), _lexicon(spark, tables_dir))


def pos_lexicon_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tag string and class per word of the part-of-speech list (last line wins)."""
    return _entries(spark, tables_dir)


def pos_length_profile(spark: SparkSession, tables_dir: str, min_length: int = 5) -> DataFrame:
    """Per token length: occurrences, part-of-speech split and palindromes."""
    return ops.pos_profile(_lines(spark, tables_dir), _entries(spark, tables_dir), min_length)


def pos_report_text(spark: SparkSession, tables_dir: str, min_length: int = 5,
                    output_dir: str | None = None) -> DataFrame:
    """The length profile as a four-line report per length, also written as
    ``length<TAB>report`` text ordered by length."""
    profile = ops.pos_profile(_lines(spark, tables_dir), _entries(spark, tables_dir), min_length)
    report = profile.select("length", format_pos_report(
        "length", "n_words", "noun", "verb", "adjective", "adverb", "conjunction", "pronoun",
        "preposition", "interjection", "others", "n_palindromes").alias("report")).orderBy("length")
    return _export(spark, report, "pos_report_text", output_dir, ["length", "report"], "\t")


def top_words_per_book(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent alphanumeric words of each book."""
    return ops.top_words_per_book(_lines(spark, tables_dir), k)


def palindrome_counts(spark: SparkSession, tables_dir: str, min_length: int = 5) -> DataFrame:
    """Distinct palindromic tokens of at least min_length code points, with counts."""
    return ops.palindrome_counts(_lines(spark, tables_dir), min_length)


def untagged_long_words(spark: SparkSession, tables_dir: str, min_length: int = 5) -> DataFrame:
    """Long tokens missing from the part-of-speech list, with counts."""
    return ops.untagged_long_words(_lines(spark, tables_dir), _entries(spark, tables_dir), min_length)


def book_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book: lines, blank lines, characters, tokens, distinct tokens, last line number."""
    return ops.book_line_stats(_lines(spark, tables_dir))


def approx_frequent_words(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all alphanumeric tokens."""
    counts = (ops.token_rows(_lines(spark, tables_dir), "alnum")
              .groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n")))
    return sketches.frequent_items(counts, "word", "n", share, "n_approx")


def approx_distinct_words_per_book(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct alphanumeric words per book (HyperLogLog++)."""
    tokens = ops.token_rows(_lines(spark, tables_dir), "alnum", ("book",), outer=True)
    return sketches.approx_distinct_per_group(tokens, "book", "token", "n_distinct_approx", rsd)


def distinctive_words(spark: SparkSession, books: str, k: int = 10) -> DataFrame:
    """The words that most set each book apart, from a folder or glob of text
    files, one per book and named after it.  Empty files count as books."""
    names = {path.rsplit("/", 1)[-1] for path in spark.read.text(books).inputFiles()}
    lines = read_lines(spark, books).select(file_name("path").alias("book"), "text")
    return ops.distinctive_words(lines, len(names), k)
