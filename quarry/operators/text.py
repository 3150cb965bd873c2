"""Corpus analytics: word frequencies, lexicon sentiment and the
part-of-speech / palindrome profile.

Input lines are a DataFrame with a ``text`` column (and usually ``book``).
Tokens are exploded from built-in regex expressions, so tokenizing, lexicon
lookup and the partial aggregation all run in one code-generated stage per
task; only per-task partial counts are shuffled.  Lexicons are fixed word
lists: they are broadcast after their size is checked, so the token stream
itself never moves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.text import (
    POS_CLASS_NAMES,
    is_palindrome,
    pos_class,
    tokens_alnum,
    tokens_boundary,
    tokens_letters,
)
from quarry.functions.fields import split_positional, trim_space
from quarry.operators.common import bounded_broadcast

TOKENIZERS: dict[str, Callable[[Column], Column]] = {
    "alnum": tokens_alnum,
    "letters": tokens_letters,
    "boundary": tokens_boundary,
}

# Broadcast a lexicon only up to a million entries (tens of MB); a larger
# one is joined by shuffling instead.
LEXICON_MAX_ROWS = 1_000_000


def token_rows(lines: DataFrame, tokenizer: str = "alnum", keep: tuple[str, ...] = (),
               min_length: int = 1, outer: bool = False) -> DataFrame:
    """One row per token occurrence: ``keep`` columns and ``token``.

    With ``outer`` a line without tokens still yields one row with a NULL
    token, so per-group totals can report zero.
    """
    tokens = TOKENIZERS[tokenizer](F.col("text"))
    explode = F.explode_outer if outer else F.explode
    rows = lines.select(*keep, explode(tokens).alias("token"))
    if min_length > 1:
        rows = rows.filter(F.length("token") >= min_length)
    return rows


def word_counts(lines: DataFrame, tokenizer: str = "alnum") -> DataFrame:
    """``word, n`` over all lines, by count descending then word."""
    return (token_rows(lines, tokenizer)
            .groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("word")))


def top_words_per_book(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent alphanumeric words of each book, ranked 1..k.

    The rank filter lets Spark cut each book to ``k`` rows per task before
    the window's shuffle (window group limit), so only candidates move.
    """
    counts = token_rows(lines, "alnum", ("book",)).groupBy("book", F.col("token").alias("word")) \
        .agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("book").orderBy(F.desc("n"), F.asc("word"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("book", F.col("rank").cast("int").alias("rank"), "word", "n"))


def book_line_stats(lines: DataFrame) -> DataFrame:
    """Per book: lines, blank lines, characters, tokens, distinct tokens,
    largest line number."""
    per_line = lines.groupBy("book").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(trim_space("text") == "").alias("n_blank"),
        F.sum(F.length("text")).cast("long").alias("n_chars"),
        F.max("line_no").cast("long").alias("max_line_no"),
    )
    per_word = (token_rows(lines, "alnum", ("book",))
                .groupBy("book", "token").agg(F.count(F.lit(1)).alias("n")))
    per_book = per_word.groupBy("book").agg(
        F.sum("n").cast("long").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_distinct"),
    )
    return (per_line.join(per_book, "book", "left")
            .select("book", "n_lines", "n_blank", "n_chars",
                    F.coalesce("n_tokens", F.lit(0).cast("long")).alias("n_tokens"),
                    F.coalesce("n_distinct", F.lit(0).cast("long")).alias("n_distinct"),
                    "max_line_no"))


# ---------------------------------------------------------------- sentiment

def sentiment_lexicon(opinion_words: DataFrame) -> DataFrame:
    """``word, polarity``: entries as stored; a word on the negative list is
    ``neg`` even when also positive; repeats collapse."""
    return opinion_words.groupBy(F.col("entry").alias("word")).agg(
        F.when(F.max(F.col("list") == "negative"), F.lit("neg")).otherwise(F.lit("pos"))
        .alias("polarity"))


def match_sentiment(tokens: DataFrame, lexicon: DataFrame, how: str = "inner") -> DataFrame:
    """Look up each lower-cased ``token`` in the lexicon (broadcast after a
    size check); adds ``word`` and ``polarity``.  Inner by default: misses
    drop out."""
    lex = bounded_broadcast(lexicon.select("word", "polarity"), LEXICON_MAX_ROWS)
    lowered = tokens.withColumn("token", F.lower("token"))
    return lowered.join(lex, lowered["token"] == lex["word"], how)


def tag_pos(tokens: DataFrame, entries: DataFrame) -> DataFrame:
    """Case-sensitive lookup of each ``token`` in the part-of-speech entries;
    adds ``pos``, with ``others`` for misses."""
    lex = bounded_broadcast(entries.select("word", "pos"), LEXICON_MAX_ROWS)
    joined = tokens.join(lex, tokens["token"] == lex["word"], "left")
    return joined.drop("word").withColumn("pos", F.coalesce("pos", F.lit("others")))


def _sentiment_tokens(lines: DataFrame, lexicon: DataFrame, keep: tuple[str, ...] = (),
                      outer: bool = False) -> DataFrame:
    tokens = token_rows(lines, "boundary", keep, outer=outer)
    return match_sentiment(tokens, lexicon, "left" if outer else "inner")


def sentiment_totals(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Exactly two rows, ``pos`` and ``neg``, with matching token occurrences."""
    matched = _sentiment_tokens(lines, lexicon)
    sums = matched.agg(F.count_if(F.col("polarity") == "pos").alias("pos"),
                       F.count_if(F.col("polarity") == "neg").alias("neg"))
    return sums.select(F.explode(F.array(
        F.struct(F.lit("pos").alias("polarity"), F.col("pos").alias("n")),
        F.struct(F.lit("neg").alias("polarity"), F.col("neg").alias("n")),
    )).alias("r")).select("r.polarity", "r.n")


def sentiment_by_book(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per book: positive and negative matches and all tokens."""
    rows = _sentiment_tokens(lines, lexicon, ("book",), outer=True)
    return rows.groupBy("book").agg(
        F.count_if(F.col("polarity") == "pos").alias("pos"),
        F.count_if(F.col("polarity") == "neg").alias("neg"),
        F.count("token").alias("n_tokens"),
    )


def sentiment_word_counts(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Occurrences of every lexicon word found at least once."""
    return (_sentiment_tokens(lines, lexicon)
            .groupBy("word", "polarity").agg(F.count(F.lit(1)).alias("n")))


# ----------------------------------------------------------- part of speech

def pos_lexicon_entries(pos_lexicon: DataFrame, sep: str = "@") -> DataFrame:
    """``word, tags, pos``: one row per word from its last valid line.

    Lines are split at every ``sep`` with trailing empty pieces removed;
    lines with fewer than two pieces are skipped, extra pieces ignored.
    """
    pieces = split_positional("line", sep)
    valid = (pos_lexicon.select("line_no", pieces.alias("p"))
             .filter(F.size("p") >= 2)
             .select("line_no", F.col("p")[0].alias("word"), F.col("p")[1].alias("tags")))
    return (valid.groupBy("word").agg(F.max_by("tags", "line_no").alias("tags"))
            .withColumn("pos", pos_class("tags")))


def _long_tokens(lines: DataFrame, min_length: int) -> DataFrame:
    return token_rows(lines, "boundary", min_length=min_length)


def pos_profile(lines: DataFrame, entries: DataFrame, min_length: int = 5) -> DataFrame:
    """Per token length (>= ``min_length``): occurrences, the split over the
    nine part-of-speech classes (case-sensitive lookup, misses are
    ``others``) and palindromes."""
    tagged = tag_pos(_long_tokens(lines, min_length), entries)
    aggs = [F.count(F.lit(1)).alias("n_words")]
    aggs += [F.count_if(F.col("pos") == name).alias(name) for name in POS_CLASS_NAMES]
    aggs += [F.count_if(is_palindrome("token")).alias("n_palindromes")]
    return tagged.groupBy(F.length("token").cast("int").alias("length")).agg(*aggs)


def palindrome_counts(lines: DataFrame, min_length: int = 5) -> DataFrame:
    """Distinct palindromic tokens of at least ``min_length`` code points."""
    tokens = _long_tokens(lines, min_length).filter(is_palindrome("token"))
    return tokens.groupBy("token").agg(
        F.length("token").cast("int").alias("length"), F.count(F.lit(1)).alias("n"))


def untagged_long_words(lines: DataFrame, entries: DataFrame, min_length: int = 5) -> DataFrame:
    """Long tokens missing from the part-of-speech lexicon, with counts."""
    lex = bounded_broadcast(entries.select("word"), LEXICON_MAX_ROWS)
    tokens = _long_tokens(lines, min_length)
    missing = tokens.join(lex, tokens["token"] == lex["word"], "left_anti")
    return missing.groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def distinctive_words(lines: DataFrame, n_books: int, k: int = 10) -> DataFrame:
    """The ``k`` words of each book that set it apart from the others: frequent
    in the book, and in few of all ``n_books`` books.  Ranked from 1; equal scores by word."""
    counts = token_rows(lines, "alnum", ("book",)).groupBy("book", F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_books"))
    totals = counts.groupBy("book").agg(F.sum("n").alias("_total"))
    score = F.col("n") / F.col("_total") * F.log(F.lit(n_books + 1.0) / (F.col("n_books") + 1))
    scored = counts.join(spread, "word").join(bounded_broadcast(totals), "book").withColumn("score", score)
    order = Window.partitionBy("book").orderBy(F.desc("score"), F.asc("word"))
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "book", "rank", "word", "n", "n_books", "score")
