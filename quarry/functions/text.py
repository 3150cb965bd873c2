"""Tokenizers and word-level expressions for free text.

Three tokenizers with deliberately different rules are offered, because the
corpus reports built on them count different things:

* ``tokens_alnum``: maximal runs of ASCII letters and digits, lower-cased.
* ``tokens_letters``: pieces between ASCII white space with everything but
  ASCII letters deleted, lower-cased, empty results dropped.
* ``tokens_boundary``: the non-empty pieces of splitting a line at white space
  around word boundaries (``\\s*\\b\\s*``), where word characters are Unicode
  letters, decimal digits and ``_``.  Case is kept and punctuation runs are
  tokens of their own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters (W), non-word characters (N) and non-word, non-space
# characters (P) of the word-boundary tokenizer.
_W = r"[\p{L}\p{Nd}_]"
_N = r"[^\p{L}\p{Nd}_]"
_P = r"[^\p{L}\p{Nd}_\s]"

# Extracting these matches yields exactly the non-empty pieces of splitting at
# \s*\b\s*: word runs; a line made only of non-word characters; a punctuation
# run at the start or end of the line (spaces inside it kept); and punctuation
# runs between words, with the spaces around them removed.
BOUNDARY_TOKEN_PATTERN = (
    f"{_W}+|^{_N}+$|^{_N}*{_P}|{_P}{_N}*$|{_P}(?:{_N}*{_P})?"
)

ASCII_SPACE = "[ \\t\\n\\r\\f\\x0B]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def tokens_alnum(text) -> Column:
    """Lower-cased maximal runs of ASCII letters and digits.

    Only ASCII capitals are lowered (by ``translate``) before the runs are
    extracted, which leaves run boundaries unchanged and keeps the whole
    expression in generated code.
    """
    lowered = F.translate(_col(text), ASCII_UPPER, ASCII_LOWER)
    return F.regexp_extract_all(lowered, F.lit("[a-z0-9]+"), 0)


def tokens_letters(text) -> Column:
    """White-space pieces with all but ASCII letters deleted, lower-cased."""
    kept = F.regexp_replace(_col(text), f"[^A-Za-z{ASCII_SPACE[1:-1]}]", "")
    pieces = F.split(F.lower(kept), f"{ASCII_SPACE}+", -1)
    return F.array_remove(pieces, F.lit(""))


def tokens_boundary(line) -> Column:
    """Word-boundary tokens of one line, case kept."""
    return F.regexp_extract_all(_col(line), F.lit(BOUNDARY_TOKEN_PATTERN), 0)


def is_palindrome(token) -> Column:
    """Case-sensitive equality of a token with its reverse (by code point)."""
    t = _col(token)
    return t == F.reverse(t)


# Part-of-speech classes by the first character of a tag string.
POS_CLASSES = (
    ("noun", "Nph"),
    ("verb", "Vti"),
    ("adjective", "A"),
    ("adverb", "v"),
    ("conjunction", "C"),
    ("pronoun", "r"),
    ("preposition", "P"),
    ("interjection", "!"),
)
POS_OTHERS = "others"
POS_CLASS_NAMES = tuple(name for name, _ in POS_CLASSES) + (POS_OTHERS,)


def pos_class(tags) -> Column:
    """Class of a tag string by its first character; ``others`` otherwise
    (also for NULL, i.e. a word missing from the lexicon)."""
    first = F.substring(_col(tags), 1, 1)
    expr = None
    for name, letters in POS_CLASSES:
        cond = first.isin(*list(letters))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(POS_OTHERS))


def format_pos_report(length, n_words, noun, verb, adjective, adverb, conjunction,
                      pronoun, preposition, interjection, others, n_palindromes) -> Column:
    """Four-line text report of one row of the part-of-speech length profile."""
    return F.format_string(
        "Length:%d\nCount of Words:%d\nDistribution of POS: {Noun:%d Verb:%d "
        "Adjective:%d Adverb:%d Conjunction:%d Pronoun:%d Preposition:%d "
        "Interjection:%d Others:%d}\nNumber of palindromes:%d",
        *[_col(c) for c in (length, n_words, noun, verb, adjective, adverb, conjunction,
                            pronoun, preposition, interjection, others, n_palindromes)],
    )
