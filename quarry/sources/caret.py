"""Caret-delimited record files, one text line per row.

Input is a DataFrame of ``(line_id, line)``; parsing never fails the job.
``classify_*`` functions return every input line with a ``reason`` column
(NULL when accepted) so one scan feeds both the typed table and the
quarantine; ``parse_*`` functions return the accepted rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.fields import field, parse_rating, split_positional, split_strict

BUSINESS_FIELDS = ("business_id", "full_address", "categories")
REVIEW_FIELDS = ("review_id", "user_id", "business_id", "stars")
USER_FIELDS = ("user_id", "name", "url")

REASON_FIELD_COUNT = "field_count"
REASON_TOO_FEW = "too_few_fields"
REASON_BAD_RATING = "bad_rating"


def _with_pieces(lines: DataFrame, pieces, key: str, line: str) -> DataFrame:
    """``key, line, _pieces`` with the split evaluated once per row.

    Catalyst substitutes a projected expression into every filter and
    projection that reads it, which would split each line once per field
    and again per predicate.  Exploding a one-element array is a generator
    that expressions are not inlined through, so the split runs once.
    """
    return lines.select(F.col(key), F.col(line), F.explode(F.array(pieces)).alias("_pieces"))


def classify_strict(lines: DataFrame, names: Sequence[str], sep: str = "^",
                    key: str = "line_id", line: str = "line") -> DataFrame:
    """Strict dialect: empty pieces vanish and exactly ``len(names)`` must remain.

    Returns ``key, line, n_fields, reason`` plus one column per name.
    """
    df = _with_pieces(lines, split_strict(line, sep), key, line)
    ok = F.size("_pieces") == len(names)
    return df.select(
        key, line, F.size("_pieces").alias("n_fields"),
        F.when(~ok, F.lit(REASON_FIELD_COUNT)).alias("reason"),
        *[F.when(ok, field("_pieces", i + 1)).alias(n) for i, n in enumerate(names)],
    )


def classify_positional(lines: DataFrame, names: Sequence[str], min_fields: int | None = None,
                        sep: str = "^", key: str = "line_id", line: str = "line") -> DataFrame:
    """Positional dialect: trailing empty fields dropped, inner ones kept,
    surplus fields ignored, missing fields NULL; lines with fewer than
    ``min_fields`` (default: all names) fields are rejected."""
    need = len(names) if min_fields is None else min_fields
    df = _with_pieces(lines, split_positional(line, sep), key, line)
    ok = F.size("_pieces") >= need
    return df.select(
        key, line, F.size("_pieces").alias("n_fields"),
        F.when(~ok, F.lit(REASON_TOO_FEW)).alias("reason"),
        *[F.when(ok, field("_pieces", i + 1)).alias(n) for i, n in enumerate(names)],
    )


def accepted(classified: DataFrame, names: Sequence[str], key: str = "line_id") -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(key, *names)


def rejected(classified: DataFrame, key: str = "line_id", line: str = "line") -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(key, line, "n_fields", "reason")


def parse_strict(lines: DataFrame, names: Sequence[str], sep: str = "^") -> DataFrame:
    return accepted(classify_strict(lines, names, sep), names)


def parse_positional(lines: DataFrame, names: Sequence[str], min_fields: int | None = None,
                     sep: str = "^") -> DataFrame:
    return accepted(classify_positional(lines, names, min_fields, sep), names)


def _with_rating(classified: DataFrame) -> DataFrame:
    stars = parse_rating(F.col("stars"))
    bad = F.col("reason").isNull() & stars.isNull()
    return classified.withColumns({
        "reason": F.when(bad, F.lit(REASON_BAD_RATING)).otherwise(F.col("reason")),
        "stars": stars,
    })


def classify_reviews(review_lines: DataFrame, dialect: str = "positional",
                     min_fields: int = 4) -> DataFrame:
    """Review lines with typed ``stars``; a rating that is not a plain decimal
    number rejects the line with reason ``bad_rating``."""
    if dialect == "strict":
        classified = classify_strict(review_lines, REVIEW_FIELDS)
    elif dialect == "positional":
        classified = classify_positional(review_lines, REVIEW_FIELDS, min_fields)
    else:
        raise ValueError(f"unknown dialect {dialect!r}")
    return _with_rating(classified)


def parse_reviews(review_lines: DataFrame, dialect: str = "positional") -> DataFrame:
    """Accepted reviews: ``line_id, review_id, user_id, business_id, stars``."""
    return accepted(classify_reviews(review_lines, dialect), REVIEW_FIELDS)


def parse_business(biz_lines: DataFrame, dialect: str = "positional",
                   min_fields: int = 3) -> DataFrame:
    """Business lines: ``line_id, business_id, full_address, categories``."""
    if dialect == "strict":
        return parse_strict(biz_lines, BUSINESS_FIELDS)
    return parse_positional(biz_lines, BUSINESS_FIELDS, min_fields)


def parse_users(reviewer_lines: DataFrame, min_fields: int = 2) -> DataFrame:
    """User lines: ``line_id, user_id, name, url`` (url NULL when missing)."""
    return parse_positional(reviewer_lines, USER_FIELDS, min_fields)


def read_caret_lines(spark, paths) -> DataFrame:
    """Lines of caret-delimited text files as ``line_id, line``.

    Ids are unique and increase with file order within each file split
    (``monotonically_increasing_id``); they are not consecutive.
    """
    return spark.read.text(paths).select(F.monotonically_increasing_id().alias("line_id"),
                                         F.col("value").alias("line"))


def read_delimited_strict(spark, paths, names: Sequence[str], sep: str = "^") -> DataFrame:
    """Typed rows of caret files in the strict dialect (exactly ``len(names)``
    non-empty fields)."""
    return parse_strict(read_caret_lines(spark, paths), names, sep)


def read_delimited_positional(spark, paths, names: Sequence[str], min_fields: int | None = None,
                              sep: str = "^") -> DataFrame:
    """Typed rows of caret files in the positional dialect."""
    return parse_positional(read_caret_lines(spark, paths), names, min_fields, sep)
