"""Data-quality counts for the caret-delimited review, business and user files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.common import rows_of_keys
from quarry.sources import caret


def _one(source: str, check: str, n_df: DataFrame) -> DataFrame:
    return n_df.select(F.lit(source).alias("source"), F.lit(check).alias("check"),
                       F.col("n").cast("long").alias("n"))


def _file_checks(source: str, classified: DataFrame, id_col: str) -> list[DataFrame]:
    """Four checks from two narrow shuffles: one keyed by a 128-bit hash of the
    line (lines, rejected, repeated lines) and one keyed by id (repeated ids).
    Texts are compared only where a hash comes more than once."""
    digest = F.unhex(F.md5(F.col("line").cast("binary"))).alias("digest")
    per_hash = classified.groupBy(digest).agg(
        F.count(F.lit(1)).alias("c"), F.count_if(F.col("reason").isNotNull()).alias("r"))
    again = rows_of_keys(classified.select(digest, "line"), per_hash.where("c > 1").select("digest"), "digest")
    repeated = again.groupBy("digest", "line").count().where("count > 1").agg(F.count(F.lit(1)).alias("repeated_line"))
    totals = per_hash.agg(F.sum("c").alias("lines"), F.sum("r").alias("rejected")).crossJoin(F.broadcast(repeated))  # a row each
    repeated_id = (classified.filter(F.col("reason").isNull())
                   .groupBy(id_col).count().filter(F.col("count") > 1)
                   .agg(F.count(F.lit(1)).alias("n")))
    stacked = totals.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("n"))
        for c in ("lines", "rejected", "repeated_line")])).alias("s"))
    return [
        stacked.select(F.lit(source).alias("source"), "s.check", "s.n"),
        _one(source, "repeated_id", repeated_id),
    ]


def review_quality_report(review_lines: DataFrame, biz_lines: DataFrame,
                          reviewer_lines: DataFrame) -> DataFrame:
    """One row per ``(source, check)`` with count ``n``.

    Checks per file: ``lines``, ``rejected`` (too few fields, or a rating that
    does not parse), ``repeated_id`` (ids on more than one accepted line) and
    ``repeated_line`` (line texts occurring more than once).  For reviews
    also ``unknown_business`` and ``unknown_user``: accepted reviews whose id
    is on no business or user line with at least two fields.
    """
    reviews = caret.classify_reviews(review_lines)
    business = caret.classify_positional(biz_lines, caret.BUSINESS_FIELDS, 3)
    users = caret.classify_positional(reviewer_lines, caret.USER_FIELDS, 2)

    known_business = caret.parse_positional(biz_lines, ["business_id"], 2).select("business_id")
    known_user = caret.parse_positional(reviewer_lines, ["user_id"], 2).select("user_id")
    good = reviews.filter(F.col("reason").isNull())
    # Reviews are counted by id before the join, so a hot id is one row.
    unknown_business, unknown_user = (
        good.groupBy(key).agg(F.count(F.lit(1)).alias("c")).join(known, key, "left_anti")
        .agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"))
        for key, known in (("business_id", known_business), ("user_id", known_user)))

    parts = (_file_checks("review", reviews, "review_id")
             + _file_checks("business", business, "business_id")
             + _file_checks("user", users, "user_id")
             + [_one("review", "unknown_business", unknown_business),
                _one("review", "unknown_user", unknown_user)])
    return reduce(DataFrame.unionAll, parts)
