"""Review jobs over ``biz_lines``, ``review_lines`` and ``reviewer_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.fields import contains_literal
from quarry.ml import ratings
from quarry.operators import quality
from quarry.operators import reviews as ops
from quarry.operators import sketches
from quarry.operators.common import rows_of_keys
from quarry.session import latest_run, new_run_dir, new_work_dir, stored
from quarry.sources import caret
from quarry.sources.sinks import read_lines_back, write_key_value
from quarry.tables import read_table


def _biz(spark, tables_dir):
    return read_table(spark, tables_dir, "biz_lines")


def _reviews(spark, tables_dir, dialect="positional"):
    return caret.parse_reviews(read_table(spark, tables_dir, "review_lines"), dialect)


def _users(spark, tables_dir):
    return caret.parse_users(read_table(spark, tables_dir, "reviewer_lines"))


def parse_business_strict(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Strict parse of business lines; rejected lines go to a quarantine.

    Writes ``lines/status=accepted`` and ``lines/status=rejected`` (the
    quarantine) from one scan and ``counts``, the number of lines by status,
    and returns the accepted rows read back.
    """
    classified = caret.classify_strict(_biz(spark, tables_dir), caret.BUSINESS_FIELDS)
    out = new_run_dir(spark, "parse_business_strict", output_dir)
    lines = _write_split(spark, classified, out, caret.BUSINESS_FIELDS)
    lines.groupBy("status").count().write.parquet(f"{out}/counts")
    return _accepted(lines, caret.BUSINESS_FIELDS)


def _write_split(spark, classified, out, names):
    """Write accepted and rejected lines in one pass, partitioned by
    ``status``: ``status=accepted`` holds the typed rows, ``status=rejected``
    the quarantine (line id, raw line, field count, reason).  ``out`` is a
    fresh run folder, so a rerun never mixes with an earlier attempt."""
    rejected = F.col("reason").isNotNull()
    rows = classified.select(
        F.when(rejected, "rejected").otherwise("accepted").alias("status"), "line_id",
        *[F.when(~rejected, F.col(n)).alias(n) for n in names],
        F.when(rejected, F.col("line")).alias("line"), "n_fields", "reason")
    rows.write.mode("errorifexists").partitionBy("status").parquet(f"{out}/lines")
    return _stored(spark, out, rows.schema)


def _accepted(lines: DataFrame, names) -> DataFrame:
    return lines.filter(F.col("status") == "accepted").select("line_id", *names)


def _stored(spark, out, schema=None):
    """The written lines of a parse; a given schema also covers a run whose
    input had no lines (or no lines of one status)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{out}/lines")


def quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The rejected lines of a parse written by these jobs."""
    return (_stored(spark, out).filter(F.col("status") == "rejected")
            .select("line_id", "line", "n_fields", "reason"))


def parse_status_counts(spark: SparkSession, out: str) -> DataFrame:
    """Accepted and rejected line counts of a parse written by these jobs."""
    return _stored(spark, out).groupBy("status").count()


def parse_business_positional(spark: SparkSession, tables_dir: str, min_fields: int = 3) -> DataFrame:
    """Positional parse of business lines; lines under ``min_fields`` drop out."""
    return caret.parse_business(_biz(spark, tables_dir), "positional", min_fields)


def load_reviews(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed review table plus a quarantine of lines with too few fields or a
    bad rating, written to a new run folder below ``output_dir``; a rerun
    after a stop writes a complete folder of its own, so no table ever holds
    a row twice."""
    classified = caret.classify_reviews(read_table(spark, tables_dir, "review_lines"))
    out = new_run_dir(spark, "load_reviews", output_dir)
    return _accepted(_write_split(spark, classified, out, caret.REVIEW_FIELDS), caret.REVIEW_FIELDS)


def load_users(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed user table (positional parse, at least two fields) plus quarantine."""
    classified = caret.classify_positional(read_table(spark, tables_dir, "reviewer_lines"),
                                           caret.USER_FIELDS, 2)
    out = new_run_dir(spark, "load_users", output_dir)
    return _accepted(_write_split(spark, classified, out, caret.USER_FIELDS), caret.USER_FIELDS)


def loaded(spark: SparkSession, output_dir: str) -> DataFrame:
    """The accepted rows that the newest complete run of ``load_reviews`` or
    ``load_users`` wrote below ``output_dir``: each row once, however often the job ran."""
    return (spark.read.parquet(latest_run(output_dir, "lines")).filter(F.col("status") == "accepted")
            .drop("status", "line", "n_fields", "reason"))


def business_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review count, mean, lowest and highest rating per reviewed business id."""
    return ops.business_rating_summary(_reviews(spark, tables_dir))


def user_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review count and mean rating per user id."""
    return ops.user_rating_summary(_reviews(spark, tables_dir))


def category_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewed businesses, reviews and mean rating per business category."""
    business = caret.parse_business(_biz(spark, tables_dir), "positional", 3)
    return ops.category_ratings(_reviews(spark, tables_dir), business)


def zip_code_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewed businesses, reviews and mean rating per zip code."""
    business = caret.parse_business(_biz(spark, tables_dir), "positional", 2)
    return ops.zip_code_ratings(_reviews(spark, tables_dir), business)


def business_star_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per business and star value."""
    return ops.star_histogram(_reviews(spark, tables_dir))


def review_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality counts for the review, business and user files."""
    return quality.review_quality_report(
        read_table(spark, tables_dir, "review_lines"),
        _biz(spark, tables_dir),
        read_table(spark, tables_dir, "reviewer_lines"),
    )


def palo_address_counts(spark: SparkSession, tables_dir: str, needle: str = "Palo",
                        output_dir: str | None = None) -> DataFrame:
    """Business lines per address containing ``needle``; also written as
    ``address<TAB>n`` text lines.  The result is materialized once in the
    checkpoint folder and both exported and returned from there."""
    business = caret.parse_business(_biz(spark, tables_dir), "strict")
    result = ops.address_counts(business, needle).checkpoint(eager=True)
    write_key_value(result, new_run_dir(spark, "palo_address_counts", output_dir),
                    ["full_address", "n"])
    return result


def ny_businesses(spark: SparkSession, tables_dir: str, needle: str = "NY",
                  output_dir: str | None = None) -> DataFrame:
    """Matching business lines in id order; also written as ordered text."""
    business = caret.parse_business(_biz(spark, tables_dir), "strict")
    result = ops.businesses_in(business, needle).checkpoint(eager=True)
    write_key_value(result, new_run_dir(spark, "ny_businesses", output_dir),
                    ["business_id", "full_address"])
    return result


def top_zip_codes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Most frequent zip codes (first five-digit run) in business addresses."""
    return ops.top_zip_codes(caret.parse_business(_biz(spark, tables_dir), "strict"), k)


def _strict_averages(spark, tables_dir, purpose, output_dir) -> DataFrame:
    """Mean stars per business from one scan, which also counts the lines that
    the strict parse drops: they are written by ``reason`` as ``dropped`` to a new run folder."""
    classified = caret.classify_reviews(read_table(spark, tables_dir, "review_lines"), "strict")
    business = F.when(F.col("reason").isNull(), F.col("business_id"))
    sums = stored(classified.groupBy("reason", business.alias("business_id")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.avg("stars").alias("avg_stars")), purpose)
    dropped = sums.where("reason is not null").select("reason", "n_lines")
    dropped.write.parquet(f"{new_run_dir(spark, purpose, output_dir)}/dropped")
    return sums.where("reason is null").select("business_id", "avg_stars")


def best_rated_businesses(spark: SparkSession, tables_dir: str, k: int = 10, output_dir: str | None = None) -> DataFrame:
    """Highest mean ratings over strictly parsed reviews; the number of dropped
    lines by reason is written as ``dropped``."""
    return ops.highest(_strict_averages(spark, tables_dir, "best_rated_businesses", output_dir), k)


def dropped_review_lines(spark: SparkSession, tables_dir: str, dialect: str = "strict") -> DataFrame:
    """Number of review lines the rating jobs drop, by reason."""
    classified = caret.classify_reviews(read_table(spark, tables_dir, "review_lines"), dialect)
    return classified.filter(F.col("reason").isNotNull()).groupBy("reason").count()


def worst_rated_businesses(spark: SparkSession, tables_dir: str, k: int = 10, output_dir: str | None = None) -> DataFrame:
    """Lowest mean ratings over strictly parsed reviews; ``dropped`` as in ``best_rated_businesses``."""
    return ops.lowest(_strict_averages(spark, tables_dir, "worst_rated_businesses", output_dir), k)


def top_rated_business_details(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Highest mean ratings joined to every business line with that id."""
    business = caret.parse_business(_biz(spark, tables_dir), "positional", 3)
    return ops.top_rated_businesses(_reviews(spark, tables_dir), business, k)


def named_user_average_rating(spark: SparkSession, tables_dir: str, name: str = "Matt J.") -> DataFrame:
    """Mean rating of every user whose name contains the given text, highest first."""
    users = _users(spark, tables_dir).filter(contains_literal("name", name))
    return ops.user_average_rating(rows_of_keys(_reviews(spark, tables_dir), users, "user_id"), users, name)


def stanford_review_ratings(spark: SparkSession, tables_dir: str, needle: str = "Stanford") -> DataFrame:
    """User and rating of every review of a business whose address contains the text."""
    business = caret.parse_business(_biz(spark, tables_dir), "positional", 2)
    kept = ops.businesses_matching(business, needle)
    return ops.reviews_in(rows_of_keys(_reviews(spark, tables_dir), kept, "business_id"), business, needle)


def top_reviewers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Users with the most reviews, counted after joining the user file."""
    reviews = caret.parse_positional(read_table(spark, tables_dir, "review_lines"),
                                     ["review_id", "user_id"], 2)
    return ops.top_reviewers(reviews, _users(spark, tables_dir), k)


def texas_review_counts(spark: SparkSession, tables_dir: str, needle: str = "TX") -> DataFrame:
    """Joined review count per business whose address contains the text."""
    reviews = caret.parse_positional(read_table(spark, tables_dir, "review_lines"),
                                     ["review_id", "user_id", "business_id"], 3)
    business = caret.parse_business(_biz(spark, tables_dir), "positional", 2)
    kept = ops.businesses_matching(business, needle)
    return ops.review_counts_in(rows_of_keys(reviews, kept, "business_id"), business, needle)


def review_export_text(spark: SparkSession, tables_dir: str, k: int = 10,
                       output_dir: str | None = None) -> DataFrame:
    """Best-rated businesses exported as ``business_id<TAB>avg_stars`` text
    part files to a new folder (fails if it exists); returns the lines read
    back from that folder."""
    out = output_dir or new_work_dir(spark, "review_export_text")
    write_key_value(ops.best_rated(_reviews(spark, tables_dir, "strict"), k), out,
                    ["business_id", "avg_stars"])
    return read_lines_back(spark, out)


def approx_distinct_reviewers(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct users per reviewed business (HyperLogLog++)."""
    return sketches.approx_distinct_per_group(_reviews(spark, tables_dir), "business_id", "user_id",
                                              "n_users_approx", rsd)


def approx_review_count_percentiles(spark: SparkSession, tables_dir: str,
                                    percentiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate percentiles of reviews per business and of business mean rating."""
    summary = ops.business_rating_summary(_reviews(spark, tables_dir))
    return sketches.percentile_table(summary, {"n_reviews_q": "n_reviews", "avg_stars_q": "avg_stars"},
                                     percentiles)


def adjusted_business_ratings(spark: SparkSession, tables_dir: str, penalty: float = 5.0) -> DataFrame:
    """Mean rating per business, corrected for lenient or harsh reviewers and for few reviews."""
    return ratings.adjusted_ratings(_reviews(spark, tables_dir), penalty)


def business_recommendations(spark: SparkSession, tables_dir: str, k: int = 10,
                             output_dir: str | None = None) -> DataFrame:
    """The ``k`` businesses that each reviewer will probably rate highest, of
    those they have not reviewed.

    Writes to a new run folder: ``model`` (offsets and factors of ``users`` and
    ``businesses``), ``error`` (by regularization, on ratings held out from the fit) and the ``ids`` of both."""
    out = new_run_dir(spark, "business_recommendations", output_dir)
    rated = ratings.number_ratings(_reviews(spark, tables_dir))
    errors = ratings.held_out_errors(rated.pairs)
    errors.write.parquet(f"{out}/error")
    model = ratings.fit_ratings(rated.pairs, errors)
    model.write(f"{out}/model")
    rated.users.write.parquet(f"{out}/ids/users")
    rated.businesses.write.parquet(f"{out}/ids/businesses")
    return ratings.recommendations(model, rated, k)


def wide_reviews(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One analysis-ready row per review with the details of its business and
    reviewer, also written as ``reviews`` to a new run folder.  The newest line of each id counts."""
    out = new_run_dir(spark, "wide_reviews", output_dir)
    business = caret.parse_business(_biz(spark, tables_dir), "positional", 2)
    rows = ops.wide_reviews(_reviews(spark, tables_dir), business, _users(spark, tables_dir))
    rows.write.parquet(f"{out}/reviews")
    return spark.read.schema(rows.schema).parquet(f"{out}/reviews")


def business_category_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often two categories are listed on the same business line."""
    return ops.category_cooccurrence(caret.parse_business(_biz(spark, tables_dir), "positional", 3))
