"""Review analytics over parsed business, review and user tables.

Nothing is deduplicated: a business or user listed on two lines doubles its
join rows, and repeated review lines count each time.  Wherever a result
only needs per-key totals, reviews are aggregated *before* the join (partial
aggregation runs map-side, so a business holding a large share of all
reviews becomes one row per task instead of a hot shuffle partition), and
per-key totals are multiplied back through the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.fields import contains_literal, extract_zip_code, trim_space
from quarry.operators.common import bounded_broadcast, pairs_within, top_k


def businesses_matching(business: DataFrame, needle: str, column: str = "full_address") -> DataFrame:
    """Business rows whose ``column`` contains ``needle`` (literal, case-sensitive)."""
    return business.filter(contains_literal(column, needle))


def address_counts(business: DataFrame, needle: str = "Palo") -> DataFrame:
    """Business rows per full address among addresses containing ``needle``."""
    return (businesses_matching(business, needle)
            .groupBy("full_address").agg(F.count(F.lit(1)).alias("n")))


def businesses_in(business: DataFrame, needle: str = "NY") -> DataFrame:
    """Every matching business row, duplicates included, in id order."""
    return (businesses_matching(business, needle)
            .select("business_id", "full_address")
            .orderBy("business_id"))


def top_zip_codes(business: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent zip codes (first five-digit run of the address)."""
    counts = (business.select(extract_zip_code("full_address").alias("zip"))
              .filter(F.col("zip").isNotNull())
              .groupBy("zip").agg(F.count(F.lit(1)).alias("n")))
    return top_k(counts, k, F.desc("n"), F.asc("zip"))


def rating_totals(reviews: DataFrame, key: str) -> DataFrame:
    """Mergeable ``(n_reviews, sum_stars)`` per key: partial then final aggregation."""
    return reviews.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum("stars").alias("sum_stars"),
    )


def average_rating(reviews: DataFrame, key: str = "business_id") -> DataFrame:
    """Mean stars per key."""
    return reviews.groupBy(key).agg(F.avg("stars").alias("avg_stars"))


def highest(averages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` businesses with the highest ``avg_stars``, ties by id."""
    return top_k(averages, k, F.desc("avg_stars"), F.asc("business_id"))


def lowest(averages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` businesses with the lowest ``avg_stars``, ties by id."""
    return top_k(averages, k, F.asc("avg_stars"), F.asc("business_id"))


def best_rated(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Highest mean ratings, no minimum review count, ties by id."""
    return highest(average_rating(reviews), k)


def worst_rated(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Lowest mean ratings, ties by id."""
    return lowest(average_rating(reviews), k)


def top_rated_businesses(reviews: DataFrame, business: DataFrame, k: int = 10) -> DataFrame:
    """Mean ratings joined to every business line with that id, then cut.

    Unknown businesses drop out; a business on two lines fills two places.
    """
    avg = average_rating(reviews)
    joined = avg.join(business.select("business_id", "full_address", "categories"), "business_id")
    return top_k(joined.select("business_id", "full_address", "categories", "avg_stars"), k,
                 F.desc("avg_stars"), F.asc("business_id"), F.asc("full_address"),
                 F.asc("categories"))


def user_average_rating(reviews: DataFrame, users: DataFrame, name: str = "Matt J.") -> DataFrame:
    """Mean rating of each user id whose name contains ``name``, highest first.

    Namesakes stay apart; users without reviews drop out; a user on two
    lines gives one row per line.
    """
    named = users.filter(contains_literal("name", name)).select("user_id", "name")
    avg = average_rating(reviews, "user_id")
    return (named.join(avg, "user_id")
            .select("name", "user_id", "avg_stars")
            .orderBy(F.desc("avg_stars"), F.asc("user_id"), F.asc("name")))


def reviews_in(reviews: DataFrame, business: DataFrame, needle: str = "Stanford") -> DataFrame:
    """User and rating of every review of a matching business line.

    An inner join, not a semi join: a business listed twice doubles its
    reviews.  A hot business is split across tasks by adaptive skew-join
    handling.
    """
    kept = businesses_matching(business, needle).select("business_id")
    return reviews.join(kept, "business_id").select("user_id", "stars")


def review_counts_in(reviews: DataFrame, business: DataFrame, needle: str = "TX") -> DataFrame:
    """Joined review rows per matching business id; unreviewed ones drop out."""
    kept = businesses_matching(business, needle).select("business_id")
    per_business = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_business.join(kept, "business_id")
            .groupBy("business_id").agg(F.sum("n").cast("long").alias("n_reviews")))


def top_reviewers(reviews: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """Users with the most reviews, counted after joining the user file.

    Counts are taken per user id first and multiplied through the join, which
    equals counting joined rows per ``(user_id, name)``.
    """
    per_user = reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    counted = (per_user.join(users.select("user_id", "name"), "user_id")
               .groupBy("user_id", "name").agg(F.sum("n").cast("long").alias("n_reviews")))
    return top_k(counted, k, F.desc("n_reviews"), F.asc("user_id"), F.asc("name"))


def business_rating_summary(reviews: DataFrame) -> DataFrame:
    """Review count, mean, lowest and highest rating per business id."""
    return reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("stars").alias("avg_stars"),
        F.min("stars").alias("min_stars"),
        F.max("stars").alias("max_stars"),
    )


def user_rating_summary(reviews: DataFrame) -> DataFrame:
    """Review count and mean rating per user id (the empty id included)."""
    return reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("stars").alias("avg_stars"),
    )


def star_histogram(reviews: DataFrame) -> DataFrame:
    """Reviews per (business id, star value)."""
    return reviews.groupBy("business_id", "stars").agg(F.count(F.lit(1)).alias("n"))


def _grouped_ratings(reviews: DataFrame, business_groups: DataFrame, group: str) -> DataFrame:
    """Ratings per group, where ``business_groups`` holds distinct
    ``(business_id, group)`` pairs.  Reviews are totalled per business
    before the join, so each review counts once per group."""
    totals = rating_totals(reviews, "business_id")
    return (business_groups.join(totals, "business_id")
            .groupBy(group).agg(
                F.count(F.lit(1)).alias("n_businesses"),
                F.sum("n_reviews").cast("long").alias("n_reviews"),
                (F.sum("sum_stars") / F.sum("n_reviews")).alias("avg_stars"),
            ))


def business_categories(business: DataFrame) -> DataFrame:
    """Distinct ``(business_id, category)``: categories split at commas,
    white space around each trimmed, empty pieces dropped."""
    pieces = business.select("business_id", F.explode(F.split(F.col("categories"), ",", -1)).alias("c"))
    return (pieces.select("business_id", trim_space("c").alias("category"))
            .filter(F.col("category") != "").distinct())


def category_ratings(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Reviewed businesses, reviews and mean rating per category."""
    return _grouped_ratings(reviews, business_categories(business), "category")


def zip_code_ratings(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Reviewed businesses, reviews and mean rating per zip code."""
    zips = (business.select("business_id", extract_zip_code("full_address").alias("zip"))
            .filter(F.col("zip").isNotNull()).distinct())
    return _grouped_ratings(reviews, zips, "zip")


def category_cooccurrence(business: DataFrame) -> DataFrame:
    """Business lines that list both categories, per pair in binary string order.
    A category that a line repeats counts once."""
    trimmed = F.transform(F.split(F.col("categories"), ",", -1), trim_space)
    lists = business.select(F.array_sort(F.array_distinct(F.array_remove(trimmed, ""))).alias("listed"))
    return pairs_within(lists, "listed").groupBy(F.col("a").alias("category_a"), F.col("b").alias("category_b")).agg(
        F.count(F.lit(1)).alias("n_lines"))


def latest(rows: DataFrame, key: str, version: str = "line_id") -> DataFrame:
    """For each ``key`` the row with the largest ``version``, without that column."""
    others = [c for c in rows.columns if c not in (key, version)]
    return rows.groupBy(key).agg(F.max_by(F.struct(*others), version).alias("row")).select(key, "row.*")


def wide_reviews(reviews: DataFrame, business: DataFrame, users: DataFrame) -> DataFrame:
    """Each review once, with the address, categories and zip code of its business and the name of its reviewer.

    The details have one row per id, so they are broadcast if they are few, and
    otherwise a business or user with very many reviews is split over tasks by adaptive execution."""
    places = latest(business.select("line_id", "business_id", "full_address", "categories"), "business_id")
    names = latest(users.select("line_id", "user_id", "name"), "user_id")
    return (latest(reviews, "review_id").join(bounded_broadcast(places), "business_id", "left")
            .join(bounded_broadcast(names), "user_id", "left")
            .select("review_id", "user_id", "business_id", "stars", "full_address", "categories",
                    extract_zip_code("full_address").alias("zip"), "name"))
