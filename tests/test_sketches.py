"""Approximate jobs checked against exact answers computed by brute force."""

import os

from pyspark.sql import functions as F

from quarry.operators import text as text_ops
from quarry.plans import reviews, tabular, text
from quarry.sources import caret
from quarry.tables import read_table


def test_distinct_reviewers_within_five_percent(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    approx = reviews.approx_distinct_reviewers(spark, tables)
    exact = (caret.parse_reviews(read_table(spark, tables, "review_lines"))
             .groupBy("business_id").agg(F.countDistinct("user_id").alias("e")))
    j = approx.join(exact, "business_id", "full")
    r = j.agg(F.count(F.lit(1)).alias("n"), F.count("n_users_approx").alias("a"), F.count("e").alias("b"),
              F.avg((F.abs(F.col("n_users_approx") - F.col("e")) <= 0.05 * F.col("e")).cast("double")).alias("ok"),
              F.min("n_users_approx").alias("lo")).first()
    assert r.n == r.a == r.b
    assert r.ok >= 0.95 and r.lo >= 1


def test_distinct_words_per_book_within_five_percent(spark, odd_dir):
    approx = {r.book: r.n_distinct_approx for r in text.approx_distinct_words_per_book(spark, odd_dir).collect()}
    lines = read_table(spark, odd_dir, "book_lines")
    exact = {r.book: r.n for r in text_ops.token_rows(lines, "alnum", ("book",), outer=True)
             .groupBy("book").agg(F.countDistinct("token").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[b] - exact[b]) <= 0.05 * exact[b] for b in exact)


def _rank_ok(values, p, q, tol=0.01):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == q]
    return any(abs(r - p * n) <= tol * n + 1 for r in ranks)


def test_order_quantity_percentiles_have_nearby_ranks(spark, sf001):
    got = tabular.approx_order_quantity_percentiles(spark, sf001).collect()
    qty = [r.qty for r in tabular.order_quantities(spark, sf001).collect()]
    assert [r.p for r in got] == [0.25, 0.5, 0.75, 0.9, 0.99]
    assert all(_rank_ok(qty, r.p, r.qty_q) for r in got)


def test_review_count_percentiles_have_nearby_ranks(spark, sf001):
    got = reviews.approx_review_count_percentiles(spark, sf001).collect()
    summary = reviews.business_rating_summary(spark, sf001).collect()
    assert all(_rank_ok([s.n_reviews for s in summary], r.p, r.n_reviews_q) for r in got)
    assert all(_rank_ok([s.avg_stars for s in summary], r.p, r.avg_stars_q) for r in got)


def test_frequent_words_respect_both_thresholds(spark, sf001):
    got = {r.word: r.n_approx for r in text.approx_frequent_words(spark, sf001).collect()}
    exact = {r.word: r.n for r in text_ops.word_counts(read_table(spark, sf001, "book_lines")).collect()}
    total = sum(exact.values())
    assert {w for w, n in exact.items() if n >= 0.001 * total} <= got.keys()
    assert all(exact[w] >= 0.0005 * total and abs(n - exact[w]) <= 0.0005 * total for w, n in got.items())
