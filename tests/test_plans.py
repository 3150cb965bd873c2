"""Physical plans have the shape the jobs are designed for."""

import contextlib
import io
import re

import pytest

from quarry.plans import reviews, risk, tabular, text

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


NO_PYTHON = [
    reviews.business_rating_summary, reviews.category_ratings, reviews.zip_code_ratings,
    reviews.top_rated_business_details, reviews.named_user_average_rating, reviews.top_reviewers,
    reviews.review_quality_report, reviews.approx_distinct_reviewers, tabular.revenue_by_country,
    tabular.customer_order_summary, tabular.top_ship_countries, text.word_count_letters,
    text.sentiment_by_book, text.pos_length_profile, text.top_words_per_book, text.book_line_stats,
    risk.feature_auc_screen, risk.train_test_drift, risk.category_claim_rates,
]


@pytest.mark.parametrize("job", NO_PYTHON, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf0001, job):
    assert not PYTHON_NODES.search(_plan(job(spark, sf0001)))


TOP_K = [
    reviews.best_rated_businesses, reviews.worst_rated_businesses, reviews.top_rated_business_details,
    reviews.top_zip_codes, reviews.top_reviewers, tabular.top_destinations,
    tabular.top_customers_by_quantity, tabular.top_ship_countries,
]


@pytest.mark.parametrize("job", TOP_K, ids=lambda j: j.__name__)
def test_top_k_takes_ordered_without_global_sort(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize("job", [text.sentiment_by_book, text.sentiment_word_counts, text.pos_length_profile,
                                 text.untagged_long_words], ids=lambda j: j.__name__)
def test_lexicon_joins_broadcast(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(reviews.business_rating_summary(spark, sf0001))
    assert "ReadSchema: struct<line:string>" in plan
    plan = _plan(tabular.top_ship_countries(spark, sf0001))
    assert "ReadSchema: struct<order_id:bigint,ship_country:string>" in plan
    assert "ReadSchema: struct<order_id:bigint,qty:int>" in plan


def test_aggregations_combine_before_the_shuffle(spark, sf0001):
    plan = _plan(reviews.business_rating_summary(spark, sf0001))
    assert "partial_count(1)" in plan and "partial_avg(stars" in plan
    assert re.search(r"hashpartitioning\(business_id#\d+", plan)


def test_broadcast_only_within_the_proven_bound(spark):
    from quarry.operators.common import bounded_broadcast

    big = spark.range(1000).withColumnRenamed("id", "k")

    def joined(n):
        return big.join(bounded_broadcast(spark.range(n).withColumnRenamed("id", "k"), max_rows=10), "k")

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in _plan(joined(10))
        assert "BroadcastHashJoin" not in _plan(joined(11))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
