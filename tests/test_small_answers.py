"""Answers worked out by hand, with ties, nulls and the order of rows."""

import pytest

from quarry.functions.text import format_pos_report
from quarry.operators import evaluation, flights, orders, reviews
from quarry.plans import reviews as review_jobs
from quarry.plans import tabular
from quarry.session import latest_run
from pyspark.sql import functions as F

ROUTES = "dest_country_name string, origin_country_name string, count int"


@pytest.fixture()
def routes(spark):
    rows = [("A", "B", 3), ("B", "A", None), ("C", "A", 9), ("A", "A", 4), ("D", "A", 7), ("D", "B", None)]
    return spark.createDataFrame(rows, ROUTES).coalesce(1)


def test_flight_rows_in_order(routes):
    assert [r["count"] for r in flights.sort_descending(routes).collect()] == [9, 7, 4, 3, None, None]
    assert [tuple(r) for r in flights.preview(routes, 3).collect()] == [("A", "B", 3), ("B", "A", None), ("C", "A", 9)]
    assert flights.column_max(routes).first()[0] == 9
    assert [tuple(r) for r in flights.top_destinations(routes, 3).collect()] == [("C", 9), ("A", 7), ("D", 7)]


def test_top_orders_with_a_tie(spark, scratch):
    lines = spark.createDataFrame([(3, 5), (1, 2), (1, 3), (2, 9), (4, 1)], "order_id long, qty int")
    lines.write.parquet(f"{scratch}/order_details.parquet")
    assert [tuple(r) for r in tabular.top_orders_by_quantity(spark, scratch, 3).collect()] == [(2, 9), (1, 5), (3, 5)]


def test_order_lines_and_ship_countries(spark):
    made = spark.createDataFrame([(1, "X"), (1, "X"), (2, "Y"), (3, "Z")], "order_id long, ship_country string")
    lines = spark.createDataFrame([(1, 2), (1, 3), (2, 10), (9, 99)], "order_id long, qty int")
    assert sorted(map(tuple, orders.order_lines(made, lines).collect())) == [(1, "X", 2), (1, "X", 2), (1, "X", 3), (1, "X", 3), (2, "Y", 10)]
    assert [tuple(r) for r in orders.top_ship_countries(made, lines).collect()] == [("X", 10), ("Y", 10)]


def test_average_ratings_of_namesakes_in_order(spark):
    stars = spark.createDataFrame([("1", 2.0), ("1", 3.0), ("2", 5.0), ("3", 1.0), ("4", 2.5)], "user_id string, stars double")
    users = spark.createDataFrame([("1", "Matt J."), ("2", "Big Matt J."), ("3", "Matt Jo"), ("4", "Matt J."), ("5", "Matt J.")],
                                  "user_id string, name string")
    assert [tuple(r) for r in reviews.user_average_rating(stars, users).collect()] == [
        ("Big Matt J.", "2", 5.0), ("Matt J.", "1", 2.5), ("Matt J.", "4", 2.5)]


def test_class_counts(spark):
    rows = spark.createDataFrame([(0,), (0,), (1,), (None,)], "target int")
    assert sorted(map(tuple, evaluation.class_counts(rows).collect())) == [(0, 2), (1, 1)]


def test_part_of_speech_report(spark):
    report = spark.range(1).select(format_pos_report(*[F.lit(i) for i in range(5, 17)])).first()[0]
    assert report == ("Length:5\nCount of Words:6\nDistribution of POS: {Noun:7 Verb:8 Adjective:9 Adverb:10 Conjunction:11 "
                      "Pronoun:12 Preposition:13 Interjection:14 Others:15}\nNumber of palindromes:16")


@pytest.mark.parametrize("job, expected", [(review_jobs.best_rated_businesses, [("b", 4.0), ("c", 4.0)]),
                                           (review_jobs.worst_rated_businesses, [("a", 1.5), ("b", 4.0)])])
def test_rating_reports_count_dropped_lines(spark, tmp_path, job, expected):
    lines = ["1^u^a^1", "2^u^a^2", "3^u^c^4", "4^u^b^4.0", "5^u^b^NA", "6^^b^5", "7^u^b"]
    spark.createDataFrame(list(enumerate(lines)), "line_id long, line string").write.parquet(f"{tmp_path}/review_lines.parquet")
    assert [tuple(r) for r in job(spark, str(tmp_path), 2, f"{tmp_path}/out").collect()] == expected
    dropped = {r.reason: r.n_lines for r in spark.read.parquet(latest_run(f"{tmp_path}/out", "dropped")).collect()}
    assert dropped == {"bad_rating": 1, "field_count": 2}
