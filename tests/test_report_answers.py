"""Small reports worked out by hand: repeated lines and orders, missing values, unknown keys."""

from datetime import datetime

import pytest

from quarry.plans import reviews, risk, tabular, text


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def answer(rows, digits=9):
    """The rows in order of their values, with rounded numbers."""
    return sorted((tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in rows.collect()), key=repr)


@pytest.fixture()
def review_tables(spark, scratch):
    """Business ``a`` has two zip codes and a line twice; ``b`` has none; ``c`` is not listed."""
    lines = ["1^u^a^4", "1^u^a^4.0", "2^^a^1", "3^v^b^5", "4^u^c^2", "5^v^a^NA", "6^v^b"]
    places = ["a^1 Main St, Palo Alto, CA 94301^x", "a^1 Main St, Palo Alto, CA 94301^x", "a^2 Oak St, CA 94305-1234^x", "b^Nowhere 123^x"]
    write(spark, scratch, "review_lines", list(enumerate(lines)), "line_id long, line string")
    write(spark, scratch, "biz_lines", list(enumerate(places)), "line_id long, line string")
    return scratch


def test_review_reports(spark, review_tables):
    assert answer(reviews.zip_code_ratings(spark, review_tables)) == [("94301", 1, 3, 3.0), ("94305", 1, 3, 3.0)]
    assert answer(reviews.user_rating_summary(spark, review_tables)) == [("", 1, 1.0), ("u", 3, round(10 / 3, 9)), ("v", 1, 5.0)]
    assert answer(reviews.business_star_histogram(spark, review_tables)) == [("a", 1.0, 1), ("a", 4.0, 2), ("b", 5.0, 1), ("c", 2.0, 1)]
    # The strict reading skips empty fields, so the line without a user has too few.
    assert answer(reviews.dropped_review_lines(spark, review_tables)) == [("bad_rating", 1), ("field_count", 2)]


@pytest.fixture()
def order_tables(spark, scratch):
    """Order 1 is stored twice and has a line twice; order 3 has no lines; order 9 is unknown."""
    day = lambda month, n, hour=0: datetime(2024, month, n, hour)
    made = [(1, "A", day(1, 31, 23), "X"), (1, "A", day(1, 31, 23), "X"), (2, "A", day(2, 1), "Y"), (3, "B", day(2, 9), "Y"), (4, "A", day(1, 1), "X")]
    lines = [(1, 7, 2.0, 3, 0.5), (1, 7, 2.0, 3, 0.5), (2, 7, 1.0, 10, 0.0), (4, 8, 4.0, 1, 0.25), (9, 8, 1.0, 100, 0.0)]
    write(spark, scratch, "shop_orders", made, "order_id long, customer_id string, order_date timestamp, ship_country string")
    write(spark, scratch, "order_details", lines, "order_id long, product_id long, unit_price double, qty int, discount double")
    return scratch


def test_order_reports(spark, order_tables):
    assert answer(tabular.revenue_by_country(spark, order_tables)) == [("X", 2, 7, 9.0), ("Y", 1, 10, 10.0)]
    assert answer(tabular.monthly_order_quantities(spark, order_tables)) == [(datetime(2024, 1, 1), 2, 7), (datetime(2024, 2, 1), 2, 10)]
    assert answer(tabular.customer_order_summary(spark, order_tables)) == [
        ("A", 3, 17, datetime(2024, 1, 1), datetime(2024, 2, 1)), ("B", 1, 0, datetime(2024, 2, 9), datetime(2024, 2, 9))]
    assert answer(tabular.product_sales(spark, order_tables)) == [(7, 2, 3, 16, 16.0), (8, 2, 2, 101, 103.0)]
    assert answer(tabular.customer_ship_countries(spark, order_tables)) == [("A", 3, 2, "X", round(2 / 3, 9)), ("B", 1, 1, "Y", 1.0)]


@pytest.fixture()
def driver_tables(spark, scratch):
    train = [(1, 0, 1, 0.5), (2, 1, 1, -1.0), (3, 0, -1, 0.5), (4, 1, 2, 0.8)]
    write(spark, scratch, "driver_train", train, "id long, target int, ps_one_cat int, ps_two double")
    write(spark, scratch, "driver_test", [(5, 2, 1.0), (6, -1, -1.0)], "id long, ps_one_cat int, ps_two double")
    return scratch


def test_driver_feature_reports(spark, driver_tables):
    assert answer(risk.category_claim_rates(spark, driver_tables)) == [
        ("ps_one_cat", -1, 1, 0, 0.0), ("ps_one_cat", 1, 2, 1, 0.5), ("ps_one_cat", 2, 1, 1, 1.0)]
    assert answer(risk.feature_missing_rates(spark, driver_tables)) == [
        ("ps_one_cat", "test", 2, 1, 0.5), ("ps_one_cat", "train", 4, 1, 0.25),
        ("ps_two", "test", 2, 1, 0.5), ("ps_two", "train", 4, 1, 0.25)]
    # Of the four pairs of a claim and no claim, the first feature ranks three and a tie right, the second two.
    assert answer(risk.feature_auc_screen(spark, driver_tables)) == [("ps_one_cat", 0.875), ("ps_two", 0.5)]
    drift = {r.feature: r for r in risk.train_test_drift(spark, driver_tables).collect()}["ps_one_cat"]
    assert (drift.mean_train, drift.mean_test, drift.mean_diff) == (0.75, 0.5, -0.25)
    assert drift.std_train == pytest.approx((4.75 / 3) ** 0.5) and drift.std_test == pytest.approx(4.5 ** 0.5)


def test_book_line_report(spark, scratch):
    lines = [(1, "x", 1, "The cat's the é"), (2, "x", 2, " \t"), (3, "x", 5, ""), (4, "y", 1, "a1 A1 b")]
    write(spark, scratch, "book_lines", lines, "line_id long, book string, line_no int, text string")
    assert answer(text.book_line_stats(spark, scratch)) == [("x", 3, 2, 17, 4, 3, 5), ("y", 1, 0, 7, 3, 2, 1)]


def test_lexicon_reports(spark, scratch):
    lines = [(1, "x", 1, "good houses, bad house"), (2, "y", 1, "Houses good tiny houses")]
    write(spark, scratch, "book_lines", lines, "line_id long, book string, line_no int, text string")
    write(spark, scratch, "opinion_words", [("positive", 1, "good"), ("positive", 2, "fine"), ("negative", 1, "bad")],
          "list string, line_no int, entry string")
    write(spark, scratch, "pos_lexicon", [(1, "house@N"), (2, "tiny@A")], "line_no int, line string")
    assert answer(text.sentiment_word_counts(spark, scratch)) == [("bad", "neg", 1), ("good", "pos", 2)]
    assert answer(text.untagged_long_words(spark, scratch)) == [("Houses", 1), ("houses", 2)]
