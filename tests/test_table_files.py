"""Jobs give the same rows from CSV and text files as from Parquet tables."""

import os

import pytest
from pyspark.errors import AnalysisException

from quarry.plans import reviews, tabular, text
from quarry.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_order_job_reads_csv(spark, sf0001, scratch):
    for name in ("shop_orders", "order_details"):
        read_table(spark, sf0001, name).write.option("header", True).csv(os.path.join(scratch, f"{name}.csv"))
    assert _rows(tabular.top_customers_by_quantity(spark, scratch)) == _rows(tabular.top_customers_by_quantity(spark, sf0001))


def test_review_job_reads_caret_lines(spark, scratch):
    # Review lines made up for the test.
    lines = spark.createDataFrame([(0, "r1^u1^b1^4.0"), (1, "r2^u2^b1^2.0"), (2, "r3^u1^b2^5.0")], "line_id long, line string")
    lines.select("line").write.text(os.path.join(scratch, "review_lines.txt"))
    assert [(r.business_id, r.avg_stars) for r in reviews.best_rated_businesses(spark, scratch).collect()] == [("b2", 5.0), ("b1", 3.0)]


def test_corpus_job_reads_a_folder_of_books(spark, scratch):
    folder = os.path.join(scratch, "book_lines.txt")
    os.makedirs(folder)
    for book, words in (("a.txt", "One two\ntwo\n"), ("b.txt", "two three\n")):
        with open(os.path.join(folder, book), "w") as f:
            f.write(words)
    assert _rows(text.word_count_alnum(spark, scratch)) == [("one", 1), ("three", 1), ("two", 3)]
    assert {r.book for r in read_table(spark, scratch, "book_lines").collect()} == {"a.txt", "b.txt"}


def test_missing_table_names_the_parquet_path(spark, scratch):
    with pytest.raises(AnalysisException, match="shop_orders.parquet"):
        read_table(spark, scratch, "shop_orders")
