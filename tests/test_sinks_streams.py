import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import text as text_ops
from quarry.plans import streams
from quarry.sources.csv import read_csv, write_csv
from quarry.sources.sinks import read_lines_back, write_key_value
from quarry.session import latest_run
from quarry.tables import read_table


def test_key_value_export_round_trip_and_refuses_existing_folder(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    out = os.path.join(scratch, "kv")
    write_key_value(df, out, ["k", "n"], "\t")
    assert sorted(r.line for r in read_lines_back(spark, out).collect()) == ["a\t1", "b\t2"]
    with pytest.raises(Exception):
        write_key_value(df, out, ["k", "n"], "\t")


def test_csv_round_trip_with_header(spark, scratch):
    df = spark.createDataFrame([(1, 0.25), (2, 0.5)], "id long, target double")
    out = write_csv(df, os.path.join(scratch, "scores"))
    back = read_csv(spark, out, "id long, target double")
    assert sorted(map(tuple, back.collect())) == [(1, 0.25), (2, 0.5)]


def _split_into_files(spark, df, folder, n):
    parts = df.withColumn("_p", F.pmod(F.col("line_id"), F.lit(n)))
    for i in range(n):
        parts.filter(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(n)]


def test_word_count_stream_resumes_without_double_counting(spark, sf0001, scratch):
    lines = read_table(spark, sf0001, "book_lines")
    pieces = _split_into_files(spark, lines, os.path.join(scratch, "pieces"), 3)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    work = os.path.join(scratch, "work")

    def land(i):
        for f in os.listdir(pieces[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(pieces[i], f), os.path.join(landing, f"{i}-{f}"))

    land(0)
    streams.word_count_stream(spark, sf0001, work_dir=work, source_path=landing, max_files_per_trigger=1)
    land(1)
    land(2)
    got = streams.word_count_stream(spark, sf0001, work_dir=work, source_path=landing, max_files_per_trigger=1)
    again = streams.word_count_stream(spark, sf0001, work_dir=work, source_path=landing)
    want = {r.word: r.n for r in text_ops.word_counts(lines, "alnum").collect()}
    assert {r.word: r.n for r in got.collect()} == want
    assert {r.word: r.n for r in again.collect()} == want


def test_daily_orders_stream_dedupes_across_batches(spark, sf0001, scratch):
    orders = read_table(spark, sf0001, "shop_orders")
    folder = os.path.join(scratch, "orders")
    orders.write.parquet(os.path.join(folder, "a"))
    orders.limit(50).write.parquet(os.path.join(folder, "b"))
    landing = os.path.join(scratch, "orders_landing")
    os.makedirs(landing)
    for sub in ("a", "b"):
        for f in os.listdir(os.path.join(folder, sub)):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, sub, f), os.path.join(landing, f"{sub}-{f}"))
    got = streams.daily_orders_stream(spark, sf0001, work_dir=os.path.join(scratch, "w"),
                                      source_path=landing, max_files_per_trigger=1)
    want = orders.groupBy(F.to_date("order_date").alias("day")).agg(F.countDistinct("order_id").alias("n"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_export_fails_when_folder_exists_and_runs_never_overwrite(spark, sf0001, scratch):
    from quarry.plans import reviews

    out = os.path.join(scratch, "export")
    lines = reviews.review_export_text(spark, sf0001, output_dir=out).collect()
    assert len(lines) == 10 and all("\t" in r.line for r in lines)
    with pytest.raises(Exception):
        reviews.review_export_text(spark, sf0001, output_dir=out)

    runs = os.path.join(scratch, "loads")
    first = reviews.load_reviews(spark, sf0001, output_dir=runs).count()
    second = reviews.load_reviews(spark, sf0001, output_dir=runs).count()
    assert first == second and len(os.listdir(runs)) == 2
    assert reviews.loaded(spark, runs).count() == first

    parsed = os.path.join(scratch, "parsed")
    accepted = reviews.parse_business_strict(spark, sf0001, output_dir=parsed).count()
    counts = {r.status: r["count"] for r in spark.read.parquet(latest_run(parsed, "counts")).collect()}
    assert counts["accepted"] == accepted
    assert sum(counts.values()) == read_table(spark, sf0001, "biz_lines").count()


def test_business_rating_stream_resumes_and_quarantines(spark, sf0001, scratch):
    from quarry.plans import reviews

    lines = read_table(spark, sf0001, "review_lines")
    pieces = _split_into_files(spark, lines, os.path.join(scratch, "rpieces"), 2)
    landing = os.path.join(scratch, "rlanding")
    os.makedirs(landing)
    work = os.path.join(scratch, "rwork")

    def land(i):
        for f in os.listdir(pieces[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(pieces[i], f), os.path.join(landing, f"{i}-{f}"))

    land(0)
    streams.business_rating_stream(spark, sf0001, work_dir=work, source_path=landing)
    land(1)
    got = streams.business_rating_stream(spark, sf0001, work_dir=work, source_path=landing)
    want = reviews.business_rating_summary(spark, sf0001)
    g = {r.business_id: (r.n_reviews, r.avg_stars) for r in got.collect()}
    w = {r.business_id: (r.n_reviews, r.avg_stars) for r in want.collect()}
    assert g.keys() == w.keys()
    assert all(g[b][0] == w[b][0] and g[b][1] == pytest.approx(w[b][1]) for b in w)
    quarantined = spark.read.parquet(os.path.join(work, "quarantine")).count()
    from quarry.sources import caret
    assert quarantined == caret.classify_reviews(lines).filter(F.col("reason").isNotNull()).count()


def test_keyed_table_keeps_latest_version_and_compacts(spark, scratch):
    from quarry.streaming.keyed_table import compact, read_current, upsert_batch

    table = os.path.join(scratch, "keyed")
    upsert_batch(spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long"), 0, table)
    upsert_batch(spark.createDataFrame([("a", 5)], "k string, n long"), 1, table)
    upsert_batch(spark.createDataFrame([("a", 5)], "k string, n long"), 1, table)  # a replayed batch
    got = sorted(map(tuple, read_current(spark, table, ["k"]).collect()))
    assert got == [("a", 5), ("b", 2)]
    assert sorted(map(tuple, compact(spark, table, ["k"]).collect())) == got
    upsert_batch(spark.createDataFrame([("c", 3), ("b", 4)], "k string, n long"), 2, table)
    later = read_current(spark, table, ["k"])
    assert sorted(map(tuple, later.collect())) == [("a", 5), ("b", 4), ("c", 3)]
    assert sorted(map(tuple, compact(spark, table, ["k"]).collect())) == [("a", 5), ("b", 4), ("c", 3)]


def test_streams_over_empty_sources_return_empty_or_zero(spark, sf0001, scratch):
    empty = os.path.join(scratch, "empty_books")
    read_table(spark, sf0001, "book_lines").limit(0).write.parquet(empty)
    assert streams.word_count_stream(spark, sf0001, source_path=empty).count() == 0
    got = {r.polarity: r.n for r in streams.sentiment_stream(spark, sf0001, source_path=empty).collect()}
    assert got == {"pos": 0, "neg": 0}
