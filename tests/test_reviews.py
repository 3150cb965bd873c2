from quarry.operators import reviews as ops


def _business(spark, rows):
    return spark.createDataFrame(rows, "business_id string, full_address string, categories string")


def _reviews(spark, rows):
    return spark.createDataFrame(rows, "user_id string, business_id string, stars double")


# Made up for the test: a business listed twice, one without reviews, reviews of an unknown one.
BIZ = [("b1", "1 Main St, Stanford, TX 94305", "Food"), ("b1", "1 Main St, Stanford, TX 94305", "Food"),
       ("b2", "2 Elm St, Stanford, TX 94305", "Bars")]
REV = [("u1", "b1", 5.0), ("u2", "b1", 3.0), ("u3", "b9", 5.0)]


def test_inner_join_doubles_a_business_listed_twice(spark):
    got = ops.reviews_in(_reviews(spark, REV), _business(spark, BIZ), "Stanford").collect()
    assert len(got) == 4


def test_review_counts_drop_unreviewed_and_double_duplicates(spark):
    got = ops.review_counts_in(_reviews(spark, REV), _business(spark, BIZ), "TX").collect()
    assert [tuple(r) for r in got] == [("b1", 4)]


def test_best_rated_includes_unknown_business(spark):
    got = [tuple(r) for r in ops.best_rated(_reviews(spark, REV)).collect()]
    assert got == [("b9", 5.0), ("b1", 4.0)]


def test_top_rated_details_fill_two_places(spark):
    got = ops.top_rated_businesses(_reviews(spark, REV), _business(spark, BIZ)).collect()
    assert [(r.business_id, r.avg_stars) for r in got] == [("b1", 4.0), ("b1", 4.0)]


def test_ties_are_broken_by_id(spark):
    rows = [("u", f"b{i:02d}", 5.0) for i in range(12, 0, -1)]
    best = [r.business_id for r in ops.best_rated(_reviews(spark, rows)).collect()]
    worst = [r.business_id for r in ops.worst_rated(_reviews(spark, rows)).collect()]
    assert best == worst == [f"b{i:02d}" for i in range(1, 11)]


def test_top_reviewers_counts_after_join(spark):
    users = spark.createDataFrame([("u1", "Ann"), ("u1", "Ann"), ("u2", "Bo"), ("u2", "Bob")],
                                  "user_id string, name string")
    reviews = _reviews(spark, [("u1", "b1", 1.0), ("u2", "b1", 1.0), ("u2", "b2", 1.0), ("u9", "b1", 1.0)])
    got = [tuple(r) for r in ops.top_reviewers(reviews, users).collect()]
    assert got == [("u1", "Ann", 2), ("u2", "Bo", 2), ("u2", "Bob", 2)]


def test_category_ratings_count_each_review_once_per_category(spark):
    biz = _business(spark, [("b1", "x", "Food, Bars"), ("b1", "y", " Food ,,Cafe"), ("b2", "z", "")])
    reviews = _reviews(spark, [("u", "b1", 4.0), ("u", "b1", 2.0), ("u", "b2", 5.0)])
    got = {r.category: (r.n_businesses, r.n_reviews, r.avg_stars)
           for r in ops.category_ratings(reviews, biz).collect()}
    assert got == {"Food": (1, 2, 3.0), "Bars": (1, 2, 3.0), "Cafe": (1, 2, 3.0)}


def test_ny_export_is_ordered_by_id(spark, sf0001, scratch):
    import os

    from quarry.plans import reviews as jobs

    out = os.path.join(scratch, "ny")
    rows = jobs.ny_businesses(spark, sf0001, output_dir=out).collect()
    ids = [r.business_id for r in rows]
    assert ids == sorted(ids)
    run = os.path.join(out, os.listdir(out)[0])
    parts = sorted(f for f in os.listdir(run) if f.startswith("part-"))
    written = [line.split("\t")[0] for p in parts for line in open(os.path.join(run, p), encoding="utf-8").read().splitlines()]
    assert written == ids


def test_parse_jobs_handle_empty_and_clean_inputs(spark, scratch):
    import os

    from quarry.plans import reviews as jobs

    tables = os.path.join(scratch, "tables")
    spark.createDataFrame([], "line_id long, line string").write.parquet(os.path.join(tables, "biz_lines.parquet"))
    spark.createDataFrame([(1, "u1^Ann^x"), (2, "u2^Bo")], "line_id long, line string") \
        .write.parquet(os.path.join(tables, "reviewer_lines.parquet"))
    assert jobs.parse_business_strict(spark, tables).count() == 0
    users = jobs.load_users(spark, tables, output_dir=os.path.join(scratch, "users"))
    assert sorted(map(tuple, users.collect())) == [(1, "u1", "Ann", "x"), (2, "u2", "Bo", None)]


def test_quality_report_counts_unknown_ids_and_repeats(spark):
    from quarry.operators.quality import review_quality_report

    def lines(*texts):
        return spark.createDataFrame(list(enumerate(texts)), "line_id long, line string")

    got = review_quality_report(
        lines("r1^u1^b1^5.0", "r1^u1^b1^5.0", "r2^u9^b9^1.0", "r3^u9^b1^2.0", "r4^u1"),
        lines("b1^1 Elm St^Food"), lines("u1^Ann^url"))
    counts = {(r.source, r.check): r.n for r in got.collect()}
    assert counts["review", "lines"] == 5 and counts["review", "rejected"] == 1
    assert counts["review", "repeated_line"] == 1 and counts["review", "repeated_id"] == 1
    assert counts["review", "unknown_business"] == 1 and counts["review", "unknown_user"] == 2
    assert counts["business", "lines"] == counts["user", "lines"] == 1


def test_rows_of_keys_drops_rows_only_when_keys_are_few(spark):
    from quarry.operators.common import rows_of_keys

    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, n int")
    keys = spark.createDataFrame([("a",), ("a",), ("c",)], "k string")
    assert sorted(r.n for r in rows_of_keys(rows, keys, "k").collect()) == [1, 2]
    assert rows_of_keys(rows, keys, "k", max_keys=1).count() == 3


def test_top_zip_codes_by_hand(spark):
    addresses = ["1 Elm St, CA 94305", "2 Elm St, CA 94305", "3 Oak St, TX 75001", "no zip here"]
    business = spark.createDataFrame([(f"b{i}", a, "") for i, a in enumerate(addresses)],
                                     "business_id string, full_address string, categories string")
    assert [tuple(r) for r in ops.top_zip_codes(business).collect()] == [("94305", 2), ("75001", 1)]
    assert [tuple(r) for r in ops.address_counts(business, "Oak").collect()] == [("3 Oak St, TX 75001", 1)]
