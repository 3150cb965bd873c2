from quarry.operators import reviews as ops
from quarry.plans import reviews as plans
from quarry.session import latest_run

BUSINESS = "line_id long, business_id string, full_address string, categories string"


def test_wide_reviews_by_hand(spark):
    reviews = spark.createDataFrame(
        [(1, "r1", "u", "b", 1.0), (5, "r1", "u", "b", 4.0), (2, "r2", "", "B", 2.0), (3, "r3", "U ", "b", 3.0)],
        "line_id long, review_id string, user_id string, business_id string, stars double")
    business = spark.createDataFrame([(1, "b", "old 11111", "x"), (2, "b", "1234 at 012345", None)], BUSINESS)
    users = spark.createDataFrame([(9, "u", "new", None), (4, "u", "old", "url")], "line_id long, user_id string, name string, url string")
    rows = sorted(map(tuple, ops.wide_reviews(reviews, business, users).collect()))
    assert rows == [("r1", "u", "b", 4.0, "1234 at 012345", None, "01234", "new"), ("r2", "", "B", 2.0, None, None, None, None),
                    ("r3", "U ", "b", 3.0, "1234 at 012345", None, "01234", None)]


def test_one_business_with_most_reviews_without_broadcasts(spark):
    reviews = spark.range(30_000).selectExpr(
        "id line_id", "string(id) review_id", "if(id % 3 = 0, '', string(id % 50)) user_id", "if(id % 10 < 7, 'hot', string(id % 99)) business_id",
        "double(id % 5) stars")
    business = spark.createDataFrame([(1, "hot", "a", "c")], BUSINESS)
    users = spark.range(50).selectExpr("id line_id", "string(id) user_id", "concat('n', id) name")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = ops.wide_reviews(reviews, business, users)
        assert (rows.count(), rows.where("full_address = 'a'").count(), rows.where("name is null").count()) == (30_000, 21_000, 10_000)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_wide_review_job_has_each_review_once_after_reruns(spark, sf0001, scratch):
    for _ in range(2):
        rows = plans.wide_reviews(spark, sf0001, scratch)
    expected = plans.load_reviews(spark, sf0001).select("review_id").distinct().count()
    assert rows.count() == expected == spark.read.parquet(latest_run(scratch, "reviews")).count()


def test_category_pairs_by_hand_and_their_sum(spark, sf0001):
    lines = [(1, "b", "", "Bars, Pubs ,,bars,Bars"), (2, "b", "", "Pubs,Bars"), (3, "c", "", "Bars"), (4, "d", "", ""), (5, "e", "", "Été,Zoo")]
    found = {(r.category_a, r.category_b): r.n_lines for r in ops.category_cooccurrence(spark.createDataFrame(lines, BUSINESS)).collect()}
    assert found == {("Bars", "Pubs"): 2, ("Bars", "bars"): 1, ("Pubs", "bars"): 1, ("Zoo", "Été"): 1}
    pairs = 0
    for row in plans.parse_business_positional(spark, sf0001).collect():
        n = len({c.strip(" \t\n\r\f\v") for c in row.categories.split(",")} - {""})
        pairs += n * (n - 1) // 2
    assert sum(r.n_lines for r in plans.business_category_cooccurrence(spark, sf0001).collect()) == pairs
