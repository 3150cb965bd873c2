"""Jobs stay exact when one key holds a third of all rows."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from quarry.operators import reviews as ops

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def shuffle_joins(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _hot_reviews(spark, n=30_000):
    # Made up for the test: generated reviews where business "hot" holds a third of all rows.
    ids = F.col("id")
    return spark.range(n).select(
        F.when(ids % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("b"), (ids % 997).cast("string")))
        .alias("business_id"),
        F.concat(F.lit("u"), (ids % 501).cast("string")).alias("user_id"),
        (F.lit(1) + ids % 5).cast("double").alias("stars"))


def _business(spark):
    rows = [("hot", "1 Hot St, Stanford, CA 94305", "Food")] * 2
    rows += [(f"b{i}", f"{i} Elm St, {'Stanford' if i % 2 else 'Austin'}, CA 9{i:04d}", "Bars") for i in range(997)]
    return spark.createDataFrame(rows, "business_id string, full_address string, categories string")


def _final_plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_hot_business_raw_join_is_split_and_exact(shuffle_joins):
    spark = shuffle_joins
    reviews, business = _hot_reviews(spark), _business(spark)
    got = ops.reviews_in(reviews, business, "Stanford")
    n = got.count()
    kept = {r.business_id: 0 for r in business.collect()}
    for r in business.filter(F.col("full_address").contains("Stanford")).collect():
        kept[r.business_id] += 1
    per_business = {r.business_id: r["count"] for r in reviews.groupBy("business_id").count().collect()}
    assert n == sum(c * kept.get(b, 0) for b, c in per_business.items())
    got.collect()
    assert "skew=true" in _final_plan(got)


def test_hot_business_aggregates_are_exact(shuffle_joins):
    spark = shuffle_joins
    reviews, business = _hot_reviews(spark), _business(spark)
    top = ops.top_rated_businesses(reviews, business, 1000).collect()
    assert sum(1 for r in top if r.business_id == "hot") == 2
    counts = {r.business_id: r.n_reviews for r in ops.review_counts_in(reviews, business, "Stanford").collect()}
    assert counts["hot"] == 2 * 10_000
    summary = {r.business_id: r for r in ops.business_rating_summary(reviews).collect()}
    assert summary["hot"].n_reviews == 10_000 and summary["hot"].avg_stars == pytest.approx(3.0)
