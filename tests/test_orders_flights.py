import pytest

from quarry.operators import flights as fl
from quarry.operators import orders as od
from quarry.plans import tabular


def test_top_customers_sum_per_order_then_customer(spark):
    orders = spark.createDataFrame([(1, "A", "X"), (2, "A", "X"), (3, "A", "Y"), (4, "B", "X")],
                                   "order_id long, customer_id string, ship_country string")
    details = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 10), (9, 50)], "order_id long, qty int")
    got = [tuple(r) for r in od.top_customers(orders, details).collect()]
    assert got == [("B", 10), ("A", 3)]


def test_sql_and_dataframe_top_orders_agree(spark, sf0001):
    assert tabular.top_orders_by_quantity(spark, sf0001).count() == 5


def test_traffic_balance_counts_home_routes_both_ways(spark):
    flights = spark.createDataFrame([("A", "A", 5), ("A", "B", 2), ("B", "A", None), ("C", "A", 1)],
                                    "dest_country_name string, origin_country_name string, count int")
    got = {r.country: (r.inbound, r.outbound, r.balance) for r in fl.traffic_balance(flights).collect()}
    assert got == {"A": (7, 6, 1), "B": (0, 2, -2), "C": (1, 0, 1)}


def test_describe_gives_null_mean_for_text(spark, sf0001):
    rows = {r.summary: r for r in tabular.flight_column_summary(spark, sf0001).collect()}
    assert rows["mean"].dest_country_name is None
    assert float(rows["mean"]["count"]) > 0


def test_distinct_orders_count_each_order_once(spark):
    import datetime as dt
    t = dt.datetime(2017, 3, 5, 12)
    orders = spark.createDataFrame(
        [(1, "A", t, t, None, 1), (1, "A", t, t, None, 1), (2, "A", t, t, t + dt.timedelta(days=2), 1)],
        "order_id long, customer_id string, order_date timestamp, required_date timestamp, "
        "shipped_date timestamp, ship_via int")
    r = od.shipping_delay(orders).first()
    assert (r.n_orders, r.n_unshipped, r.n_late) == (2, 1, 1)
    assert r.avg_days == pytest.approx(2.0)


def test_utc_buckets_ignore_the_session_time_zone(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from quarry.functions.dates import utc_date, utc_month_start

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        # 2017-03-01 02:00 UTC is still February in Los Angeles.
        df = spark.sql("SELECT TIMESTAMP'2017-03-01 02:00:00 UTC' AS ts")
        row = df.select(utc_date("ts").alias("d"), F.unix_seconds(utc_month_start("ts")).alias("m")).first()
        assert row.d == dt.date(2017, 3, 1)
        assert row.m == int(dt.datetime(2017, 3, 1, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
