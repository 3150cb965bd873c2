"""Order analytics over ``shop_orders`` and ``order_details``.

Order lines are summed per order *before* joining orders wherever only
totals are needed; both sides are then keyed by ``order_id``, so the join
reuses the aggregation's hash partitioning instead of shuffling raw lines
again.  Orders that appear twice are identical copies: jobs that count each
order once collapse them per ``order_id``; the plain join jobs keep them and
multiply, as a relational join does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.dates import utc_date, utc_month_start
from quarry.operators.common import bounded_broadcast, pairs_within, top_k


def order_quantities(details: DataFrame) -> DataFrame:
    """Total quantity per order id (orders unknown to the order table included)."""
    return details.groupBy("order_id").agg(F.sum("qty").cast("long").alias("qty"))


def top_orders(details: DataFrame, k: int = 5) -> DataFrame:
    """Orders with the largest total quantity, ties by order id."""
    return top_k(order_quantities(details), k, F.desc("qty"), F.asc("order_id"))


TOP_ORDERS_SQL = """
SELECT order_id, CAST(SUM(qty) AS BIGINT) AS qty
FROM {details}
GROUP BY order_id
ORDER BY qty DESC, order_id ASC
LIMIT {k}
"""


def order_lines(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Inner equi-join on ``order_id``; the key appears once, then the order
    columns, then the line columns."""
    return orders.join(details, "order_id", "inner")


def top_customers(orders: DataFrame, details: DataFrame, k: int = 5) -> DataFrame:
    """Sum per order, join order rows (a repeated row counts twice), sum per customer."""
    per_order = order_quantities(details)
    per_customer = (orders.select("order_id", "customer_id").join(per_order, "order_id")
                    .groupBy("customer_id").agg(F.sum("qty").cast("long").alias("qty")))
    return top_k(per_customer, k, F.desc("qty"), F.asc("customer_id"))


def top_ship_countries(orders: DataFrame, details: DataFrame, k: int = 10) -> DataFrame:
    """Ship-to countries receiving the largest quantity over the order-line join."""
    per_order = order_quantities(details)
    per_country = (orders.select("order_id", "ship_country").join(per_order, "order_id")
                   .groupBy("ship_country").agg(F.sum("qty").cast("long").alias("qty")))
    return top_k(per_country, k, F.desc("qty"), F.asc("ship_country"))


def distinct_orders(orders: DataFrame, *cols: str) -> DataFrame:
    """One row per ``order_id`` with ``cols``.

    Repeated rows of an order are identical copies, so a ``distinct`` over
    the projected columns collapses them.  Unlike keeping the first row per
    id, it needs no aggregation buffer for text columns and stays a hash
    aggregation with a map-side combine instead of a sort.
    """
    return orders.select("order_id", *cols).distinct()


def _line_totals(details: DataFrame) -> DataFrame:
    return details.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("qty").cast("long").alias("qty"),
        F.sum(F.col("unit_price") * F.col("qty") * (F.lit(1.0) - F.col("discount"))).alias("revenue"),
    )


def revenue_by_country(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Orders with lines, quantity and net revenue per ship-to country."""
    joined = distinct_orders(orders, "ship_country").join(_line_totals(details), "order_id")
    return joined.groupBy("ship_country").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("qty").cast("long").alias("qty"),
        F.sum("revenue").alias("revenue"),
    )


def _orders_with_qty(orders: DataFrame, details: DataFrame, *cols: str) -> DataFrame:
    per_order = order_quantities(details)
    return (distinct_orders(orders, *cols)
            .join(per_order, "order_id", "left")
            .withColumn("qty", F.coalesce(F.col("qty"), F.lit(0).cast("long"))))


def monthly_quantities(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Distinct orders and their quantity per UTC calendar month of order date."""
    rows = _orders_with_qty(orders, details, "order_date")
    return (rows.groupBy(utc_month_start("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("qty").cast("long").alias("qty")))


def shipping_delay(orders: DataFrame) -> DataFrame:
    """Per shipper: orders, unshipped, mean days to ship, late shipments."""
    shipped = F.col("shipped_date").isNotNull()
    days = (F.unix_micros("shipped_date") - F.unix_micros("order_date")) / F.lit(86_400_000_000.0)
    rows = distinct_orders(orders, "order_date", "required_date", "shipped_date", "ship_via")
    return rows.groupBy("ship_via").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(~shipped).alias("n_unshipped"),
        F.avg(F.when(shipped, days)).alias("avg_days"),
        F.count_if(shipped & (F.col("shipped_date") > F.col("required_date"))).alias("n_late"),
    )


def customer_summary(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Per customer: distinct orders, quantity, first and last order date."""
    rows = _orders_with_qty(orders, details, "customer_id", "order_date")
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("qty").cast("long").alias("qty"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def product_sales(details: DataFrame) -> DataFrame:
    """Per product: distinct orders, lines, quantity and net revenue over all
    order lines (repeated lines count each time)."""
    return details.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("qty").cast("long").alias("qty"),
        F.sum(F.col("unit_price") * F.col("qty") * (F.lit(1.0) - F.col("discount"))).alias("revenue"),
    )


def customer_ship_countries(orders: DataFrame) -> DataFrame:
    """Per customer: distinct orders, distinct ship-to countries, the most
    frequent country (ties by name) and the share of orders shipped there.

    Orders are counted per (customer, country), ranked per customer, and the
    top row is joined to the customer's totals; both sides stay keyed by
    customer, so the join needs no further shuffle.
    """
    per_country = (distinct_orders(orders, "customer_id", "ship_country")
                   .groupBy("customer_id", "ship_country").agg(F.count(F.lit(1)).alias("n")))
    ranked = per_country.withColumn(
        "rank", F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("n"), F.asc("ship_country"))))
    totals = ranked.groupBy("customer_id").agg(
        F.sum("n").cast("long").alias("n_orders"), F.count(F.lit(1)).alias("n_countries"))
    main = ranked.filter(F.col("rank") == 1).select(
        "customer_id", F.col("ship_country").alias("main_country"), F.col("n").alias("main_n"))
    return totals.join(main, "customer_id").select(
        "customer_id", "n_orders", "n_countries", "main_country",
        (F.col("main_n") / F.col("n_orders")).alias("main_share"))


def order_facts(orders: DataFrame, details: DataFrame) -> DataFrame:
    """One row per order with the totals of its lines, 0 without lines."""
    facts = distinct_orders(orders, "customer_id", "order_date", "shipped_date", "ship_country", "freight").join(
        _line_totals(details), "order_id", "left")
    return facts.fillna({"n_lines": 0, "qty": 0, "revenue": 0.0})


def lines_of_unknown_orders(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Order lines whose order is in no row of ``orders``, those without an order id included."""
    return details.join(orders.select("order_id").distinct(), "order_id", "left_anti")


def products_bought_together(details: DataFrame) -> DataFrame:
    """Per pair of products that share an order: the orders with both
    (``n_orders``) and with each (``n_a``, ``n_b``), and ``lift``, how many times more
    often they meet than independent products would."""
    baskets = details.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    counts = details.select("order_id", "product_id").distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    counts = bounded_broadcast(counts)
    pairs = pairs_within(baskets, "products").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_orders"))
    total = details.select("order_id").distinct().agg(F.count(F.lit(1))).scalar()
    return (pairs.join(counts.select(F.col("product_id").alias("a"), F.col("n").alias("n_a")), "a")
            .join(counts.select(F.col("product_id").alias("b"), F.col("n").alias("n_b")), "b")
            .select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), "n_orders", "n_a", "n_b",
                    (F.col("n_orders") * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per ``cohort``, the customers whose first order fell in the same month:
    how many of them ordered ``months_since`` then, and their share.

    A customer has one row per month with orders before anything moves, so
    even one with most of all orders stays small."""
    months = orders.select("customer_id", F.trunc(utc_date("order_date"), "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    number = lambda c: F.year(c) * 12 + F.month(c)
    active = (months.withColumn("cohort", first)
              .groupBy("cohort", (number("month") - number("cohort")).alias("months_since")).agg(F.count(F.lit(1)).alias("n_active")))
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(Window.partitionBy("cohort"))
    return active.withColumn("n_customers", everyone).select(
        "cohort", "months_since", "n_customers", "n_active", (F.col("n_active") / F.col("n_customers")).alias("share"))
