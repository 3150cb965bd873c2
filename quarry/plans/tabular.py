"""Flight and order jobs over ``flight_counts``, ``shop_orders`` and ``order_details``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import flights as fl
from quarry.operators import orders as od
from quarry.operators import sketches
from quarry.session import new_run_dir
from quarry.sources.csv import read_typed_csv
from quarry.sources.sql import sql_query
from quarry.tables import read_table, table_path


def _flights(spark, tables_dir):
    return read_table(spark, tables_dir, "flight_counts")


def _orders(spark, tables_dir):
    return read_table(spark, tables_dir, "shop_orders")


def _details(spark, tables_dir):
    return read_table(spark, tables_dir, "order_details")


def flight_preview(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The first rows of the flight summary."""
    return fl.preview(_flights(spark, tables_dir), n)


def flights_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All flight summary rows by count, largest first, NULL counts last."""
    return fl.sort_descending(_flights(spark, tables_dir), "count")


def flight_column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of every flight summary column."""
    return fl.describe_columns(_flights(spark, tables_dir))


def flight_count_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest flight count."""
    return fl.column_max(_flights(spark, tables_dir), "count")


def top_destinations(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Destination countries with the most incoming flights."""
    return fl.top_destinations(_flights(spark, tables_dir), k)


def country_traffic_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights in, out and their difference per country."""
    return fl.traffic_balance(_flights(spark, tables_dir))


def order_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total quantity per order id."""
    return od.order_quantities(_details(spark, tables_dir))


def top_orders_by_quantity(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The top orders computed twice, as SQL over a view and as DataFrame
    calls, each once; the two forms must return the same rows in the same order (at most ``k``,
    compared on the driver), otherwise the job fails."""
    details = _details(spark, tables_dir)
    frame = od.top_orders(details, k)
    rows = frame.collect()
    by_sql = sql_query(spark, od.TOP_ORDERS_SQL.format(details="{details}", k=int(k)), details=details).collect()
    if rows != by_sql:
        raise AssertionError(f"SQL and DataFrame forms disagree: {rows} != {by_sql}")
    return spark.createDataFrame(rows, frame.schema)


def top_customers_by_quantity(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Customers with the largest purchased quantity."""
    return od.top_customers(_orders(spark, tables_dir), _details(spark, tables_dir), k)


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order row joined to each of its order lines."""
    return od.order_lines(_orders(spark, tables_dir), _details(spark, tables_dir))


def top_ship_countries(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ship-to countries receiving the largest quantity."""
    return od.top_ship_countries(_orders(spark, tables_dir), _details(spark, tables_dir), k)


def revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, quantity and net revenue per ship-to country."""
    return od.revenue_by_country(_orders(spark, tables_dir), _details(spark, tables_dir))


def monthly_order_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders and quantity per UTC calendar month of the order date."""
    return od.monthly_quantities(_orders(spark, tables_dir), _details(spark, tables_dir))


def shipping_delay_by_shipper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shipper: orders, unshipped, mean days to ship and late shipments."""
    return od.shipping_delay(_orders(spark, tables_dir))


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: distinct orders, quantity, first and last order date."""
    return od.customer_summary(_orders(spark, tables_dir), _details(spark, tables_dir))


def product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, lines, quantity and net revenue per product."""
    return od.product_sales(_details(spark, tables_dir))


def customer_ship_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How concentrated each customer's shipments are on one country."""
    return od.customer_ship_countries(_orders(spark, tables_dir))


def approx_order_quantity_percentiles(spark: SparkSession, tables_dir: str,
                                      percentiles=(0.25, 0.5, 0.75, 0.9, 0.99)) -> DataFrame:
    """Approximate quartiles and upper percentiles of total quantity per order."""
    return sketches.percentile_table(od.order_quantities(_details(spark, tables_dir)),
                                     {"qty_q": "qty"}, percentiles)


ORDER_COLUMNS = """order_id bigint, customer_id string, employee_id int, order_date timestamp,
    required_date timestamp, shipped_date timestamp, ship_via int, freight double, ship_name string, ship_city string,
    ship_country string"""
LINE_COLUMNS = "order_id bigint, product_id bigint, unit_price double, qty int, discount double"


def order_fact_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One typed row per order with its line totals, from the CSV files
    ``shop_orders.csv`` and ``order_details.csv``.

    Writes to a new run folder: ``facts``, ``rejected/<table>`` (records that do not
    fit the types, with the reason) and ``unknown_orders`` (lines whose order is missing).
    ``session.latest_run`` finds the newest complete ``facts``, which no rerun adds rows to."""
    out = new_run_dir(spark, "order_fact_table", output_dir)
    tables = []
    for name, columns in (("shop_orders", ORDER_COLUMNS), ("order_details", LINE_COLUMNS)):
        typed, rejected = read_typed_csv(spark, table_path(tables_dir, name, "csv"), columns)
        rejected.write.parquet(f"{out}/rejected/{name}")
        tables.append(typed)
    od.lines_of_unknown_orders(*tables).write.parquet(f"{out}/unknown_orders")
    facts = od.order_facts(*tables)
    facts.write.parquet(f"{out}/facts")
    return spark.read.schema(facts.schema).parquet(f"{out}/facts")


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often two products are in the same order, and how far that exceeds chance."""
    return od.products_bought_together(_details(spark, tables_dir))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of customers who order again, by month of first order and months since."""
    return od.customer_retention(_orders(spark, tables_dir))
