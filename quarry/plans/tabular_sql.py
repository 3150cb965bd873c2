"""Reference SQL (DuckDB dialect) stating what the flight and order jobs return."""

FLIGHTS_BY_COUNT_SQL = """
SELECT dest_country_name, origin_country_name, count FROM flight_counts ORDER BY count DESC NULLS LAST"""

FLIGHT_COUNT_MAX_SQL = "SELECT max(count) AS max_value FROM flight_counts"

TOP_DESTINATIONS_SQL = """
SELECT dest_country_name, CAST(sum(count) AS BIGINT) AS flights FROM flight_counts
GROUP BY dest_country_name ORDER BY flights DESC NULLS LAST, dest_country_name LIMIT 5"""

COUNTRY_TRAFFIC_BALANCE_SQL = """
WITH r AS (
  SELECT dest_country_name AS country, count AS i, 0 AS o FROM flight_counts
  UNION ALL SELECT origin_country_name, 0, count FROM flight_counts)
SELECT country, CAST(coalesce(sum(i), 0) AS BIGINT) AS inbound, CAST(coalesce(sum(o), 0) AS BIGINT) AS outbound,
       CAST(coalesce(sum(i), 0) - coalesce(sum(o), 0) AS BIGINT) AS balance
FROM r GROUP BY country"""

ORDER_QUANTITIES_SQL = """
SELECT order_id, CAST(sum(qty) AS BIGINT) AS qty FROM order_details GROUP BY order_id"""

TOP_ORDERS_BY_QUANTITY_SQL = """
SELECT order_id, CAST(sum(qty) AS BIGINT) AS qty FROM order_details
GROUP BY order_id ORDER BY qty DESC, order_id LIMIT 5"""

TOP_CUSTOMERS_BY_QUANTITY_SQL = """
SELECT o.customer_id, CAST(sum(d.qty) AS BIGINT) AS qty
FROM shop_orders o JOIN (SELECT order_id, sum(qty) AS qty FROM order_details GROUP BY order_id) d
  ON o.order_id = d.order_id
GROUP BY o.customer_id ORDER BY qty DESC, o.customer_id LIMIT 5"""

ORDER_LINES_SQL = """
SELECT o.order_id, o.customer_id, o.employee_id, o.order_date AT TIME ZONE 'UTC' AS order_date,
       o.required_date AT TIME ZONE 'UTC' AS required_date, o.shipped_date AT TIME ZONE 'UTC' AS shipped_date,
       o.ship_via,
       o.freight, o.ship_name, o.ship_city, o.ship_country, d.product_id, d.unit_price, d.qty, d.discount
FROM shop_orders o JOIN order_details d ON o.order_id = d.order_id"""

TOP_SHIP_COUNTRIES_SQL = """
SELECT o.ship_country, CAST(sum(d.qty) AS BIGINT) AS qty
FROM shop_orders o JOIN order_details d ON o.order_id = d.order_id
GROUP BY o.ship_country ORDER BY qty DESC, o.ship_country LIMIT 10"""

_ORDERS = "(SELECT DISTINCT ON (order_id) * FROM shop_orders)"

REVENUE_BY_COUNTRY_SQL = f"""
SELECT o.ship_country, count(DISTINCT o.order_id) AS n_orders, CAST(sum(d.qty) AS BIGINT) AS qty,
       sum(d.unit_price * d.qty * (1 - d.discount)) AS revenue
FROM {_ORDERS} o JOIN order_details d ON o.order_id = d.order_id GROUP BY o.ship_country"""

MONTHLY_ORDER_QUANTITIES_SQL = f"""
SELECT date_trunc('month', o.order_date AT TIME ZONE 'UTC') AS month, count(*) AS n_orders,
       CAST(coalesce(sum(d.qty), 0) AS BIGINT) AS qty
FROM {_ORDERS} o LEFT JOIN (SELECT order_id, sum(qty) AS qty FROM order_details GROUP BY order_id) d
  ON o.order_id = d.order_id
GROUP BY 1"""

SHIPPING_DELAY_BY_SHIPPER_SQL = f"""
SELECT ship_via, count(*) AS n_orders, count(*) FILTER (WHERE shipped_date IS NULL) AS n_unshipped,
       avg((epoch_us(shipped_date) - epoch_us(order_date)) / 86400000000.0) AS avg_days,
       count(*) FILTER (WHERE shipped_date > required_date) AS n_late
FROM {_ORDERS} GROUP BY ship_via"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
SELECT o.customer_id, count(*) AS n_orders, CAST(coalesce(sum(d.qty), 0) AS BIGINT) AS qty,
       min(o.order_date) AT TIME ZONE 'UTC' AS first_order, max(o.order_date) AT TIME ZONE 'UTC' AS last_order
FROM {_ORDERS} o LEFT JOIN (SELECT order_id, sum(qty) AS qty FROM order_details GROUP BY order_id) d
  ON o.order_id = d.order_id
GROUP BY o.customer_id"""

DAILY_ORDERS_STREAM_SQL = """
SELECT CAST(order_date AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT order_id) AS n_orders
FROM shop_orders GROUP BY 1"""

PRODUCT_SALES_SQL = """
SELECT product_id, count(DISTINCT order_id) AS n_orders, count(*) AS n_lines, CAST(sum(qty) AS BIGINT) AS qty,
       sum(unit_price * qty * (1 - discount)) AS revenue
FROM order_details GROUP BY product_id"""

CUSTOMER_SHIP_COUNTRIES_SQL = """
WITH c AS (SELECT customer_id, ship_country, count(DISTINCT order_id) AS n FROM shop_orders
           GROUP BY customer_id, ship_country),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, ship_country) AS rk FROM c)
SELECT customer_id, CAST(sum(n) AS BIGINT) AS n_orders, count(*) AS n_countries,
       max(ship_country) FILTER (WHERE rk = 1) AS main_country,
       max(n) FILTER (WHERE rk = 1) / sum(n) AS main_share
FROM r GROUP BY customer_id"""

ORDER_FACT_TABLE_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_date AT TIME ZONE 'UTC' AS order_date, o.shipped_date AT TIME ZONE 'UTC' AS shipped_date,
       o.ship_country, o.freight, coalesce(n_lines, 0) AS n_lines, CAST(coalesce(l.qty, 0) AS BIGINT) AS qty, coalesce(revenue, 0) AS revenue
FROM {_ORDERS} o LEFT JOIN (
  SELECT order_id, count(*) AS n_lines, sum(qty) AS qty, sum(unit_price * qty * (1 - discount)) AS revenue
  FROM order_details GROUP BY order_id) l USING (order_id)"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH d AS (SELECT DISTINCT order_id, product_id FROM order_details),
c AS (SELECT product_id, count(*) AS n FROM d GROUP BY product_id),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
      FROM d a JOIN d b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, n_orders, a.n AS n_a, b.n AS n_b,
       n_orders * (SELECT count(DISTINCT order_id) FROM d) / (a.n * b.n) AS lift
FROM p JOIN c a ON a.product_id = product_a JOIN c b ON b.product_id = product_b"""

CUSTOMER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date AT TIME ZONE 'UTC') AS DATE) AS month FROM shop_orders),
f AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM m),
n AS (SELECT cohort, count(DISTINCT customer_id) AS n_customers FROM f GROUP BY cohort)
SELECT cohort, CAST(datediff('month', cohort, month) AS INT) AS months_since, n_customers, count(*) AS n_active,
       count(*) / n_customers AS share
FROM f JOIN n USING (cohort) GROUP BY cohort, month, n_customers"""
