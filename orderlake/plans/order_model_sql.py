"""Reference SQL (DuckDB dialect) for the unified order model and the sales analytics."""

from __future__ import annotations

from orderlake.plans.cleansing_sql import (
    CENTROIDS_CTE,
    CLEAN_CUSTOMERS_CTE,
    CLEAN_ITEMS_CTE,
    CLEAN_PAYMENTS_CTE,
    CLEAN_PRODUCTS_CTE,
)
from orderlake.plans.layers_sql import BRONZE_CTE, DELIVERY_DAYS, FIRST_DAY_CTE, SILVER_CTE

# Orders with buyer, totals and lifecycle times (the model plus what analytics need).
FACTS_CTE = f"""{BRONZE_CTE}, {SILVER_CTE}, {FIRST_DAY_CTE}, {CLEAN_CUSTOMERS_CTE}, {CLEAN_ITEMS_CTE},
{CLEAN_PAYMENTS_CTE}, {CLEAN_PRODUCTS_CTE}, {CENTROIDS_CTE},
facts AS (
  SELECT o.order_id, o.ingestion_date, o.order_status, o.customer_id, c.customer_unique_id, c.customer_state,
         c.customer_zip_code_prefix,
         coalesce(i.n, 0) AS item_count, coalesce(i.price, 0.0) AS items_price,
         coalesce(i.freight, 0.0) AS freight_total,
         coalesce(p.n, 0) AS payment_count, coalesce(p.v, 0.0) AS payment_total,
         o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date,
         o.order_delivered_customer_date, o.order_estimated_delivery_date
  FROM first_day o
  LEFT JOIN (SELECT order_id, count(*) AS n, CAST(sum(CAST(price AS DECIMAL(38,10))) AS DOUBLE) AS price, CAST(sum(CAST(freight_value AS DECIMAL(38,10))) AS DOUBLE) AS freight
             FROM clean_items GROUP BY 1) i USING (order_id)
  LEFT JOIN (SELECT order_id, count(*) AS n, CAST(sum(CAST(payment_value AS DECIMAL(38,10))) AS DOUBLE) AS v FROM clean_payments GROUP BY 1) p USING (order_id)
  LEFT JOIN clean_customers c USING (customer_id)
), model AS (
  SELECT order_id, ingestion_date, order_status, customer_unique_id, customer_state, item_count, items_price,
         freight_total, payment_count, payment_total FROM facts
), lines AS (
  SELECT i.*, m.ingestion_date, p.category_english
  FROM clean_items i JOIN model m USING (order_id) LEFT JOIN clean_products p USING (product_id)
)"""

WITH_FACTS = f"WITH {FACTS_CTE}"

# The unified order model.
UNIFIED_ORDER_MODEL_SQL = f"{WITH_FACTS} SELECT * FROM model"

# Daily sales.
DAILY_SALES_SUMMARY_SQL = f"""{WITH_FACTS}
SELECT ingestion_date, count(*) AS orders, sum(item_count) AS items, CAST(sum(CAST(items_price AS DECIMAL(38,10))) AS DOUBLE) AS gross_merchandise,
       CAST(sum(CAST(freight_total AS DECIMAL(38,10))) AS DOUBLE) AS freight, CAST(sum(CAST(payment_total AS DECIMAL(38,10))) AS DOUBLE) AS payments, CAST(sum(CAST(payment_total AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS average_ticket
FROM model GROUP BY 1"""

# Items, orders and revenue per day and English category.
DAILY_SALES_BY_CATEGORY_SQL = f"""{WITH_FACTS}
SELECT ingestion_date, category_english, count(*) AS items, count(DISTINCT order_id) AS orders, CAST(sum(CAST(price AS DECIMAL(38,10))) AS DOUBLE) AS revenue
FROM lines GROUP BY 1, 2"""

# Payment mix per day and type.
PAYMENT_METHOD_MIX_DAILY_SQL = f"""{WITH_FACTS}
SELECT *, CASE WHEN CAST(sum(CAST(payment_value AS DECIMAL(38,10))) OVER (PARTITION BY ingestion_date) AS DOUBLE) <> 0
               THEN payment_value / CAST(sum(CAST(payment_value AS DECIMAL(38,10))) OVER (PARTITION BY ingestion_date) AS DOUBLE) END AS share_of_value
FROM (SELECT m.ingestion_date, p.payment_type, count(*) AS payments, count(DISTINCT p.order_id) AS orders,
             CAST(sum(CAST(p.payment_value AS DECIMAL(38,10))) AS DOUBLE) AS payment_value
      FROM clean_payments p JOIN model m USING (order_id) GROUP BY 1, 2)"""

# Payments by type and instalments.
INSTALLMENT_PROFILE_SQL = f"""WITH {CLEAN_PAYMENTS_CTE}
SELECT payment_type, payment_installments, count(*) AS payments, CAST(sum(CAST(payment_value AS DECIMAL(38,10))) AS DOUBLE) AS total_value,
       CAST(sum(CAST(payment_value AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS mean_value
FROM clean_payments GROUP BY 1, 2"""

# Orders whose payments differ from merchandise plus freight.
PAYMENT_RECONCILIATION_SQL = f"""{WITH_FACTS}
SELECT * FROM (
  SELECT order_id, items_price + freight_total AS items_total, payment_total,
         round(payment_total - (items_price + freight_total), 2) AS difference
  FROM model WHERE item_count > 0 AND payment_count > 0)
WHERE difference NOT BETWEEN -0.01 AND 0.01"""

_LATE = ("(f.order_delivered_customer_date IS NOT NULL AND f.order_estimated_delivery_date IS NOT NULL AND "
         "CAST(f.order_delivered_customer_date AS DATE) > CAST(f.order_estimated_delivery_date AS DATE))")

_SELLER_PERF = f"""SELECT i.seller_id, count(DISTINCT i.order_id) AS orders, count(*) AS items, CAST(sum(CAST(i.price AS DECIMAL(38,10))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(i.freight_value AS DECIMAL(38,10))) AS DOUBLE) AS freight,
       count(DISTINCT i.order_id) FILTER (WHERE f.order_delivered_customer_date IS NOT NULL) AS delivered_orders,
       count(DISTINCT i.order_id) FILTER (WHERE {_LATE}) AS late_orders
FROM clean_items i JOIN facts f USING (order_id) GROUP BY 1"""

# Per seller performance.
SELLER_PERFORMANCE_SQL = f"""{WITH_FACTS}
SELECT *, CASE WHEN delivered_orders > 0 THEN late_orders / delivered_orders END AS late_share
FROM ({_SELLER_PERF})"""

# Per English category performance.
CATEGORY_PERFORMANCE_SQL = f"""{WITH_FACTS}
SELECT category_english, count(*) AS orders, sum(n) AS items, CAST(sum(CAST(rev AS DECIMAL(38,10))) AS DOUBLE) AS revenue, avg(d) AS avg_delivery_days
FROM (SELECT l.category_english, l.order_id, count(*) AS n, CAST(sum(CAST(l.price AS DECIMAL(38,10))) AS DOUBLE) AS rev, any_value(f.d) AS d
      FROM lines l JOIN (SELECT order_id, {DELIVERY_DAYS} AS d FROM facts) f USING (order_id)
      GROUP BY 1, 2)
GROUP BY 1"""

# Five top categories by revenue per month.
TOP_CATEGORIES_BY_REVENUE_MONTHLY_SQL = f"""{WITH_FACTS}
SELECT month, rank, category_english, revenue FROM (
  SELECT month, category_english, revenue,
         CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, category_english) AS INTEGER) AS rank
  FROM (SELECT substr(ingestion_date, 1, 7) AS month, category_english, CAST(sum(CAST(price AS DECIMAL(38,10))) AS DOUBLE) AS revenue
        FROM lines WHERE category_english IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5"""

# Three top sellers by revenue per seller state.
TOP_SELLERS_PER_STATE_SQL = f"""{WITH_FACTS}
SELECT seller_state, rank, seller_id, revenue FROM (
  SELECT upper(trim(s.seller_state)) AS seller_state, p.seller_id, p.revenue,
         CAST(row_number() OVER (PARTITION BY upper(trim(s.seller_state)) ORDER BY p.revenue DESC, p.seller_id)
              AS INTEGER) AS rank
  FROM ({_SELLER_PERF}) p JOIN sellers s USING (seller_id))
WHERE rank <= 3"""

# Freight relative to merchandise per category.
FREIGHT_RATIO_BY_CATEGORY_SQL = f"""{WITH_FACTS}
SELECT category_english, CAST(sum(CAST(price AS DECIMAL(38,10))) AS DOUBLE) AS price_total, CAST(sum(CAST(freight_value AS DECIMAL(38,10))) AS DOUBLE) AS freight_total,
       CASE WHEN CAST(sum(CAST(price AS DECIMAL(38,10))) AS DOUBLE) <> 0 THEN CAST(sum(CAST(freight_value AS DECIMAL(38,10))) AS DOUBLE) / CAST(sum(CAST(price AS DECIMAL(38,10))) AS DOUBLE) END AS freight_ratio
FROM lines GROUP BY 1"""

# Mean freight and price per weight class.
FREIGHT_BY_WEIGHT_BAND_SQL = f"""WITH {CLEAN_ITEMS_CTE}
SELECT CASE WHEN p.product_weight_g >= 15000 THEN '15000+' WHEN p.product_weight_g >= 5000 THEN '5000-14999'
            WHEN p.product_weight_g >= 2000 THEN '2000-4999' WHEN p.product_weight_g >= 500 THEN '500-1999'
            WHEN p.product_weight_g >= 0 THEN '0-499' END AS band,
       count(*) AS lines, avg(i.freight_value) AS mean_freight, avg(i.price) AS mean_price
FROM clean_items i JOIN products p USING (product_id) WHERE p.product_weight_g IS NOT NULL GROUP BY 1"""

# Orders, buyers and payments per state and month.
STATE_MONTHLY_SALES_SQL = f"""{WITH_FACTS}
SELECT upper(trim(customer_state)) AS customer_state, substr(ingestion_date, 1, 7) AS month, count(*) AS orders,
       count(DISTINCT customer_unique_id) AS buyers, CAST(sum(CAST(payment_total AS DECIMAL(38,10))) AS DOUBLE) AS payments
FROM model GROUP BY 1, 2"""

# Lines, freight and delivery days per seller state and customer state.
SELLER_CUSTOMER_STATE_FLOWS_SQL = f"""{WITH_FACTS}
SELECT upper(trim(s.seller_state)) AS seller_state, upper(trim(f.customer_state)) AS customer_state,
       count(*) AS lines, CAST(sum(CAST(i.freight_value AS DECIMAL(38,10))) AS DOUBLE) AS freight_total,
       avg({DELIVERY_DAYS.replace('order_', 'f.order_')}) AS avg_delivery_days
FROM clean_items i JOIN facts f USING (order_id) JOIN sellers s USING (seller_id)
WHERE s.seller_state IS NOT NULL AND f.customer_state IS NOT NULL GROUP BY 1, 2"""

# Great-circle distance buyer to seller per line.
CUSTOMER_SELLER_DISTANCE_SQL = f"""{WITH_FACTS}
SELECT i.order_id, i.order_item_id, i.seller_id,
       2 * 6371.0 * asin(least(1.0, sqrt(
         pow(sin(radians(sc.lat - bc.lat) / 2), 2)
         + cos(radians(bc.lat)) * cos(radians(sc.lat)) * pow(sin(radians(sc.lng - bc.lng) / 2), 2)))) AS distance_km
FROM clean_items i JOIN facts f USING (order_id)
LEFT JOIN centroids bc ON bc.zip_code_prefix = f.customer_zip_code_prefix
LEFT JOIN sellers s ON s.seller_id = i.seller_id
LEFT JOIN centroids sc ON sc.zip_code_prefix = s.seller_zip_code_prefix"""
