"""Reference SQL (DuckDB dialect) for the daily and monthly order series."""

from __future__ import annotations

from orderlake.plans.layers_sql import BRONZE_CTE, DELIVERY_DAYS, LAYERS, SILVER_CTE, rounded_mean

_WITH = f"WITH {BRONZE_CTE}, {SILVER_CTE}"

# Daily orders and trailing seven-day totals over every calendar day of the span.
ROLLING_7DAY_ORDERS_SQL = f"""{_WITH},
days AS (
  SELECT CAST(d AS DATE) AS d FROM generate_series(
    (SELECT CAST(min(ingestion_date) AS DATE) FROM silver), (SELECT CAST(max(ingestion_date) AS DATE) FROM silver),
    INTERVAL 1 DAY) t(d)
), daily AS (
  SELECT days.d, coalesce(c.n, 0) AS orders FROM days
  LEFT JOIN (SELECT CAST(ingestion_date AS DATE) AS d, count(order_id) AS n FROM silver GROUP BY 1) c USING (d)
)
SELECT strftime(d, '%Y-%m-%d') AS day, orders,
       sum(orders) OVER (ORDER BY d RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS orders_7d,
       sum(orders) OVER (ORDER BY d RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM daily"""

# Calendar days of the span without bronze rows.
DAYS_WITHOUT_ORDERS_SQL = f"""WITH {BRONZE_CTE}
SELECT strftime(CAST(d AS DATE), '%Y-%m-%d') AS day FROM generate_series(
    (SELECT CAST(min(ingestion_date) AS DATE) FROM bronze), (SELECT CAST(max(ingestion_date) AS DATE) FROM bronze),
    INTERVAL 1 DAY) t(d)
WHERE strftime(CAST(d AS DATE), '%Y-%m-%d') NOT IN (SELECT ingestion_date FROM bronze)"""

# Orders and mean delivery days per month and status.
MONTHLY_STATUS_ROLLUP_SQL = f"""{_WITH}
SELECT substr(ingestion_date, 1, 7) AS month, order_status, count(order_id) AS total_orders,
       {rounded_mean('sum(d)', 'count(d)')} AS avg_delivery_days
FROM (SELECT *, {DELIVERY_DAYS} AS d FROM silver) GROUP BY 1, 2"""

# Orders by ISO weekday and hour of purchase.
PURCHASE_WEEKDAY_HOUR_MATRIX_SQL = f"""{_WITH}
SELECT CAST(isodow(order_purchase_timestamp) AS INTEGER) AS weekday, CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour,
       count(*) AS orders
FROM silver WHERE order_id IS NOT NULL GROUP BY 1, 2"""

# Days with unusually few or many orders, from gold.
ORDER_VOLUME_ALERTS_SQL = f"""{LAYERS},
daily AS (
  SELECT CAST(d AS DATE) AS d, (SELECT coalesce(sum(total_orders), 0) FROM gold WHERE CAST(ingestion_date AS DATE) = CAST(d AS DATE)) AS orders
  FROM generate_series((SELECT CAST(min(ingestion_date) AS DATE) FROM gold), (SELECT CAST(max(ingestion_date) AS DATE) FROM gold), INTERVAL 1 DAY) t(d)
), usual AS (
  SELECT d, orders, CASE WHEN d - 28 >= min(d) OVER () THEN sum(orders) OVER (ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) / 28.0 END AS u
  FROM daily
)
SELECT strftime(d, '%Y-%m-%d') AS day, CAST(orders AS BIGINT) AS orders, u AS usual_orders,
       CASE WHEN orders < 0.5 * u THEN 'low' WHEN orders > 2 * u THEN 'high' END AS alert
FROM usual"""
