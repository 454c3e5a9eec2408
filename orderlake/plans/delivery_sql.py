"""Reference SQL (DuckDB dialect) for the delivery-punctuality analytics."""

from __future__ import annotations

from orderlake.plans.layers_sql import BRONZE_CTE, DELIVERY_DAYS, FIRST_DAY_CTE, SILVER_CTE
from orderlake.plans.cleansing_sql import CENTROIDS_CTE, CLEAN_CUSTOMERS_CTE, CLEAN_ITEMS_CTE

_DELIVERED = f"""{BRONZE_CTE}, {SILVER_CTE}, {FIRST_DAY_CTE}, {CLEAN_CUSTOMERS_CTE}, {CENTROIDS_CTE},
delivered AS (
  SELECT *, date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                      CAST(order_delivered_customer_date AS DATE)) AS delay_days,
         {DELIVERY_DAYS} AS delivery_days
  FROM first_day WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
)"""

# Orders delivered after the promised date.
LATE_DELIVERIES_SQL = f"""WITH {_DELIVERED}
SELECT order_id, ingestion_date, order_status, order_estimated_delivery_date, order_delivered_customer_date,
       CAST(delay_days AS INTEGER) AS days_late
FROM delivered WHERE delay_days > 0"""

# Delay per customer postal prefix with its point.
DELIVERY_DELAY_BY_ZIP_PREFIX_SQL = f"""WITH {_DELIVERED}
SELECT a.*, z.lat, z.lng FROM (
  SELECT c.customer_zip_code_prefix, count(*) AS delivered_orders, count(*) FILTER (WHERE delay_days > 0) AS late_orders,
         count(*) FILTER (WHERE delay_days > 0) / count(*) AS late_share, avg(delay_days) AS avg_delay_days
  FROM delivered d JOIN clean_customers c USING (customer_id)
  WHERE c.customer_zip_code_prefix IS NOT NULL GROUP BY 1) a
LEFT JOIN centroids z ON z.zip_code_prefix = a.customer_zip_code_prefix"""

# Late share and delivery days per customer state.
LATE_SHARE_BY_STATE_SQL = f"""WITH {_DELIVERED}
SELECT c.customer_state, count(*) AS delivered_orders, count(*) FILTER (WHERE delay_days > 0) AS late_orders,
       count(*) FILTER (WHERE delay_days > 0) / count(*) AS late_share, avg(delivery_days) AS avg_delivery_days
FROM delivered d JOIN clean_customers c USING (customer_id) WHERE c.customer_state IS NOT NULL GROUP BY 1"""

# Approval lag per purchase day.
APPROVAL_LAG_BY_DAY_SQL = f"""WITH {BRONZE_CTE}, {SILVER_CTE}
SELECT ingestion_date, count(*) AS approved_orders,
       avg(date_diff('second', order_purchase_timestamp, order_approved_at) / 3600.0) AS mean_lag_hours,
       max(date_diff('second', order_purchase_timestamp, order_approved_at) / 3600.0) AS max_lag_hours
FROM silver WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL
GROUP BY 1"""

# Carrier handoff after the shipping deadline per seller.
CARRIER_HANDOFF_VS_LIMIT_SQL = f"""WITH {BRONZE_CTE}, {SILVER_CTE}, {FIRST_DAY_CTE}, {CLEAN_ITEMS_CTE}
SELECT i.seller_id, count(*) AS lines,
       count(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date) AS late_lines,
       count(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date) / count(*) AS late_share
FROM clean_items i JOIN first_day o USING (order_id)
WHERE i.shipping_limit_date IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL GROUP BY 1"""

# Funnel per purchase month.
ORDER_STATUS_FUNNEL_MONTHLY_SQL = f"""WITH {BRONZE_CTE}, {SILVER_CTE}
SELECT substr(ingestion_date, 1, 7) AS month, count(*) AS orders, count(order_approved_at) AS approved,
       count(order_delivered_carrier_date) AS handed_to_carrier, count(order_delivered_customer_date) AS delivered,
       count(order_delivered_customer_date) / count(*) AS delivered_share
FROM silver WHERE order_id IS NOT NULL GROUP BY 1"""
