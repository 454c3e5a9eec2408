"""Reference SQL (DuckDB dialect) for merging the order change feed."""

from __future__ import annotations

from orderlake.plans.layers_sql import BRONZE_CTE, SILVER_CTE, parsed, rounded_mean

WINNERS_CTE = f"""winners AS (
  SELECT order_id, order_status, {parsed('order_delivered_carrier_date')} AS order_delivered_carrier_date,
         {parsed('order_delivered_customer_date')} AS order_delivered_customer_date, changed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, order_status NULLS LAST,
                                     order_delivered_carrier_date NULLS LAST, order_delivered_customer_date NULLS LAST) AS rn
        FROM order_changes WHERE order_status IS NOT NULL) WHERE rn = 1
), merged AS (
  SELECT s.order_id, s.customer_id,
         CASE WHEN w.order_id IS NOT NULL THEN w.order_status ELSE s.order_status END AS order_status,
         s.order_purchase_timestamp, s.order_approved_at,
         CASE WHEN w.order_id IS NOT NULL THEN w.order_delivered_carrier_date ELSE s.order_delivered_carrier_date END
           AS order_delivered_carrier_date,
         CASE WHEN w.order_id IS NOT NULL THEN w.order_delivered_customer_date ELSE s.order_delivered_customer_date END
           AS order_delivered_customer_date,
         s.order_estimated_delivery_date, s.ingestion_date
  FROM silver s LEFT JOIN winners w ON w.order_id = s.order_id
)"""

_WITH = f"WITH {BRONZE_CTE}, {SILVER_CTE}, {WINNERS_CTE}"

# Silver after merging the change feed.
APPLY_ORDER_CHANGES_SQL = f"{_WITH} SELECT * FROM merged"

# Gold recomputed on merged silver.
REFRESH_GOLD_AFTER_CHANGES_SQL = f"""{_WITH}
SELECT ingestion_date, order_status, count(order_id) AS total_orders, {rounded_mean('sum(d)', 'count(d)')} AS avg_delivery_days
FROM (SELECT *, date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS d
      FROM merged)
GROUP BY 1, 2"""

# Silver status against winning change status.
STATUS_TRANSITIONS_FROM_CHANGES_SQL = f"""{_WITH}
SELECT s.order_status AS from_status, w.order_status AS to_status, count(*) AS orders
FROM silver s JOIN winners w ON w.order_id = s.order_id WHERE s.order_id IS NOT NULL GROUP BY 1, 2"""

# Open orders at the end of each day: every order is compared with every day, which only suits small tables.
OPEN_ORDERS_DAILY_SQL = f"""{_WITH},
tracked AS (
  SELECT CAST(ingestion_date AS DATE) AS bought, CAST(order_approved_at AS DATE) AS approved, CAST(order_delivered_carrier_date AS DATE) AS shipped,
         CAST(order_delivered_customer_date AS DATE) AS done, CAST(order_estimated_delivery_date AS DATE) AS promised
  FROM (SELECT * FROM merged WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date) = 1)
  WHERE lower(trim(order_status)) NOT IN ('canceled', 'unavailable')
    AND NOT (lower(trim(order_status)) = 'delivered' AND order_delivered_customer_date IS NULL)
), days AS (
  SELECT CAST(d AS DATE) AS d FROM generate_series((SELECT min(bought) FROM tracked), (SELECT max(bought) FROM tracked), INTERVAL 1 DAY) t(d)
)
SELECT strftime(d, '%Y-%m-%d') AS day, count(bought) AS open_orders,
       count(*) FILTER (WHERE bought IS NOT NULL AND NOT coalesce(shipped <= d, false) AND NOT coalesce(approved <= d, false)) AS awaiting_approval,
       count(*) FILTER (WHERE NOT coalesce(shipped <= d, false) AND approved <= d) AS awaiting_carrier,
       count(*) FILTER (WHERE shipped <= d) AS in_transit, count(*) FILTER (WHERE promised <= d) AS overdue
FROM days LEFT JOIN tracked ON bought <= d AND NOT coalesce(done <= d, false) GROUP BY d"""

# Every status of an order: that in silver first, then each change to another one.
ORDER_STATUS_HISTORY_SQL = f"""WITH {BRONZE_CTE}, {SILVER_CTE},
known AS (
  SELECT order_id, order_status FROM silver WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date) = 1
), steps AS (
  SELECT order_id, order_status, CAST(NULL AS TIMESTAMP) AS changed_at FROM known
  UNION ALL
  SELECT order_id, min(order_status), changed_at FROM order_changes SEMI JOIN known USING (order_id)
  WHERE order_status IS NOT NULL GROUP BY order_id, changed_at
), starts AS (
  SELECT * FROM steps
  QUALIFY lag(order_status) OVER (PARTITION BY order_id ORDER BY changed_at NULLS FIRST) IS DISTINCT FROM order_status
)
SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS version, order_status, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to, lead(changed_at) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST)"""
