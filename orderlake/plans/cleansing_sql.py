"""Reference SQL (DuckDB dialect) for the cleansed marketplace tables and source audits."""

from __future__ import annotations

from orderlake.plans.layers_sql import BRONZE_CTE, keep_first_sql, parsed

# Surrounding white space of any kind, as a DuckDB regular expression.
_EDGE = r"'^\s+|\s+$'"


def _trim_space(c: str) -> str:
    return f"regexp_replace({c}, {_EDGE}, '', 'g')"


CLEAN_CUSTOMERS_CTE = f"""clean_customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
         {_trim_space('customer_city')} AS customer_city,
         lower(strip_accents({_trim_space('customer_city')})) AS city_key,
         upper(trim(customer_state)) AS customer_state
  FROM ({keep_first_sql('customers', ['customer_id'],
                        ['customer_unique_id', 'customer_zip_code_prefix', 'customer_city', 'customer_state'])})
)"""

CLEAN_ITEMS_CTE = f"""clean_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, {parsed('shipping_limit_date')} AS shipping_limit_date,
         price, freight_value
  FROM ({keep_first_sql('order_items', ['order_id', 'order_item_id'],
                        ['product_id', 'seller_id', 'shipping_limit_date', 'price', 'freight_value'])})
)"""

CLEAN_PAYMENTS_CTE = f"""clean_payments AS (
  {keep_first_sql('order_payments', ['order_id', 'payment_sequential'],
                  ['payment_type', 'payment_installments', 'payment_value'])}
)"""

CLEAN_REVIEWS_CTE = f"""clean_reviews AS (
  SELECT review_id, order_id, review_score,
         nullif({_trim_space('review_comment_title')}, '') AS review_comment_title,
         nullif({_trim_space('review_comment_message')}, '') AS review_comment_message,
         {parsed('review_creation_date')} AS review_creation_date,
         {parsed('review_answer_timestamp')} AS review_answer_timestamp
  FROM ({keep_first_sql('order_reviews', ['review_id', 'order_id'],
                        ['review_score', 'review_comment_title', 'review_comment_message',
                         'review_creation_date', 'review_answer_timestamp'])})
)"""

CLEAN_PRODUCTS_CTE = """clean_products AS (
  SELECT p.product_id, p.slug AS product_category_name, c.product_category_name_english AS category_english,
         p.product_name_length, p.product_description_length, p.product_photos_qty, p.product_weight_g,
         p.product_length_cm, p.product_height_cm, p.product_width_cm
  FROM (SELECT *, replace(lower(trim(product_category_name)), ' ', '_') AS slug FROM products) p
  LEFT JOIN category_names c ON c.product_category_name = p.slug
)"""

CENTROIDS_CTE = """centroids AS (
  SELECT zip_code_prefix, lat, lng, points, state FROM (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix,
           sum(slat) OVER w / sum(n) OVER w AS lat, sum(slng) OVER w / sum(n) OVER w AS lng,
           sum(n) OVER w AS points, geolocation_state AS state,
           row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY n DESC, geolocation_state) AS rn
    FROM (SELECT geolocation_zip_code_prefix, geolocation_state, sum(geolocation_lat) AS slat,
                 sum(geolocation_lng) AS slng, count(*) AS n
          FROM (SELECT DISTINCT * FROM geolocation
                WHERE geolocation_lat BETWEEN -35 AND 6 AND geolocation_lng BETWEEN -75 AND -30)
          GROUP BY 1, 2)
    WINDOW w AS (PARTITION BY geolocation_zip_code_prefix)
  ) WHERE rn = 1
)"""

# One row per order line, survivor first by the other columns.
DEDUP_ORDER_ITEMS_SQL = keep_first_sql(
    "order_items", ["order_id", "order_item_id"], ["product_id", "seller_id", "shipping_limit_date", "price", "freight_value"]
)
# Cleansed customers.
CLEAN_CUSTOMERS_SQL = f"WITH {CLEAN_CUSTOMERS_CTE} SELECT * FROM clean_customers"
# Cleansed order lines.
CLEAN_ORDER_ITEMS_SQL = f"WITH {CLEAN_ITEMS_CTE} SELECT * FROM clean_items"
# Cleansed payments.
CLEAN_ORDER_PAYMENTS_SQL = f"WITH {CLEAN_PAYMENTS_CTE} SELECT * FROM clean_payments"
# Cleansed reviews.
CLEAN_ORDER_REVIEWS_SQL = f"WITH {CLEAN_REVIEWS_CTE} SELECT * FROM clean_reviews"
# Cleansed products with English category.
CLEAN_PRODUCTS_SQL = f"WITH {CLEAN_PRODUCTS_CTE} SELECT * FROM clean_products"
# Distinct change rows, parsed, flagged when the order exists.
CLEAN_ORDER_CHANGES_SQL = f"""
SELECT c.order_id, c.order_status, {parsed('c.order_delivered_carrier_date')} AS order_delivered_carrier_date,
       {parsed('c.order_delivered_customer_date')} AS order_delivered_customer_date, c.changed_at,
       c.order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) AS known_order
FROM (SELECT DISTINCT * FROM order_changes) c"""
# One point per postal prefix.
ZIP_PREFIX_CENTROIDS_SQL = f"WITH {CENTROIDS_CTE} SELECT * FROM centroids"

_OTHER_TIMES = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
                "order_estimated_delivery_date")
_ANY_BAD = " OR ".join(f"({c} IS NOT NULL AND {parsed(c)} IS NULL)" for c in _OTHER_TIMES)

# Every raw order row with the first check it fails.
QUARANTINE_BAD_ORDERS_SQL = f"""
SELECT *, CASE WHEN order_id IS NULL THEN 'null_id'
               WHEN order_purchase_timestamp IS NULL THEN 'null_purchase_time'
               WHEN {parsed('order_purchase_timestamp')} IS NULL THEN 'bad_purchase_time'
               WHEN order_status IS NULL THEN 'null_status'
               WHEN {_ANY_BAD} THEN 'bad_time' END AS reason
FROM shop_orders"""

# Per purchase day, counts of source defects.
ORDERS_QUALITY_REPORT_SQL = f"""WITH {BRONZE_CTE},
variants AS (
  SELECT ingestion_date, order_id, count(*) AS v FROM (SELECT DISTINCT * FROM bronze) GROUP BY 1, 2
)
SELECT b.ingestion_date,
  count(*) AS raw_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze) d WHERE d.ingestion_date = b.ingestion_date)
    AS repeated_rows,
  count(*) FILTER (WHERE order_id IS NULL) AS null_ids,
  (SELECT count(*) FROM variants v WHERE v.ingestion_date = b.ingestion_date AND v.order_id IS NOT NULL AND v.v > 1)
    AS conflicting_ids,
  count(*) FILTER (WHERE order_status IS NULL) AS null_status,
  count(*) FILTER (WHERE order_status IS NOT NULL AND (order_status = '' OR order_status <> lower(trim(order_status))))
    AS nonstandard_status,
  count(*) FILTER (WHERE {_ANY_BAD}) AS bad_times,
  count(*) FILTER (WHERE date_diff('day', CAST({parsed('order_purchase_timestamp')} AS DATE),
                                   CAST({parsed('order_delivered_customer_date')} AS DATE)) < 0) AS negative_delivery
FROM bronze b GROUP BY b.ingestion_date"""

_RELATIONS = (
    ("shop_orders.customer_id", "shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items.order_id", "order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments.order_id", "order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews.order_id", "order_reviews", "order_id", "shop_orders", "order_id"),
    ("order_changes.order_id", "order_changes", "order_id", "shop_orders", "order_id"),
    ("order_items.product_id", "order_items", "product_id", "products", "product_id"),
    ("order_items.seller_id", "order_items", "seller_id", "sellers", "seller_id"),
    ("products.product_category_name", "products", "product_category_name", "category_names", "product_category_name"),
)

# Dangling child rows and keys per relation.
REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE c.{cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL)) AS dangling_rows,
       count(DISTINCT c.{cc}) FILTER (WHERE c.{cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL))
         AS dangling_keys
FROM {ct} c WHERE c.{cc} IS NOT NULL"""
    for name, ct, cc, pt, pc in _RELATIONS
)

