"""Reference SQL (DuckDB dialect) for the buyer analytics."""

from __future__ import annotations

from orderlake.plans.order_model_sql import WITH_FACTS

_RFM = """rfm AS (
  SELECT customer_unique_id, max(ingestion_date) AS last_purchase,
         CAST(date_diff('day', CAST(max(ingestion_date) AS DATE),
                        CAST((SELECT max(ingestion_date) FROM model) AS DATE) + 1) AS INTEGER) AS recency_days,
         count(DISTINCT order_id) AS frequency, coalesce(CAST(sum(CAST(payment_total AS DECIMAL(38,10))) AS DOUBLE), 0.0) AS monetary
  FROM model WHERE customer_unique_id IS NOT NULL GROUP BY 1
)"""

# Recency, frequency and monetary value per buyer.
RFM_CUSTOMER_VALUES_SQL = f"{WITH_FACTS}, {_RFM} SELECT * FROM rfm"

# Scores 1..5 and segment label per buyer.
RFM_SEGMENTS_SQL = f"""{WITH_FACTS}, {_RFM},
rfm_ranked AS (
  SELECT customer_unique_id,
         rank() OVER (ORDER BY recency_days DESC) AS r, rank() OVER (ORDER BY frequency) AS f,
         rank() OVER (ORDER BY monetary) AS m, count(*) OVER () AS n
  FROM rfm
)
SELECT customer_unique_id,
       CAST(1 + floor(5 * (r - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (f - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (m - 1) / n) AS INTEGER) AS m_score,
       CAST(1 + floor(5 * (r - 1) / n) AS INTEGER) || CAST(1 + floor(5 * (f - 1) / n) AS INTEGER)
         || CAST(1 + floor(5 * (m - 1) / n) AS INTEGER) AS segment
FROM rfm_ranked"""

# The hundred biggest spenders.
CUSTOMER_SPEND_TOP_SQL = f"""{WITH_FACTS}, {_RFM}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY monetary DESC, customer_unique_id) AS INTEGER) AS rank,
         customer_unique_id, monetary, frequency FROM rfm)
WHERE rank <= 100"""

_COHORT = """buyer AS (
  SELECT customer_unique_id, min(ingestion_date) AS first_day, count(DISTINCT order_id) AS orders
  FROM model WHERE customer_unique_id IS NOT NULL GROUP BY 1
)"""

# Repeat buyers per first-purchase month.
REPEAT_PURCHASE_RATE_SQL = f"""{WITH_FACTS}, {_COHORT}
SELECT substr(first_day, 1, 7) AS cohort_month, count(*) AS buyers,
       count(*) FILTER (WHERE orders >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE orders >= 2) / count(*) AS repeat_rate
FROM buyer GROUP BY 1"""

# Active buyers per cohort month and months since.
MONTHLY_COHORT_RETENTION_SQL = f"""{WITH_FACTS}, {_COHORT},
active AS (
  SELECT substr(b.first_day, 1, 7) AS cohort_month,
         CAST((year(CAST(m.ingestion_date AS DATE)) - year(CAST(b.first_day AS DATE))) * 12
              + month(CAST(m.ingestion_date AS DATE)) - month(CAST(b.first_day AS DATE)) AS INTEGER) AS months_since,
         count(DISTINCT m.customer_unique_id) AS active_buyers
  FROM model m JOIN buyer b USING (customer_unique_id) GROUP BY 1, 2
)
SELECT a.cohort_month, a.months_since, a.active_buyers, s.cohort_size, a.active_buyers / s.cohort_size AS retention
FROM active a JOIN (SELECT substr(first_day, 1, 7) AS cohort_month, count(*) AS cohort_size FROM buyer GROUP BY 1) s
USING (cohort_month)"""

_PURCHASES = """purchases AS (
  SELECT c.customer_unique_id, c.customer_zip_code_prefix, o.order_id, o.order_purchase_timestamp
  FROM first_day o JOIN clean_customers c USING (customer_id)
)"""

# Every buyer's orders numbered, with days since the previous.
PURCHASE_GAPS_SQL = f"""{WITH_FACTS}, {_PURCHASES}
SELECT customer_unique_id, order_id, order_purchase_timestamp AS purchase_time,
       CAST(row_number() OVER w AS INTEGER) AS order_number,
       CAST(date_diff('day', CAST(lag(order_purchase_timestamp) OVER w AS DATE),
                      CAST(order_purchase_timestamp AS DATE)) AS INTEGER) AS days_since_previous
FROM purchases WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)"""

# Postal-prefix versions per buyer.
CUSTOMER_ADDRESS_HISTORY_SQL = f"""{WITH_FACTS}, {_PURCHASES},
marked AS (
  SELECT *, coalesce(lag(customer_zip_code_prefix) OVER w <> customer_zip_code_prefix, true) AS starts
  FROM purchases WHERE customer_zip_code_prefix IS NOT NULL
  WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
)
SELECT customer_unique_id, CAST(row_number() OVER v AS INTEGER) AS version, customer_zip_code_prefix,
       order_purchase_timestamp AS valid_from, lead(order_purchase_timestamp) OVER v AS valid_to,
       lead(1) OVER v IS NULL AS is_current
FROM marked WHERE starts
WINDOW v AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)"""

# Active sellers per first-sale month and months since.
SELLER_COHORT_ACTIVITY_SQL = f"""{WITH_FACTS},
sales AS (SELECT seller_id, ingestion_date FROM lines WHERE seller_id IS NOT NULL),
seller_first AS (SELECT seller_id, min(ingestion_date) AS first_day FROM sales GROUP BY 1),
active AS (
  SELECT substr(f.first_day, 1, 7) AS cohort_month,
         CAST((year(CAST(s.ingestion_date AS DATE)) - year(CAST(f.first_day AS DATE))) * 12
              + month(CAST(s.ingestion_date AS DATE)) - month(CAST(f.first_day AS DATE)) AS INTEGER) AS months_since,
         count(DISTINCT s.seller_id) AS active_sellers
  FROM sales s JOIN seller_first f USING (seller_id) GROUP BY 1, 2
)
SELECT a.cohort_month, a.months_since, a.active_sellers, z.cohort_size, a.active_sellers / z.cohort_size AS retention
FROM active a
JOIN (SELECT substr(first_day, 1, 7) AS cohort_month, count(*) AS cohort_size FROM seller_first GROUP BY 1) z
USING (cohort_month)"""
