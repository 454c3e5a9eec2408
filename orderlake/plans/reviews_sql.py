"""Reference SQL (DuckDB dialect) for the review analytics."""

from __future__ import annotations

from orderlake.plans.cleansing_sql import CLEAN_ITEMS_CTE, CLEAN_REVIEWS_CTE
from orderlake.plans.layers_sql import BRONZE_CTE, FIRST_DAY_CTE, SILVER_CTE

# Mean score per lateness class.
REVIEW_SCORE_BY_DELAY_BUCKET_SQL = f"""WITH {BRONZE_CTE}, {SILVER_CTE}, {FIRST_DAY_CTE}, {CLEAN_REVIEWS_CTE},
b AS (
  SELECT order_id,
    CASE WHEN order_delivered_customer_date IS NULL OR order_estimated_delivery_date IS NULL THEN 'not_delivered'
         WHEN date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) <= 0 THEN 'on_time'
         WHEN date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) <= 3 THEN 'late_1_3'
         WHEN date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) <= 7 THEN 'late_4_7'
         ELSE 'late_8_plus' END AS bucket
  FROM first_day
)
SELECT bucket, count(*) AS reviews, avg(review_score) AS avg_score,
       avg(CASE WHEN review_score <= 2 THEN 1.0 ELSE 0.0 END) AS low_share
FROM clean_reviews r JOIN b USING (order_id) WHERE review_score IS NOT NULL GROUP BY 1"""

# Mean score per seller.
SELLER_REVIEW_SCORES_SQL = f"""WITH {CLEAN_ITEMS_CTE}, {CLEAN_REVIEWS_CTE}
SELECT s.seller_id, count(*) AS reviews, avg(r.review_score) AS avg_score
FROM clean_reviews r JOIN (SELECT DISTINCT order_id, seller_id FROM clean_items) s USING (order_id)
WHERE r.review_score IS NOT NULL GROUP BY 1"""

# Answer time per survey month.
REVIEW_RESPONSE_TIME_SQL = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT strftime(review_creation_date, '%Y-%m') AS month, count(*) AS reviews,
       avg(date_diff('second', review_creation_date, review_answer_timestamp) / 3600.0) AS mean_answer_hours,
       avg(CASE WHEN date_diff('second', review_creation_date, review_answer_timestamp) / 3600.0 <= 24
                THEN 1.0 ELSE 0.0 END) AS within_24h_share
FROM clean_reviews WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL GROUP BY 1"""

# Twenty most used words per score.
REVIEW_WORD_FREQUENCIES_SQL = f"""WITH {CLEAN_REVIEWS_CTE},
words AS (
  SELECT review_score, review_id, order_id, unnest(regexp_split_to_array(lower(review_comment_message), '[^\\p{{L}}]+')) AS word
  FROM clean_reviews WHERE review_score IS NOT NULL AND review_comment_message IS NOT NULL
), counted AS (
  SELECT review_score, word, count(*) AS occurrences, count(DISTINCT (review_id, order_id)) AS reviews
  FROM words WHERE word <> '' GROUP BY 1, 2
)
SELECT review_score, rank, word, occurrences, reviews FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY review_score ORDER BY occurrences DESC, word) AS INTEGER) AS rank
  FROM counted) WHERE rank <= 20"""
