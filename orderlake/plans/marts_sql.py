"""Reference SQL (DuckDB dialect) for the star schema, the ingest report of all tables and the totals of gold."""

from __future__ import annotations

from orderlake.plans.cleansing_sql import CLEAN_CUSTOMERS_CTE, CLEAN_ITEMS_CTE, CLEAN_PRODUCTS_CTE
from orderlake.plans.customers_sql import RFM_CUSTOMER_VALUES_SQL
from orderlake.plans.delivery_sql import DELIVERY_DELAY_BY_ZIP_PREFIX_SQL
from orderlake.plans.layers_sql import BRONZE_CTE, DELIVERY_DAYS, FIRST_DAY_CTE, GOLD_DAILY_SUMMARY_SQL, SILVER_CTE
from orderlake.plans.order_model_sql import DAILY_SALES_SUMMARY_SQL

# Order lines with their dimension keys.
SALES_STAR_SCHEMA_SQL = f"""WITH {BRONZE_CTE}, {SILVER_CTE}, {FIRST_DAY_CTE}, {CLEAN_CUSTOMERS_CTE}, {CLEAN_ITEMS_CTE}, {CLEAN_PRODUCTS_CTE}
SELECT i.order_id, i.order_item_id, o.ingestion_date, coalesce(c.customer_id, 'unknown') AS customer_id,
       coalesce(p.product_id, 'unknown') AS product_id, coalesce(s.seller_id, 'unknown') AS seller_id, o.order_status, i.price, i.freight_value,
       CAST({DELIVERY_DAYS} AS INTEGER) AS delivery_days,
       CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS days_late
FROM clean_items i JOIN first_day o ON o.order_id = i.order_id LEFT JOIN clean_customers c ON c.customer_id = o.customer_id
LEFT JOIN clean_products p ON p.product_id = i.product_id LEFT JOIN sellers s ON s.seller_id = i.seller_id"""

# The key by which each cleansed table keeps one row; None: whole rows, or every row.
_KEYS = {
    "customers": "customer_id", "order_items": "order_id, order_item_id", "order_payments": "order_id, payment_sequential",
    "order_reviews": "review_id, order_id", "order_changes": "*", "products": None, "sellers": "*", "geolocation": "*", "category_names": None,
}


def _report_row(table: str, silver: str) -> str:
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS raw_rows,
  (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows, ({silver}) AS silver_rows"""


# What each source table kept.
FULL_DATASET_SILVER_SQL = f"WITH {BRONZE_CTE}, {SILVER_CTE} " + " UNION ALL ".join(
    [_report_row("shop_orders", "SELECT count(*) FROM silver")]
    + [_report_row(t, f"SELECT count(*) FROM (SELECT DISTINCT {key} FROM {t})" if key else f"SELECT count(*) FROM {t}") for t, key in _KEYS.items()]
)


def _gold_row(table: str, rows: str, orders: str, money: str | None = None) -> str:
    amount = f"coalesce(sum(CAST({money} AS DECIMAL(38, 10))), 0)" if money else "NULL"
    return f"""SELECT '{table}' AS table_name, count(*) AS row_count, CAST(coalesce(sum({orders}), 0) AS BIGINT) AS orders,
  CAST({amount} AS DOUBLE) AS amount FROM ({rows})"""


# Totals of each gold table.
NIGHTLY_GOLD_RUN_SQL = " UNION ALL ".join(
    [
        _gold_row("daily_orders_summary", GOLD_DAILY_SUMMARY_SQL, "total_orders"),
        _gold_row("daily_sales", DAILY_SALES_SUMMARY_SQL, "orders", "payments"),
        _gold_row("customer_rfm", RFM_CUSTOMER_VALUES_SQL, "frequency", "monetary"),
        _gold_row("postal_delivery", DELIVERY_DELAY_BY_ZIP_PREFIX_SQL, "delivered_orders"),
    ]
)
