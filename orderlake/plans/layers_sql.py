"""Reference SQL (DuckDB dialect) stating what the order layers return.

Tests run these over the source tables registered as views and compare them
with the Spark jobs. ``parsed(c)`` spells out the time parse rule; the gold
mean is rounded with integer arithmetic so halves go away from zero exactly.
"""

from __future__ import annotations

from orderlake.functions.timestamps import TIME_TEXT_PATTERN


def parsed(c: str) -> str:
    """DuckDB expression for the time parse rule applied to column ``c``."""
    return (
        f"(CASE WHEN regexp_matches(trim({c}), '{TIME_TEXT_PATTERN}') "
        f"THEN TRY_CAST(trim({c}) AS TIMESTAMP) END)"
    )


def rounded_mean(s: str, n: str) -> str:
    """Mean ``s / n`` rounded to 2 decimals, halves away from zero; NULL when ``n`` is 0."""
    return f"CAST(sign({s}) * ((200 * abs({s}) + {n}) // (2 * nullif({n}, 0))) AS DOUBLE) / 100"


_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

BRONZE_CTE = f"""bronze AS (
  SELECT *, strftime({parsed('order_purchase_timestamp')}, '%Y-%m-%d') AS ingestion_date
  FROM shop_orders WHERE {parsed('order_purchase_timestamp')} IS NOT NULL
)"""

SILVER_CTE = f"""ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY ingestion_date, order_id
    ORDER BY order_status NULLS LAST, customer_id NULLS LAST, {", ".join(c + " NULLS LAST" for c in _TIMES)}
  ) AS rn FROM bronze
), silver AS (
  SELECT order_id, customer_id, order_status,
         {", ".join(parsed(c) + " AS " + c for c in _TIMES)},
         ingestion_date
  FROM ranked WHERE rn = 1 AND order_status IS NOT NULL
)"""

GOLD_CTE = f"""gold AS (
  SELECT ingestion_date, order_status, count(order_id) AS total_orders,
         {rounded_mean('sum(d)', 'count(d)')} AS avg_delivery_days
  FROM (
    SELECT *, date_diff('day', CAST(order_purchase_timestamp AS DATE),
                        CAST(order_delivered_customer_date AS DATE)) AS d
    FROM silver
  ) GROUP BY ingestion_date, order_status
)"""

LAYERS = f"WITH {BRONZE_CTE}, {SILVER_CTE}, {GOLD_CTE}"

# Bronze over every day of the source.
BRONZE_ALL_DAYS_SQL = f"WITH {BRONZE_CTE} SELECT * FROM bronze"
# Silver over every day of the source.
SILVER_ALL_DAYS_SQL = f"WITH {BRONZE_CTE}, {SILVER_CTE} SELECT * FROM silver"
# Gold over every day of the source: the flagship summary.
GOLD_DAILY_SUMMARY_SQL = f"{LAYERS} SELECT * FROM gold"


def keep_first_sql(table: str, keys: list[str], order: list[str]) -> str:
    """DuckDB: one row per ``keys`` of ``table``, the first by ``order`` ascending, NULLs last."""
    return (
        f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} "
        f"ORDER BY {', '.join(c + ' NULLS LAST' for c in order)}) AS _rn FROM {table}) WHERE _rn = 1"
    )


# Silver rows with a non-NULL id, one per id: the row of its smallest ingestion_date.
FIRST_DAY_CTE = """first_day AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date) AS _rn
    FROM silver WHERE order_id IS NOT NULL) WHERE _rn = 1
)"""

# Delivery days of a silver row: calendar date of delivery minus that of purchase.
DELIVERY_DAYS = (
    "date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE))"
)

# Parsed lifecycle times of every raw order row.
PARSE_LIFECYCLE_TIMESTAMPS_SQL = (
    "SELECT order_id, customer_id, order_status, "
    + ", ".join(f"{parsed(c)} AS {c}" for c in _TIMES)
    + " FROM shop_orders"
)

# Delivery days of every silver row.
ORDER_DELIVERY_DAYS_SQL = (
    f"WITH {BRONZE_CTE}, {SILVER_CTE} SELECT ingestion_date, order_id, order_status, "
    f"CAST({DELIVERY_DAYS} AS INTEGER) AS delivery_days FROM silver"
)

# Gold in report order: day, then status.
CHRONOLOGICAL_GOLD_REPORT_SQL = f"{LAYERS} SELECT * FROM gold ORDER BY ingestion_date, order_status"

# The chart statuses, in chart order.
_CHART = ("delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved")

# Gold total_orders per day with one column per chart status.
STATUS_PIVOT_REPORT_SQL = (
    f"{LAYERS} SELECT ingestion_date, "
    + ", ".join(
        f"CAST(max(total_orders) FILTER (WHERE order_status = '{s}') AS DOUBLE) AS {s}" for s in _CHART
    )
    + " FROM gold GROUP BY ingestion_date"
)

# Rows per day in each layer, for days with bronze rows.
LAYER_DAY_COUNTS_SQL = f"""{LAYERS}
SELECT b.ingestion_date, b.n AS bronze_rows, coalesce(s.n, 0) AS silver_rows, coalesce(g.n, 0) AS gold_rows
FROM (SELECT ingestion_date, count(*) AS n FROM bronze GROUP BY 1) b
LEFT JOIN (SELECT ingestion_date, count(*) AS n FROM silver GROUP BY 1) s USING (ingestion_date)
LEFT JOIN (SELECT ingestion_date, count(*) AS n FROM gold GROUP BY 1) g USING (ingestion_date)"""

# Gold of the busiest purchase day (most bronze rows, ties to the earliest).
RUN_BUSIEST_DAY_SQL = f"""{LAYERS}
SELECT * FROM gold WHERE ingestion_date = (
  SELECT ingestion_date FROM bronze GROUP BY 1 ORDER BY count(*) DESC, ingestion_date LIMIT 1)"""
