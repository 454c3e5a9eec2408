"""The three order layers as pure DataFrame transformations.

* bronze: the orders purchased on the requested days, raw text unchanged,
  stamped with their purchase day;
* silver: one row per (day, order id), lifecycle times parsed, rows without
  a status dropped;
* gold: orders and mean delivery days per day and status.

The functions do no I/O; :mod:`orderlake.plans.layer_runs` stores the layers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.timestamps import delivery_days, parse_time
from orderlake.operators.aggregates import status_summary
from orderlake.operators.days import DAY_COLUMN, drop_null_rows, filter_days, stamp_ingestion_date
from orderlake.operators.dedup import keep_first
from orderlake.schemas import ORDER_TIME_COLUMNS, RAW_ORDER_COLUMNS, require_columns


def parse_timestamps(df: DataFrame, cols: Iterable[str] = ORDER_TIME_COLUMNS) -> DataFrame:
    """Parse the text time columns in place (one projection); unreadable text becomes NULL."""
    return df.withColumns({c: parse_time(c) for c in cols})


def bronze_orders(
    source: DataFrame,
    start: str | dt.date,
    end: str | dt.date | None = None,
    days: Iterable[str] | None = None,
) -> DataFrame:
    """Source rows purchased on days ``start``..``end``, unchanged, plus ``ingestion_date``.

    Rows whose purchase text is NULL or does not parse match no day. Repeated
    rows stay repeated. Extra source columns pass through.
    """
    require_columns(source, RAW_ORDER_COLUMNS)
    picked = filter_days(source, "order_purchase_timestamp", start, end, days)
    return stamp_ingestion_date(picked, "order_purchase_timestamp")


def bronze_all_days(source: DataFrame) -> DataFrame:
    """Bronze over every day of the source: rows whose purchase text parses, stamped."""
    require_columns(source, RAW_ORDER_COLUMNS)
    stamped = stamp_ingestion_date(source, "order_purchase_timestamp")
    return stamped.where(F.col(DAY_COLUMN).isNotNull())


def silver_orders(bronze: DataFrame) -> DataFrame:
    """Cleanse bronze rows: deduplicate, parse, then drop NULL statuses.

    Per (ingestion_date, order_id), NULL ids forming one group, the kept row
    sorts first by status and then the other raw columns in table order,
    ascending by code point, NULLs last. The status filter runs after the
    choice, so an order whose winning copy has no status disappears.
    """
    raw = [c for c in bronze.columns if c not in ("order_id", DAY_COLUMN)]
    order = ["order_status"] + [c for c in raw if c != "order_status"]
    kept = keep_first(bronze, [DAY_COLUMN, "order_id"], order=order)
    return drop_null_rows(parse_timestamps(kept), ["order_status"])


def gold_daily_summary(silver: DataFrame) -> DataFrame:
    """``total_orders`` (non-NULL ids) and ``avg_delivery_days`` per day and status."""
    return status_summary(silver, [DAY_COLUMN, "order_status"])


def order_delivery_days(silver: DataFrame) -> DataFrame:
    """Signed calendar days from purchase to delivery for every silver row."""
    return silver.select(
        DAY_COLUMN, "order_id", "order_status", delivery_days().cast("int").alias("delivery_days")
    )


def first_day_orders(silver: DataFrame) -> DataFrame:
    """Silver rows with a non-NULL id, one per id: the row of its smallest ``ingestion_date``.

    An id purchased on several days keeps its earliest day; found with the
    same map-side-combined ``min`` as the deduplication.
    """
    with_id = silver.where(F.col("order_id").isNotNull())
    return keep_first(with_id, ["order_id"], order=[DAY_COLUMN])


def first_orders(bronze: DataFrame) -> DataFrame:
    """What :func:`first_day_orders` gives for the silver rows of ``bronze``, with one shuffle instead of two.

    A copy without a status never stands for its order while another copy of that day has one, so such
    copies are dropped first. The best of the others is that of the earliest day.
    """
    rows = drop_null_rows(bronze, ["order_id", "order_status"])
    others = [c for c in bronze.columns if c not in ("order_id", "order_status", DAY_COLUMN)]
    return parse_timestamps(keep_first(rows, ["order_id"], order=[DAY_COLUMN, "order_status", *others]))
