"""Operators: reusable ``DataFrame -> DataFrame`` building blocks."""

from orderlake.operators.aggregates import (
    count_orders,
    mean_delivery_days,
    pivot_columns,
    status_summary,
    top_k,
    top_k_per_group,
)
from orderlake.operators.days import (
    DAY_COLUMN,
    calendar,
    day_range,
    drop_null_rows,
    filter_days,
    nonempty_days,
    parse_day,
    stamp_ingestion_date,
)
from orderlake.operators.dedup import dedup_by_key, distinct_rows, keep_first

__all__ = [
    "DAY_COLUMN",
    "calendar",
    "count_orders",
    "day_range",
    "dedup_by_key",
    "distinct_rows",
    "drop_null_rows",
    "filter_days",
    "keep_first",
    "mean_delivery_days",
    "nonempty_days",
    "parse_day",
    "pivot_columns",
    "stamp_ingestion_date",
    "status_summary",
    "top_k",
    "top_k_per_group",
]
