"""Order lines as facts with date, customer, product and seller dimensions, for dashboard tools.

Every fact points to a member of each dimension, so joining them neither drops nor repeats a
line. A missing or dangling key points to the member ``unknown``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.timestamps import calendar_days_between, delivery_days
from orderlake.operators.days import DAY_COLUMN, calendar

UNKNOWN = "unknown"


def with_unknown(dimension: DataFrame, key: str) -> DataFrame:
    """The dimension's members and one for keys that aren't known, whose other columns are NULL."""
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in dimension.schema.fields if f.name != key]
    member = dimension.sparkSession.range(1).select(F.lit(UNKNOWN).alias(key), *others)
    return dimension.where((F.col(key) != UNKNOWN) & F.col(key).isNotNull()).unionByName(member)


def date_dimension(orders: DataFrame) -> DataFrame:
    """Every calendar day of the orders' span with the parts that reports group by; weeks begin on Monday."""
    day = F.to_date("day")
    return calendar(orders).select(
        F.col("day").alias(DAY_COLUMN),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        (F.weekday(day) + 1).alias("weekday"),
        F.weekofyear(day).alias("iso_week"),
    )


def _known(rows: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``key`` replaced by ``unknown`` where the dimension lacks it."""
    members = dimension.select(F.col(key).alias("_member"))
    joined = rows.join(members, rows[key] == members["_member"], "left")
    return joined.withColumn(key, F.coalesce("_member", F.lit(UNKNOWN))).drop("_member")


def sales_facts(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row for every cleansed line of ``orders`` (one row per id), keyed to the dimensions.

    ``days_late`` is negative for early deliveries.
    """
    late = calendar_days_between("order_delivered_customer_date", "order_estimated_delivery_date")
    heads = _known(orders, customers, "customer_id").select(
        "order_id", DAY_COLUMN, "customer_id", "order_status",
        delivery_days().cast("int").alias("delivery_days"), late.cast("int").alias("days_late"),
    )
    lines = _known(_known(items, products, "product_id"), sellers, "seller_id")
    return lines.join(heads, "order_id").select(
        "order_id", "order_item_id", DAY_COLUMN, "customer_id", "product_id", "seller_id", "order_status",
        "price", "freight_value", "delivery_days", "days_late",
    )
