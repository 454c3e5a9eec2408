"""Delivery punctuality: late orders, delay by postal prefix and state, approval and carrier lags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.numeric import safe_ratio
from orderlake.functions.text import upper_trim
from orderlake.functions.timestamps import calendar_days_between, delivery_days, hours_between
from orderlake.operators.days import DAY_COLUMN
from orderlake.plans.layers import first_day_orders


def delivered_orders(silver: DataFrame) -> DataFrame:
    """Orders (earliest day per id) with both customer delivery and estimate, plus ``delay_days``.

    ``delay_days`` is delivery date minus estimated date in calendar days;
    an order is late when it is positive.
    """
    o = first_day_orders(silver).where(
        F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    )
    return o.withColumns(
        {
            "delay_days": calendar_days_between("order_delivered_customer_date", "order_estimated_delivery_date"),
            "delivery_days": delivery_days(),
        }
    )


def late_deliveries(delivered: DataFrame) -> DataFrame:
    """Every order delivered after its promised date, with how many days late."""
    return delivered.where(F.col("delay_days") > 0).select(
        "order_id",
        DAY_COLUMN,
        "order_status",
        "order_estimated_delivery_date",
        "order_delivered_customer_date",
        F.col("delay_days").cast("int").alias("days_late"),
    )


def _late_metrics():
    return [
        F.count(F.lit(1)).cast("bigint").alias("delivered_orders"),
        F.count(F.when(F.col("delay_days") > 0, True)).cast("bigint").alias("late_orders"),
    ]


def delivery_delay_by_zip_prefix(delivered: DataFrame, customers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Delivered and late orders, late share and mean delay per customer postal prefix, with its point."""
    c = customers.select("customer_id", "customer_zip_code_prefix").where(
        F.col("customer_zip_code_prefix").isNotNull()
    )
    j = delivered.join(c, "customer_id", "inner")
    agg = j.groupBy("customer_zip_code_prefix").agg(*_late_metrics(), F.avg("delay_days").alias("avg_delay_days"))
    pts = centroids.select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"), "lat", "lng")
    out = agg.join(pts, "customer_zip_code_prefix", "left")
    return out.select(
        "customer_zip_code_prefix",
        "delivered_orders",
        "late_orders",
        safe_ratio(F.col("late_orders"), F.col("delivered_orders")).alias("late_share"),
        "avg_delay_days",
        "lat",
        "lng",
    )


def delivered_by_state(delivered: DataFrame, customers: DataFrame) -> DataFrame:
    c = customers.select("customer_id", "customer_state").where(F.col("customer_state").isNotNull())
    return delivered.join(c, "customer_id", "inner")


def late_share_by_state(delivered: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered and late orders, late share and mean delivery days per customer state."""
    agg = delivered_by_state(delivered, customers).groupBy("customer_state").agg(
        *_late_metrics(), F.avg("delivery_days").alias("avg_delivery_days")
    )
    return agg.select(
        "customer_state",
        "delivered_orders",
        "late_orders",
        safe_ratio(F.col("late_orders"), F.col("delivered_orders")).alias("late_share"),
        "avg_delivery_days",
    )


def approx_delivery_days_quantiles(delivered: DataFrame, customers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state.

    ``percentile_approx`` keeps a mergeable summary per group, combined
    map-side; its rank error is at most ``n / accuracy``.
    """
    d = delivered_by_state(delivered, customers).where(F.col("delivery_days").isNotNull())
    agg = d.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("delivered_orders"),
        F.percentile_approx("delivery_days", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "customer_state",
        "delivered_orders",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
    )


def approval_lag_by_day(silver: DataFrame) -> DataFrame:
    """Approved orders and the mean and largest approval lag in hours per purchase day."""
    s = silver.where(
        F.col("order_id").isNotNull()
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_approved_at").isNotNull()
    )
    lag = hours_between("order_approved_at", "order_purchase_timestamp")
    return s.groupBy(DAY_COLUMN).agg(
        F.count(F.lit(1)).cast("bigint").alias("approved_orders"),
        F.avg(lag).alias("mean_lag_hours"),
        F.max(lag).alias("max_lag_hours"),
    )


def carrier_handoff_vs_limit(items: DataFrame, silver: DataFrame) -> DataFrame:
    """Per seller: lines handed to the carrier, those after the shipping deadline, and their share."""
    o = first_day_orders(silver).where(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", "order_delivered_carrier_date"
    )
    lines = items.where(F.col("shipping_limit_date").isNotNull()).join(o, "order_id", "inner")
    agg = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count(F.when(F.col("order_delivered_carrier_date") > F.col("shipping_limit_date"), True))
        .cast("bigint")
        .alias("late_lines"),
    )
    return agg.withColumn("late_share", F.col("late_lines") / F.col("lines"))


def order_status_funnel_monthly(silver: DataFrame) -> DataFrame:
    """Per purchase month: orders, and how many reached approval, carrier and customer."""
    s = silver.where(F.col("order_id").isNotNull())
    agg = s.groupBy(F.substring(DAY_COLUMN, 1, 7).alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count("order_approved_at").cast("bigint").alias("approved"),
        F.count("order_delivered_carrier_date").cast("bigint").alias("handed_to_carrier"),
        F.count("order_delivered_customer_date").cast("bigint").alias("delivered"),
    )
    return agg.withColumn("delivered_share", F.col("delivered") / F.col("orders"))


def delivery_days_by_seller_state(delivered: DataFrame, items: DataFrame, sellers: DataFrame,
                                  accuracy: int = 10_000) -> DataFrame:
    """Delivery days per seller state and purchase month: orders, mean and approximate quartiles.

    An order counts once for each distinct seller state among its lines; the
    per-state quantiles use ``percentile_approx`` (rank error at most n / accuracy).
    """
    states = (
        items.select("order_id", "seller_id")
        .join(sellers.select("seller_id", upper_trim("seller_state").alias("seller_state")), "seller_id")
        .where(F.col("seller_state").isNotNull())
        .select("order_id", "seller_state")
        .distinct()
    )
    d = delivered.where(F.col("delivery_days").isNotNull()).select("order_id", DAY_COLUMN, "delivery_days")
    j = d.join(states, "order_id")
    agg = j.groupBy("seller_state", F.substring(DAY_COLUMN, 1, 7).alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("delivered_orders"),
        F.avg("delivery_days").alias("mean_delivery_days"),
        F.percentile_approx("delivery_days", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "seller_state", "month", "delivered_orders", "mean_delivery_days",
        F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"),
    )
