"""Daily and monthly order series: rolling totals, gaps, calendar matrices and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.aggregates import status_summary
from orderlake.operators.days import DAY_COLUMN, calendar


def daily_orders(silver: DataFrame) -> DataFrame:
    """Orders (non-NULL ids) per purchase day, for every calendar day of the span (0 when none)."""
    counts = silver.groupBy(DAY_COLUMN).agg(F.count("order_id").alias("orders"))
    days = calendar(silver, DAY_COLUMN, "day")
    j = days.join(counts.withColumnRenamed(DAY_COLUMN, "day"), "day", "left")
    return j.select("day", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))


def rolling_7day_orders(silver: DataFrame) -> DataFrame:
    """Daily orders with the total of the day and the six calendar days before it.

    The window runs over the calendar series (one row per day of the span),
    whose size is the span length, not the order count.
    """
    daily = daily_orders(silver)
    w = Window.orderBy(F.unix_date(F.to_date("day"))).rangeBetween(-6, 0)
    return daily.select(
        "day",
        "orders",
        F.sum("orders").over(w).cast("bigint").alias("orders_7d"),
        (F.sum("orders").over(w) / F.lit(7.0)).alias("avg_7d"),
    )


def days_without_orders(bronze: DataFrame) -> DataFrame:
    """Calendar days between the first and last purchase day on which bronze has no row."""
    present = bronze.select(F.col(DAY_COLUMN).alias("day")).distinct()
    return calendar(bronze, DAY_COLUMN, "day").join(present, "day", "left_anti")


def monthly_status_rollup(silver: DataFrame) -> DataFrame:
    """Orders and mean delivery days per purchase month and status, from silver rows."""
    s = silver.withColumn("month", F.substring(DAY_COLUMN, 1, 7))
    return status_summary(s, ["month", "order_status"])


def purchase_weekday_hour_matrix(silver: DataFrame) -> DataFrame:
    """Orders by ISO weekday (1 = Monday) and hour of the purchase time as written."""
    s = silver.where(F.col("order_id").isNotNull())
    ts = F.col("order_purchase_timestamp")
    weekday = ((F.dayofweek(ts) + 5) % 7 + 1).cast("int")
    return s.groupBy(weekday.alias("weekday"), F.hour(ts).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders")
    )


def order_volume_alerts(gold: DataFrame, window: int = 28, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """Days of the stored summary with unusually few or many orders: failed extracts and sales peaks.

    One row per calendar day of the span. ``usual_orders`` is the mean of the ``window`` days before,
    days without orders included, and NULL while the span holds fewer. ``alert`` is 'low' below
    ``low`` times and 'high' above ``high`` times the usual number, else NULL.
    """
    counts = gold.groupBy(F.col(DAY_COLUMN).alias("day")).agg(F.sum("total_orders").alias("orders"))
    daily = calendar(gold, DAY_COLUMN, "day").join(counts, "day", "left")
    daily = daily.select("day", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))
    before = Window.orderBy("day").rowsBetween(-window, -1)
    usual = F.when(F.count("orders").over(before) == window, F.avg("orders").over(before))
    alert = F.when(F.col("orders") < low * F.col("usual_orders"), "low").when(F.col("orders") > high * F.col("usual_orders"), "high")
    return daily.withColumn("usual_orders", usual).withColumn("alert", alert)
