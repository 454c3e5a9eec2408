"""How many orders were open at the end of each day, by the step they were waiting for.

An order isn't expanded into its days. It adds one where a state begins and takes one away
where it ends; running sums over the calendar then give each day's numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.days import DAY_COLUMN, calendar

STEPS = ("awaiting_approval", "awaiting_carrier", "in_transit", "overdue")
#: Statuses of orders that ended without a delivery, at an unknown time.
ENDED = ("canceled", "unavailable")
_NEVER = "9999-12-31"


def _day(column: str) -> Column:
    return F.coalesce(F.to_date(column), F.to_date(F.lit(_NEVER)))


def trackable_orders(orders: DataFrame) -> DataFrame:
    """Orders whose end is known or still to come; those delivered at an unknown time are left out too."""
    status = F.lower(F.trim("order_status"))
    unknown = status.isin(*ENDED) | ((status == "delivered") & F.col("order_delivered_customer_date").isNull())
    return orders.where(~unknown)


def open_orders_daily(orders: DataFrame) -> DataFrame:
    """Open orders per calendar day of the span, given one row per order with its newest times.

    An order is open from its purchase day until the day before its delivery. ``open_orders``
    is the sum of the three steps; ``overdue`` counts those of them whose promised day has come.
    """
    kept = trackable_orders(orders)
    bought, approved, shipped = F.to_date(DAY_COLUMN), _day("order_approved_at"), _day("order_delivered_carrier_date")
    done, promised = _day("order_delivered_customer_date"), _day("order_estimated_delivery_date")
    spans = {
        "awaiting_approval": (bought, F.least(approved, shipped, done)),
        "awaiting_carrier": (F.greatest(bought, approved), F.least(shipped, done)),
        "in_transit": (F.greatest(bought, shipped), done),
        "overdue": (F.greatest(bought, promised), done),
    }
    events = F.array(*[
        F.struct(F.when(first < last, edge).alias("date"), F.lit(step).alias("step"), F.lit(change).alias("change"))
        for step, (first, last) in spans.items() for edge, change in ((first, 1), (last, -1))
    ])
    changes = kept.select(F.inline(events)).where("date is not null").groupBy("date")
    daily = changes.agg(*[F.sum(F.when(F.col("step") == step, F.col("change"))).alias(step) for step in STEPS])
    days = calendar(kept).withColumn("date", F.to_date("day"))
    # One row per day of the span; the orders themselves never meet in one task.
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    counts = days.join(daily, "date", "left").select(
        "day", *[F.coalesce(F.sum(step).over(so_far), F.lit(0)).cast("bigint").alias(step) for step in STEPS]
    )
    total = F.col("awaiting_approval") + F.col("awaiting_carrier") + F.col("in_transit")
    return counts.select("day", total.alias("open_orders"), *STEPS)
