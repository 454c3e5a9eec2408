"""Merging the feed of later order updates into silver, and what it changes.

The winning change of an order has the greatest ``changed_at``; ties go to
the change sorting first by status, then the two delivery texts, NULLs last.
Changes without a status are ignored. The winner is picked with the same
map-side-combined ``min`` as every other deduplication, so an order with
very many changes never gathers them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.timestamps import parse_time
from orderlake.operators.days import DAY_COLUMN
from orderlake.operators.dedup import keep_first

CHANGED_COLUMNS = ("order_status", "order_delivered_carrier_date", "order_delivered_customer_date")


def newest_changes(changes: DataFrame) -> DataFrame:
    """One change per order as it was sent: the newest, ties broken by the changed values."""
    c = changes.where(F.col("order_status").isNotNull()).select("order_id", "changed_at", *CHANGED_COLUMNS)
    return keep_first(c, ["order_id"], order=["changed_at", *CHANGED_COLUMNS], descending=["changed_at"])


def winning_changes(changes: DataFrame) -> DataFrame:
    """The newest change of each order with its delivery texts parsed."""
    return newest_changes(changes).select(
        "order_id",
        "order_status",
        parse_time("order_delivered_carrier_date").alias("order_delivered_carrier_date"),
        parse_time("order_delivered_customer_date").alias("order_delivered_customer_date"),
        "changed_at",
    )


def apply_order_changes(silver: DataFrame, winners: DataFrame) -> DataFrame:
    """Silver rows with status and delivery times taken from their order's winning change.

    Changes for ids absent from silver add no row; applying the feed twice
    gives the same rows.
    """
    w = winners.select(
        "order_id",
        F.lit(True).alias("_changed"),
        *[F.col(c).alias(f"_new_{c}") for c in CHANGED_COLUMNS],
    )
    j = silver.join(w, "order_id", "left")
    replaced = {c: F.when(F.col("_changed"), F.col(f"_new_{c}")).otherwise(F.col(c)) for c in CHANGED_COLUMNS}
    return j.withColumns(replaced).select(*silver.columns)


def changed_days(silver: DataFrame, winners: DataFrame) -> DataFrame:
    """Purchase days holding at least one silver row whose order has a winning change."""
    return silver.join(winners.select("order_id"), "order_id", "left_semi").select(DAY_COLUMN).distinct()


def status_transitions(silver: DataFrame, winners: DataFrame) -> DataFrame:
    """Silver rows per (silver status, winning change status) pair."""
    s = silver.where(F.col("order_id").isNotNull()).select("order_id", F.col("order_status").alias("from_status"))
    w = winners.select("order_id", F.col("order_status").alias("to_status"))
    return s.join(w, "order_id", "inner").groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders")
    )
