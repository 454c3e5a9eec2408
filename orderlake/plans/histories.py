"""Stored histories: buyers' addresses and orders' statuses over time.

The address history is kept between runs. It is partitioned by the month in which a version starts,
so that a daily run closes and adds versions by rewriting only the months that hold them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.timestamps import day_text
from orderlake.operators.days import day_in
from orderlake.operators.history import value_versions
from orderlake.plans.customers import customer_address_history
from orderlake.plans.layers import first_day_orders
from orderlake.sources.lake import LakeTable, partitioned_write, replace_partitions, stored_days, table_exists, table_scan

MONTH_COLUMN = "start_month"
BUYER = "customer_unique_id"


def address_table(path: str) -> LakeTable:
    return LakeTable(path, partition_col=MONTH_COLUMN)


def merge_address_history(purchases: DataFrame, path: str, days: Sequence[str] | None = None) -> list[str]:
    """Bring the history stored at ``path`` up to date with the purchases of ``days`` (default: all).

    ``purchases`` holds all purchases known so far. The versions of buyers who bought on ``days`` are
    worked out again from all their purchases, so a purchase that arrives late ends up in its place.
    Only months in which a version differs from the stored one are written; they are returned.
    A repeated run writes nothing.
    """
    spark, table = purchases.sparkSession, address_table(path)
    first = not table_exists(spark, table)
    if first or days is None:
        buyers, named = None, purchases
    else:
        bought = purchases.where(day_in(day_text("order_purchase_timestamp"), days))
        buyers = bought.select(BUYER).distinct().checkpoint()
        named = purchases.join(buyers, BUYER, "left_semi")
    fresh = customer_address_history(named).withColumn(MONTH_COLUMN, F.date_format("valid_from", "yyyy-MM"))
    if first:
        partitioned_write(fresh, table, mode="append")
        return stored_days(spark, table)
    fresh = fresh.checkpoint()
    stored = table_scan(spark, table).select(*fresh.columns)
    known = stored if buyers is None else stored.join(buyers, BUYER, "left_semi").select(*fresh.columns)
    differing = fresh.subtract(known).unionByName(known.subtract(fresh))
    months = sorted(r[0] for r in differing.select(MONTH_COLUMN).distinct().collect())
    if months:
        merged = fresh.where(F.col(MONTH_COLUMN).isin(months))
        if buyers is not None:
            others = stored.where(F.col(MONTH_COLUMN).isin(months)).join(buyers, BUYER, "left_anti")
            merged = merged.unionByName(others.select(*fresh.columns))
        # The months are read before they are replaced.
        replace_partitions(merged.checkpoint(), table, months, clear_missing=True)
    return months


def order_status_history(silver: DataFrame, changes: DataFrame) -> DataFrame:
    """Every status an order has had, starting with that in silver, and when it held.

    When the first status began is unknown, so its ``valid_from`` is NULL. Of several changes of an
    order at one time, the status that sorts first counts, as when changes are merged into silver.
    Changes of unknown orders are left out.
    """
    orders = first_day_orders(silver).select("order_id", "order_status")
    sent = changes.where(F.col("order_status").isNotNull()).groupBy("order_id", "changed_at")
    later = sent.agg(F.min("order_status").alias("order_status")).join(orders, "order_id", "left_semi")
    began = orders.withColumn("changed_at", F.lit(None).cast("timestamp_ntz"))
    return value_versions(began.unionByName(later), "order_id", "order_status", ["changed_at"])
