"""Keep bad order rows apart and cleanse the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.plans.cleansing import quarantine_orders
from orderlake.plans.layers import bronze_all_days, silver_orders
from orderlake.sources.lake import lake_layout, partitioned_write


def quarantine_path(lake: str) -> str:
    return f"{lake.rstrip('/')}/quarantine/orders"


def cleanse_fit_orders(raw: DataFrame, lake: str) -> DataFrame:
    """Store the rows that fail a check with their reason, and silver made of the others.

    Both are replaced whole, so a second run gives the same tables. Returns every row with its reason.
    """
    tagged = quarantine_orders(raw)
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path(lake))
    fit = tagged.where(F.col("reason").isNull()).drop("reason")
    partitioned_write(silver_orders(bronze_all_days(fit)), lake_layout(lake)["silver"], mode="overwrite")
    return tagged
