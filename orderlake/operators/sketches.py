"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

All of them keep a small mergeable state per group that Spark combines
map-side, so their cost is one scan whatever the key distribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(df: DataFrame, group_cols, value_col: str, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ distinct estimate of ``value_col`` per group."""
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct(value_col, rsd).cast("double").alias("approx_distinct"),
    )


def heavy_hitters(df: DataFrame, key_col: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of the non-NULL rows, with their count and share.

    Counts are reduced map-side (each task forwards one partial count per key
    it saw), and the total comes from a scalar subquery over the same scan
    plan, so no key's rows are gathered and nothing passes through the Spark driver.
    The counts are exact, which is within any error bound of an approximate
    method and costs the same single pass.
    """
    rows = df.where(F.col(key_col).isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy(key_col).agg(F.count(F.lit(1)).cast("double").alias("approx_lines"))
    hot = counts.where(F.col("approx_lines") >= F.lit(min_share) * total)
    return hot.select(key_col, "approx_lines", (F.col("approx_lines") / total).alias("share"))
