"""Grouped metrics, pivots and top-k selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.numeric import round_half_away
from orderlake.functions.timestamps import delivery_days


def count_orders(id_col: str = "order_id") -> Column:
    """Orders of a group: non-NULL ids, so a group can count 0."""
    return F.count(id_col)


def mean_delivery_days(days: Column | None = None, scale: int = 2) -> Column:
    """Mean of non-NULL delivery days, rounded once, halves away from zero; NULL when none."""
    return round_half_away(F.avg(days if days is not None else delivery_days()), scale)


def status_summary(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """``total_orders`` and ``avg_delivery_days`` per group, both in one aggregate."""
    return df.groupBy(*by).agg(
        count_orders().cast("bigint").alias("total_orders"),
        mean_delivery_days().cast("double").alias("avg_delivery_days"),
    )


def pivot_columns(
    df: DataFrame, row_key: str, pivot_col: str, values: Sequence[str], value_col: str
) -> DataFrame:
    """One row per ``row_key`` and one double column per listed value (NULL when absent).

    Written as conditional aggregates rather than ``pivot`` so that values
    differing only in case stay distinct columns and unlisted values still
    yield their row with every column NULL.
    """
    aggs = [
        F.max(F.when(F.col(pivot_col) == F.lit(v), F.col(value_col))).cast("double").alias(v) for v in values
    ]
    return df.groupBy(row_key).agg(*aggs)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k (no gaps, ties broken by ``order``) within each group.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most k rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top k by ``order`` with ranks 1..k: a take-ordered, not a full sort."""
    limited = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return limited.withColumn(rank_col, F.row_number().over(w).cast("int"))
