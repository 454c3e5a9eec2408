"""Histories of a value that changes over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.ranking import ordered_positions


def value_versions(rows: DataFrame, key: str, value: str, order: Sequence[str]) -> DataFrame:
    """One row per stretch of equal ``value`` within each ``key``, going by ``order``.

    ``order`` starts with the time that dates a version and must order the rows of a key totally;
    ``value`` is never NULL. A version is valid from its first row until the next version starts
    (NULL for the last). A value that returns gets a new version. Both passes split a key with very
    many rows across tasks.
    """
    order, time = list(order), order[0]
    marked = ordered_positions(rows.select(key, value, *order), [key], order, [value])
    starts = marked.where((F.col("_pos") == 1) | (F.col(f"prev_{value}") != F.col(value))).select(key, value, *order)
    versions = ordered_positions(starts, [key], order, [time])
    return versions.select(
        key,
        F.col("_pos").cast("int").alias("version"),
        value,
        F.col(time).alias("valid_from"),
        F.col(f"next_{time}").alias("valid_to"),
        F.col(f"next_{time}").isNull().alias("is_current"),
    )
