"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def round_half_away(c: Column, scale: int = 2) -> Column:
    """Round once to ``scale`` decimals, halves away from zero (Spark ``round``, not ``bround``)."""
    return F.round(c, scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees; NULL if any is NULL."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlng = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def money_sum(c: Column | str) -> Column:
    """Sum of money amounts, exact and independent of row order and partitioning.

    Doubles are summed as ``DECIMAL(38,10)`` and the total cast back, so equal
    totals compare equal (ranks and ties stay stable) whatever the plan.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast("decimal(38,10)")).cast("double")


def round_metric(c: Column, scale: int = 2) -> Column:
    """Round a reported metric once, halves away from zero."""
    return round_half_away(c, scale)
