"""Keep one row per key, chosen by a fixed order.

The survivor of each group is found with ``min`` over a struct of sort keys,
a plain hash/sort aggregate. Spark combines it map-side before the shuffle,
so a hot key (one id holding a third of all rows, or all NULL ids of a day)
sends at most one partial row per input partition through the shuffle and
never gathers its whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ORDERABLE_DESC = (T.NumericType, T.TimestampNTZType, T.TimestampType, T.DateType, T.BooleanType)


def _descending_key(df: DataFrame, name: str) -> Column:
    """A value that sorts ascending in the reverse order of column ``name``."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.TimestampNTZType):
        return -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
    if isinstance(dtype, T.TimestampType):
        return -F.unix_micros(c)
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, T.BooleanType):
        return ~c
    if isinstance(dtype, T.NumericType):
        return -c
    raise TypeError(f"descending order is not supported for column {name} of type {dtype}")


def sort_key(df: DataFrame, order: Sequence[str], descending: Sequence[str] = ()) -> Column:
    """Struct that compares like ORDER BY ``order`` with NULLs last in every position.

    Each position is ``(is_null, value)`` so a NULL sorts after any value; columns
    named in ``descending`` are negated first.
    """
    parts = []
    for i, name in enumerate(order):
        value = _descending_key(df, name) if name in descending else F.col(name)
        parts.append(F.struct(F.col(name).isNull().alias("n"), value.alias("v")).alias(f"k{i}"))
    return F.struct(*parts)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] | None = None,
    descending: Sequence[str] = (),
) -> DataFrame:
    """One row per distinct ``keys`` value (NULL keys form one group), the row sorting first.

    ``order`` defaults to every non-key column in table order, so exact repeats
    collapse and the survivor does not depend on input order or partitioning.
    Strings compare by code point (Spark's binary UTF-8 order). Values that are part of the sort key
    are read back from it, so each is shuffled once.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = list(order) if order is not None else rest
    found = {c: f"_best.k.k{i}.v" for i, c in enumerate(order) if c not in descending}
    carried = [c for c in rest if c not in found]
    found |= {c: f"_best.row.{c}" for c in carried}
    row = [F.struct(*carried).alias("row")] if carried else []
    best = F.min(F.struct(sort_key(df, order, descending).alias("k"), *row))
    picked = df.groupBy(*keys).agg(best.alias("_best"))
    return picked.select(*[F.col(c) if c in keys else F.col(found[c]).alias(c) for c in df.columns])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats collapse to one row (NULLs compare equal); partial aggregation map-side."""
    return df.distinct()


def dedup_by_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[str] | None = None) -> DataFrame:
    """One whole row per key. ``prefer`` orders the candidates (NULLs last); by default every
    other column in table order, which makes the choice repeatable."""
    return keep_first(df, keys, order=prefer)
