"""Day arguments, day selection and the ``ingestion_date`` stamp.

A day is the unit of reading, replacing and rerunning. Days are validated
into ``datetime.date`` before anything touches data.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.timestamps import day_text, parse_time

DAY_COLUMN = "ingestion_date"
_DAY_ARG = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def parse_day(value: str | dt.date) -> dt.date:
    """Validate a ``yyyy-MM-dd`` day argument; raise ``ValueError`` for anything else."""
    if isinstance(value, dt.datetime):
        raise ValueError(f"expected a day, not a time: {value!r}")
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str) or not _DAY_ARG.match(value):
        raise ValueError(f"invalid day argument {value!r}; expected yyyy-MM-dd")
    try:
        return dt.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"invalid day argument {value!r}: {exc}") from None


def day_range(start: str | dt.date, end: str | dt.date | None = None) -> tuple[dt.date, dt.date]:
    """Validated inclusive range; ``end`` defaults to ``start``."""
    s = parse_day(start)
    e = parse_day(end) if end is not None else s
    if e < s:
        raise ValueError(f"range end {e} is before its start {s}")
    return s, e


def days_between(start: dt.date, end: dt.date) -> list[str]:
    """Every day of an inclusive range as ``yyyy-MM-dd`` text (a calendar, not data)."""
    return [(start + dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]


def filter_days(
    df: DataFrame,
    ts_col: str,
    start: str | dt.date,
    end: str | dt.date | None = None,
    days: Iterable[str] | None = None,
) -> DataFrame:
    """Rows whose text time ``ts_col`` parses to a time on a day from ``start`` to ``end``.

    Two predicates are applied. The first is a superset on the bare text
    column that the source can evaluate itself (Parquet row-group statistics,
    a JDBC ``WHERE``): zero-padded ISO text of a day in range sorts between
    the start day and the day after the end, and any text with leading blanks
    sorts before ``'0'``. The second is the exact check on the parsed time.
    ``days`` narrows the range to a set of days (a resumed backfill).
    """
    s, e = day_range(start, end)
    after = (e + dt.timedelta(days=1)).isoformat()
    raw = F.col(ts_col)
    superset = ((raw >= F.lit(s.isoformat())) & (raw < F.lit(after))) | (raw < F.lit("0"))
    parsed = parse_time(raw)
    exact = (parsed >= F.lit(s.isoformat()).cast("timestamp_ntz")) & (parsed < F.lit(after).cast("timestamp_ntz"))
    out = df.where(superset).where(exact)
    if days is not None:
        out = out.where(day_text(parsed).isin(sorted(set(days))))
    return out


def stamp_ingestion_date(df: DataFrame, ts_col: str = "order_purchase_timestamp") -> DataFrame:
    """Append ``ingestion_date``: the purchase day of ``ts_col`` as ``yyyy-MM-dd`` text."""
    return df.withColumn(DAY_COLUMN, day_text(parse_time(ts_col)))


def drop_null_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL (empty strings are kept)."""
    cond: Column | None = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def day_in(col: str | Column, days: Sequence[str]) -> Column:
    """Membership of a partition column in a set of values.

    For a set of days it is a range check (plus ``isin`` when the days are not
    contiguous), which Parquet and partition pruning evaluate cheaply.
    """
    c = F.col(col) if isinstance(col, str) else col
    ds = sorted(set(days))
    if not ds:
        return F.lit(False)
    try:
        first, last = parse_day(ds[0]), parse_day(ds[-1])
    except ValueError:
        return c.isin(ds)
    if len(ds) == (last - first).days + 1:
        return c.between(ds[0], ds[-1])
    return c.between(ds[0], ds[-1]) & c.isin(ds)


def calendar(df: DataFrame, day_col: str = DAY_COLUMN, name: str = "day") -> DataFrame:
    """Every calendar day from the smallest to the largest ``day_col`` (text), one row each.

    The span is found by one global aggregate; the day list is a sequence
    exploded from that single row, so its size is the span length in days.
    """
    span = df.agg(F.min(day_col).alias("lo"), F.max(day_col).alias("hi")).where(F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"), F.expr("INTERVAL 1 DAY"))).alias("_d"))
    return days.select(F.col("_d").cast("string").alias(name))


def nonempty_days(df: DataFrame, day_col: str = DAY_COLUMN) -> DataFrame:
    """The days that have at least one row: the days a stage may replace (an empty day writes nothing)."""
    return df.select(day_col).distinct()
