"""Parsing of the text lifecycle times and calendar arithmetic on them.

The source delivers every time as text. A text is a valid time when, after
trimming surrounding blanks, it is a real calendar date ``yyyy-MM-dd``,
optionally followed by a space or ``T`` and ``HH:mm:ss`` with an optional
fraction. Anything else (empty text, ``dd/MM/yyyy``, 30 February, a zero date)
is NULL. Results are ``timestamp_ntz``: wall-clock times with no zone, so no
session time-zone setting can shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted layout: date, optionally a space or 'T' and a time with an optional fraction.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: Column | str) -> Column:
    """Text to ``timestamp_ntz`` under the layout rule above; NULL when it does not parse.

    The layout check is a regular expression, and ``try_cast`` rejects dates
    that do not exist (30 February, month 00), so no value raises under ANSI mode.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(TIME_TEXT_PATTERN), t.try_cast("timestamp_ntz"))


def parses(c: Column | str) -> Column:
    """True when a non-NULL text parses under the layout rule."""
    return parse_time(c).isNotNull()


def day_text(ts: Column | str) -> Column:
    """The calendar day of a ``timestamp_ntz`` as ``yyyy-MM-dd`` text."""
    return F.to_date(_col(ts)).cast("string")


def month_text(ts: Column | str) -> Column:
    """The calendar month of a ``timestamp_ntz`` as ``yyyy-MM`` text."""
    return F.substring(day_text(ts), 1, 7)


def calendar_days_between(end: Column | str, start: Column | str) -> Column:
    """Signed count of date boundaries from ``start`` to ``end`` (23:59 to 00:01 is 1)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def delivery_days(
    delivered: Column | str = "order_delivered_customer_date",
    purchased: Column | str = "order_purchase_timestamp",
) -> Column:
    """Calendar days from purchase to customer delivery; negatives kept, NULL if either is NULL."""
    return calendar_days_between(delivered, purchased)


def hours_between(end: Column | str, start: Column | str) -> Column:
    """``end - start`` in hours as a double, fractions of a second and negatives kept."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / F.lit(3.6e9)
