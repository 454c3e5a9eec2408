"""The time parse rule against an independent statement of it in plain Python."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.functions import parse_time

_RULE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?)?")


def expected(text):
    if text is None:
        return None
    m = _RULE.fullmatch(text.strip(" "))
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                           int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


def two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


# Texts near the accepted layout: odd months, days, hours, separators, blanks and fractions.
near = st.builds(
    lambda pad1, y, mo, d, sep, h, mi, s, frac, pad2: f"{pad1}{y:04d}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{pad2}"
    if sep is not None else f"{pad1}{y:04d}-{mo}-{d}{pad2}",
    st.sampled_from(["", " ", "  ", "\t"]),
    st.integers(1, 2100),
    two(0, 13),
    two(0, 32),
    st.sampled_from([" ", "T", "t", "  ", "/", None]),
    two(0, 25),
    two(0, 61),
    two(0, 61),
    st.sampled_from(["", ".5", ".123456", ".", "Z", "+03:00"]),
    st.sampled_from(["", " ", "\n"]),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(near, st.text(max_size=25), st.none()), min_size=20, max_size=60))
def test_parse_rule_matches_its_statement(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_time("t")).collect()]
    assert got == [expected(t) for t in texts]
