"""Shared test helpers: row comparison and DuckDB views over a folder of tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "shop_orders customers order_items order_payments order_reviews order_changes products sellers "
    "geolocation category_names"
).split()


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_rows(rows):
    return [tuple(norm(v) for v in r) for r in rows]


def _key(r):
    return tuple((x is None, str(type(x)), str(round(x, 6) if isinstance(x, float) else x)) for x in r)


def _close(a, b):
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(a)))
    return a == b


def assert_same_rows(got, want, ordered=False):
    a, b = as_rows(got), as_rows(want)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} expected"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
        if Counter(a) == Counter(b):
            return
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb) and all(_close(x, y) for x, y in zip(ra, rb)), f"{ra} != {rb}"
