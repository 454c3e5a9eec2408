"""Histories that are stored and kept up to date."""

import datetime as dt
import glob
import os

from orderlake.plans.histories import MONTH_COLUMN, address_table, merge_address_history, order_status_history
from orderlake.sources.lake import table_scan

PURCHASES = "customer_unique_id string, customer_zip_code_prefix string, order_purchase_timestamp timestamp_ntz, order_id string"


def _purchases(spark, *rows):
    """Made-up purchases (buyer, prefix, day, order id)."""
    rows = [(b, p, dt.datetime.fromisoformat(day), o) for b, p, day, o in rows]
    return spark.createDataFrame(rows, PURCHASES)


def _stored(spark, path):
    rows = table_scan(spark, address_table(path)).drop(MONTH_COLUMN).collect()
    return sorted((r[0], r[1], r[2], f"{r[3]:%m-%d}", r[4] and f"{r[4]:%m-%d}", r[5]) for r in rows)


def _files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/*/*.parquet")}


def test_new_purchases_only_close_and_add_versions(spark, tmp_dir):
    path = f"{tmp_dir}/history"
    first = [("ann", "01", "2017-01-05", "o1"), ("bob", "07", "2017-02-01", "o2"), ("ann", "01", "2017-02-09", "o3"), ("cy", None, "2017-02-09", "o4")]
    merge_address_history(_purchases(spark, *first), path)
    assert _stored(spark, path) == [("ann", 1, "01", "01-05", None, True), ("bob", 1, "07", "02-01", None, True)]
    before = _files(path)

    second = [*first, ("ann", "02", "2017-03-03", "o5"), ("dee", "09", "2017-03-03", "o6")]
    day = ["2017-03-03"]
    assert merge_address_history(_purchases(spark, *second), path, day) == ["2017-01", "2017-03"]
    want = [("ann", 1, "01", "01-05", "03-03", False), ("ann", 2, "02", "03-03", None, True), ("bob", 1, "07", "02-01", None, True), ("dee", 1, "09", "03-03", None, True)]
    assert _stored(spark, path) == want
    untouched = {f: t for f, t in before.items() if "2017-02" in f}
    assert untouched and untouched.items() <= _files(path).items()

    stored = _files(path)
    assert merge_address_history(_purchases(spark, *second), path, day) == []
    assert merge_address_history(_purchases(spark, *second), path) == []
    assert _files(path) == stored


def test_a_late_purchase_ends_up_in_its_place(spark, tmp_dir):
    path = f"{tmp_dir}/history"
    known = [("ann", "01", "2017-01-05", "o1"), ("ann", "01", "2017-03-05", "o2"), ("ann", "02", "2017-04-01", "o3")]
    merge_address_history(_purchases(spark, *known), path)
    merge_address_history(_purchases(spark, *known, ("ann", "02", "2017-02-01", "o0")), path, ["2017-02-01"])
    assert [r[1:5] for r in _stored(spark, path)] == [(1, "01", "01-05", "02-01"), (2, "02", "02-01", "03-05"), (3, "01", "03-05", "04-01"), (4, "02", "04-01", None)]


def test_status_history_skips_repeats_and_unknown_orders(spark):
    silver = spark.createDataFrame([("a", "created", "2017-01-02"), ("a", "later copy", "2017-01-03"), ("b", "shipped", "2017-01-02"), (None, "x", "2017-01-02")], "order_id string, order_status string, ingestion_date string")
    hours = [("a", 1, "created"), ("a", 2, "shipped"), ("a", 2, "invoiced"), ("a", 3, None), ("a", 4, "invoiced"), ("a", 5, "created"), ("a", 5, "created"), ("c", 1, "lost")]
    rows = [(o, dt.datetime(2017, 2, 1, h), s) for o, h, s in hours]
    changes = spark.createDataFrame(rows, "order_id string, changed_at timestamp_ntz, order_status string")
    found = order_status_history(silver, changes).collect()
    got = sorted((r[0], r[1], r[2], r[3] and r[3].hour, r[4] and r[4].hour, r[5]) for r in found)
    assert got == [("a", 1, "created", None, 2, False), ("a", 2, "invoiced", 2, 5, False), ("a", 3, "created", 5, None, True), ("b", 1, "shipped", None, None, True)]
