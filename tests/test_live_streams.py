"""Streams over orders, their changes and reviews, with late, tied and repeated rows and a restart between all batches.

All rows are made up.
"""

import datetime as dt
import glob
import os
from collections import defaultdict

from helpers import assert_same_rows
from orderlake.operators.dedup import distinct_rows
from orderlake.plans.changes import apply_order_changes, winning_changes
from orderlake.plans.layers import bronze_all_days, gold_daily_summary, silver_orders
from orderlake.schemas import SOURCE_SCHEMAS
from orderlake.sources.lake import LakeTable, lake_layout, table_scan
from orderlake.streaming import orders as so
from orderlake.streaming.alerts import read_late_alerts, sent_alerts, start_late_delivery_alerts
from orderlake.streaming.live import start_live_layers
from orderlake.streaming.sinks import kept_on_disk, upsert_partitions


def _arrive(spark, folder, table, rows):
    """Add ``rows``, dictionaries of the columns that matter, to the files that a stream reads."""
    schema = SOURCE_SCHEMAS[table]
    spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder, table):
    return spark.readStream.schema(SOURCE_SCHEMAS[table]).parquet(folder)


def _change(order, hour, status="delivered", delivered="2017-03-09"):
    return {"order_id": order, "changed_at": dt.datetime(2017, 3, 1, hour), "order_status": status, "order_delivered_customer_date": delivered}


def _order(order, day, status="created", estimate="2017-03-05"):
    return {"order_id": order, "customer_id": "c", "order_status": status, "order_purchase_timestamp": f"{day} 10:00:00", "order_estimated_delivery_date": estimate}


def test_each_order_alerts_once_even_when_it_is_extracted_later(spark, tmp_dir):
    feed, placed, out = f"{tmp_dir}/feed", f"{tmp_dir}/placed", f"{tmp_dir}/alerts"
    known = [("a", dt.datetime(2017, 3, 5)), ("b", None), ("d", dt.datetime(2017, 3, 9))]
    _arrive(spark, placed, "shop_orders", [_order("a", "2017-02-01")])

    def run():
        def orders():
            return spark.createDataFrame(known, "order_id string, order_estimated_delivery_date timestamp_ntz")

        streams = _stream(spark, feed, "order_changes"), _stream(spark, placed, "shop_orders")
        start_late_delivery_alerts(streams[0], orders, out, f"{tmp_dir}/ckpt", new_orders=streams[1]).awaitTermination()
        new = sorted(r["order_id"] for r in sent_alerts(spark, out).where("is_new").collect())
        return new, sorted((r[0], r[1].hour, r[2]) for r in read_late_alerts(spark, out).collect())

    _arrive(spark, feed, "order_changes", [_change("a", 5), _change("a", 5, delivered="2017-03-08"), _change("b", 5), _change("c", 5), _change("d", 5), _change("a", 1, status=None)])
    assert run() == (["a"], [("a", 5, 4)])
    # A later change and a repeated one add nothing; an older one only corrects the time.
    _arrive(spark, feed, "order_changes", [_change("a", 7), _change("a", 5)])
    assert run() == (["a"], [("a", 5, 4)])
    _arrive(spark, feed, "order_changes", [_change("a", 3, delivered="2017-03-07")])
    assert run() == (["a"], [("a", 3, 2)])
    # The unknown order is extracted at last; no further change reports it.
    known.append(("c", dt.datetime(2017, 3, 8)))
    _arrive(spark, placed, "shop_orders", [_order("c", "2017-02-01")])
    assert run() == (["a", "c"], [("a", 3, 2), ("c", 5, 1)])


def test_live_layers_equal_the_daily_run_with_merged_changes(spark, tmp_dir):
    placed, changed, lake = f"{tmp_dir}/placed", f"{tmp_dir}/changed", f"{tmp_dir}/lake"
    steps = [
        ([], [_change("b", 4), _change("never", 4)]),
        ([_order("a", "2017-02-01"), _order("a", "2017-02-01"), _order("bad", "soon")], [_change("a", 5, "shipped", None)]),
        # An older change and a better copy arrive late; the order that was changed first arrives at last.
        ([_order("b", "2017-02-02"), _order("a", "2017-02-01", "approved")], [_change("a", 2, "invoiced", None), _change("b", 4, "canceled")]),
        ([_order("e", "2017-02-01", None), _order(None, "2017-02-03")], [_change("e", 1)]),
    ]
    orders, changes = [], []
    _arrive(spark, placed, "shop_orders", [])
    for some_orders, some_changes in steps:
        orders, changes = orders + some_orders, changes + some_changes
        _arrive(spark, placed, "shop_orders", some_orders)
        _arrive(spark, changed, "order_changes", some_changes)
        start_live_layers(_stream(spark, placed, "shop_orders"), _stream(spark, changed, "order_changes"), lake, f"{tmp_dir}/ckpt").awaitTermination()
    _arrive(spark, f"{tmp_dir}/all", "shop_orders", orders)
    _arrive(spark, f"{tmp_dir}/sent", "order_changes", changes)
    bronze = bronze_all_days(spark.read.parquet(f"{tmp_dir}/all"))
    silver = apply_order_changes(silver_orders(bronze), winning_changes(spark.read.parquet(f"{tmp_dir}/sent")))
    for layer, want in {"bronze": bronze, "silver": silver, "gold": gold_daily_summary(silver)}.items():
        got = table_scan(spark, lake_layout(lake)[layer]).select(*want.columns)
        assert_same_rows(got.collect(), want.collect())


def test_current_status_follows_the_newest_change(spark, tmp_dir):
    feed, out = f"{tmp_dir}/feed", f"{tmp_dir}/status"
    batches = [[_change("a", 5, "shipped"), _change("b", 5, "shipped")], [_change("a", 3, "created"), _change("b", 5, "delivered")], [_change("a", 9, None), _change("b", 6, "canceled", "never")]]
    for rows in batches:
        _arrive(spark, feed, "order_changes", rows)
        so.start_order_status_current(_stream(spark, feed, "order_changes"), out, f"{tmp_dir}/ckpt").awaitTermination()
    got = sorted((r["order_id"], r["order_status"], r["changed_at"].hour, r["order_delivered_customer_date"]) for r in so.read_order_status_current(spark, out).collect())
    assert got == [("a", "shipped", 5, dt.datetime(2017, 3, 9)), ("b", "canceled", 6, None)]
    assert not os.path.exists(f"{tmp_dir}/ckpt/state")  # the table alone holds what earlier batches found


def test_hourly_counts_take_each_order_once(spark, tmp_dir):
    feed, out, hours = f"{tmp_dir}/feed", f"{tmp_dir}/hours", defaultdict(set)
    for names in ("ab", "bc", "a"):
        rows = [{"order_id": n, "order_purchase_timestamp": f"2017-02-01 1{k}:59:59"} for k, n in enumerate(names)] + [{"order_id": "z", "order_purchase_timestamp": "?"}]
        for k, n in enumerate(names):
            hours[10 + k].add(n)
        _arrive(spark, feed, "shop_orders", rows)
        so.start_hourly_order_counts(_stream(spark, feed, "shop_orders"), out, f"{tmp_dir}/ckpt").awaitTermination()
    got = {r["window_start"].hour: r["orders"] for r in so.read_hourly_counts(spark, out).collect()}
    assert got == {h: len(found) for h, found in hours.items()}
    assert not os.path.exists(f"{tmp_dir}/ckpt/state")


def test_review_scores_ignore_copies(spark, tmp_dir):
    feed, out = f"{tmp_dir}/feed", f"{tmp_dir}/scores"
    for scores in ({"r1": 5, "r2": 2}, {"r1": 5, "r3": None}, {"r4": 1}):
        rows = [{"review_id": k, "order_id": "o", "review_score": v, "review_creation_date": "2017-02-01"} for k, v in scores.items()]
        _arrive(spark, feed, "order_reviews", rows)
        so.start_review_scores_daily(_stream(spark, feed, "order_reviews"), out, f"{tmp_dir}/ckpt").awaitTermination()
    assert [tuple(r) for r in so.read_review_scores_daily(spark, out).collect()] == [("2017-02-01", 3, 8 / 3)]


def test_review_scores_keep_the_days_of_a_month_in_one_file(spark, tmp_dir):
    feed, out = f"{tmp_dir}/feed", f"{tmp_dir}/scores"
    batches = [
        [("r1", "o", 5, "2017-02-01"), ("r2", "o", 2, "2017-02-02 10:00:00"), ("r3", "o", 3, "2017-03-01"), (None, None, 1, "2017-02-03")],
        # A late review of a stored day, a new day of a stored month, copies, and rows without a readable day.
        [("r4", "o", 4, "2017-02-01"), ("r5", "o", 1, "2017-02-28"), ("r1", "o", 5, "2017-02-01"), (None, None, 1, "2017-02-03"), ("r6", "o", 1, "soon"), ("r7", "o", 1, None)],
    ]
    for rows in batches:
        names = ("review_id", "order_id", "review_score", "review_creation_date")
        _arrive(spark, feed, "order_reviews", [dict(zip(names, row)) for row in rows])
        so.start_review_scores_daily(_stream(spark, feed, "order_reviews"), out, f"{tmp_dir}/ckpt").awaitTermination()
    got = sorted(tuple(r) for r in so.read_review_scores_daily(spark, out).collect())
    assert got == [("2017-02-01", 2, 4.5), ("2017-02-02", 1, 2.0), ("2017-02-03", 1, 1.0), ("2017-02-28", 1, 1.0), ("2017-03-01", 1, 3.0)]
    assert len(glob.glob(f"{out}/*/part-*")) == 2


def test_an_upsert_computes_a_kept_batch_once(spark, tmp_dir):
    computed = spark.sparkContext.accumulator(0)
    rows = spark.sparkContext.parallelize([("a", "x"), ("b", "x"), ("c", "y")]).map(lambda row: computed.add(1) or row)
    with kept_on_disk(spark.createDataFrame(rows, "name string, bucket string")) as batch:
        upsert_partitions(batch, LakeTable(f"{tmp_dir}/names", partition_col="bucket"), distinct_rows)
    assert computed.value == 3
