"""Star schema, backlog, volume alerts and the run over all tables, on hand-made or odd rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from orderlake.jobs import Inputs
from orderlake.plans import backlog, full_silver, layers, star_schema, timeseries
from orderlake.schemas import GOLD_SCHEMA, SILVER_SCHEMA, SOURCE_SCHEMAS


def test_open_orders_match_brute_force(spark):
    rng = random.Random(21)
    start = dt.datetime(2018, 1, 1)

    def time(chance=0.7):
        return start + dt.timedelta(hours=rng.randrange(24 * 25)) if rng.random() < chance else None

    rows = []
    for i in range(400):
        # No purchases between the 6th and the 15th.
        bought = start + dt.timedelta(hours=rng.choice([rng.randrange(120), 360 + rng.randrange(120)]))
        status = rng.choice(["delivered", "Delivered ", "shipped", "created", "canceled", " UNAVAILABLE", ""])
        rows.append((str(i), "c", status, bought, time(), time(), time(), time(), bought.date().isoformat()))
    got = backlog.open_orders_daily(spark.createDataFrame(rows, SILVER_SCHEMA)).collect()

    kept = []
    for _, _, status, bought, approved, shipped, done, promised, _ in rows:
        status = status.strip().lower()
        if status not in ("canceled", "unavailable") and not (status == "delivered" and done is None):
            kept.append((bought, approved, shipped, done, promised))
    want, day = [], min(k[0] for k in kept).date()
    while day <= max(k[0] for k in kept).date():
        midnight, count = dt.datetime.combine(day + dt.timedelta(days=1), dt.time()), dict.fromkeys(backlog.STEPS, 0)
        for bought, approved, shipped, done, promised in kept:
            if bought < midnight and not (done and done < midnight):
                before = [bool(t and t < midnight) for t in (shipped, approved)]
                count["in_transit" if before[0] else "awaiting_carrier" if before[1] else "awaiting_approval"] += 1
                count["overdue"] += bool(promised and promised.date() <= day)
        want.append((day.isoformat(), sum(count.values()) - count["overdue"], *count.values()))
        day += dt.timedelta(days=1)
    assert sorted(map(tuple, got)) == want and len(want) > 15
    assert backlog.open_orders_daily(spark.createDataFrame([], SILVER_SCHEMA)).count() == 0


def test_every_line_joins_one_member_of_each_dimension(spark, data_root):
    i = Inputs(spark, f"{data_root}/odd")
    orders = layers.first_day_orders(i.silver)
    facts = star_schema.sales_facts(orders, i.items, i.customers, i.products, i.sellers)
    lines = i.items.join(orders, "order_id", "left_semi").count()
    joined = facts.join(star_schema.date_dimension(orders), "ingestion_date")
    for members, key in ((i.customers, "customer_id"), (i.products, "product_id"), (i.sellers, "seller_id")):
        joined = joined.join(star_schema.with_unknown(members, key), key)
    assert lines == facts.count() == joined.count() > 0
    assert facts.where("product_id = 'unknown'").count() > 0


def test_unusual_days_are_told_from_stored_counts(spark):
    start = dt.date(2018, 1, 1)
    rows = [((start + dt.timedelta(days=i)).isoformat(), "delivered", 10, None) for i in range(40) if i != 30]
    rows += [(rows[35][0], "shipped", 15, None), (rows[5][0], "shipped", 500, None)]
    found = {r.day: r for r in timeseries.order_volume_alerts(spark.createDataFrame(rows, GOLD_SCHEMA)).collect()}
    assert len(found) == 40 and all((r.usual_orders is None) == (i < 28) for i, r in enumerate(sorted(found.values())))
    assert (found["2018-01-31"].orders, found["2018-01-31"].alert) == (0, "low")
    assert found["2018-02-06"].alert == "high" and found["2018-01-06"].alert is None


def test_a_second_run_over_all_tables_changes_nothing(spark, data_root, tmp_dir):
    def read(name, turned=False):
        rows = Inputs(spark, f"{data_root}/odd").table(name)
        return rows.orderBy(F.xxhash64(*rows.columns)) if turned else rows

    def stored():
        return {name: sorted(map(str, spark.read.parquet(f"{tmp_dir}/{name}").collect())) for name in SOURCE_SCHEMAS}

    first = full_silver.ingest_all(spark, read, tmp_dir, tuple(SOURCE_SCHEMAS)).collect()
    tables = stored()
    assert {r.table_name: r.silver_rows for r in first} == {name: len(rows) for name, rows in tables.items()}
    again = full_silver.ingest_all(spark, lambda name: read(name, True), tmp_dir, tuple(SOURCE_SCHEMAS)).collect()
    assert sorted(again) == sorted(first) and stored() == tables
