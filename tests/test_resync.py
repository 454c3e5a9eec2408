from collections import Counter
from pathlib import Path

from golden import source, without_note
from orderlake.plans.layers import bronze_all_days, gold_daily_summary, silver_orders
from orderlake.plans.resync import resync_stale_days
from orderlake.sources.lake import lake_layout, table_scan

REPORT = ["ingestion_date", "stored_rows", "source_rows", "missing_rows", "obsolete_rows", "rebuilt"]


def as_rows(df):
    return sorted(tuple(map(str, r)) for r in df.select(*sorted(df.columns)).collect())


def by_day(df):
    days = {}
    for r in bronze_all_days(df).collect():
        days.setdefault(r.ingestion_date, Counter())[tuple(r)] += 1
    return days


def files(lake, day):
    return sorted((p.as_posix(), p.stat().st_mtime_ns) for p in Path(lake).rglob(f"ingestion_date={day}/*"))


def test_a_lake_without_bronze_is_built(spark, tmp_dir):
    orders = without_note(source(spark))
    report = resync_stale_days(spark, orders, f"{tmp_dir}/lake").collect()
    assert all(r.rebuilt and r.stored_rows == 0 and r.missing_rows == r.source_rows for r in report) and len(report) == 3
    assert as_rows(table_scan(spark, lake_layout(f"{tmp_dir}/lake")["bronze"])) == as_rows(bronze_all_days(orders))
    assert resync_stale_days(spark, orders.limit(0), f"{tmp_dir}/other").collect() == []
