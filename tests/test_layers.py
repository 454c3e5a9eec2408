from pyspark.sql import functions as F

from golden import EXPECTED_COUNTS, EXPECTED_GOLD, day_counts, gold_rows, source
from helpers import assert_same_rows
from orderlake.plans.layers import bronze_all_days, bronze_orders, first_day_orders, first_orders, gold_daily_summary, silver_orders


def test_golden_case_end_to_end(spark):
    src = source(spark)
    bronze = bronze_orders(src, "2017-10-01", "2017-10-07")
    silver = silver_orders(bronze)
    gold = gold_daily_summary(silver)
    assert gold_rows(gold) == EXPECTED_GOLD
    b, s, g = day_counts(bronze), day_counts(silver), day_counts(gold)
    for day, (nb, ns, ng) in EXPECTED_COUNTS.items():
        assert (b.get(day, 0), s.get(day, 0), g.get(day, 0)) == (nb, ns, ng)


def test_bronze_keeps_raw_text_and_pass_through_columns(spark):
    src = source(spark)
    bronze = bronze_orders(src, "2017-10-02")
    assert "note" in bronze.columns
    row = bronze.where(F.col("order_id") == "d").first()
    assert row.order_delivered_customer_date == "not-a-date"
    assert bronze.count() == 11


def test_empty_status_is_its_own_group_and_blank_variants_are_kept(spark):
    rows = [("x", "", "2017-10-02 10:00:00", "2017-10-03 10:00:00", "made up"),
            ("y", " delivered", "2017-10-02 10:00:00", None, "made up")]
    gold = gold_daily_summary(silver_orders(bronze_all_days(source(spark, rows))))
    assert sorted(r.order_status for r in gold.collect()) == ["", " delivered"]


def test_rounding_tie_in_gold(spark):
    # Forty made-up orders whose delivery days sum to 23: the mean 0.575 rounds to 0.58.
    rows = []
    for k in range(40):
        days = 1 if k < 23 else 0
        rows.append((f"o{k}", "delivered", "2017-10-02 10:00:00", f"2017-10-0{2 + days} 11:00:00", "made up"))
    gold = gold_daily_summary(silver_orders(bronze_all_days(source(spark, rows))))
    assert gold.first().avg_delivery_days == 0.58


def _text(row):
    return tuple(str(x) for x in row)


def test_silver_does_not_depend_on_input_order_or_partitioning(spark):
    src = source(spark)
    a = silver_orders(bronze_all_days(src)).collect()
    b = silver_orders(bronze_all_days(src.repartition(7).orderBy(F.rand(3)))).collect()
    assert sorted(a, key=_text) == sorted(b, key=_text)


def test_bronze_filter_reaches_the_parquet_scan(spark, tmp_dir):
    source(spark).drop("note").write.parquet(f"{tmp_dir}/orders")
    plan = bronze_orders(spark.read.parquet(f"{tmp_dir}/orders"), "2017-10-02")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "order_purchase_timestamp" in plan.split("PushedFilters")[1][:300]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_first_orders_need_one_shuffle(spark, data_root):
    bronze = bronze_all_days(spark.read.parquet(f"{data_root}/odd/shop_orders.parquet"))
    want = first_day_orders(silver_orders(bronze))
    found = first_day_orders(first_orders(bronze))
    assert_same_rows(found.select(*want.columns).collect(), want.collect())
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
