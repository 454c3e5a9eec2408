"""Bad rows are kept apart, the others reach silver."""

from orderlake.plans.quarantine import cleanse_fit_orders, quarantine_path
from orderlake.schemas import RAW_ORDER_COLUMNS
from orderlake.sources.lake import lake_layout, table_scan


def test_fit_rows_are_cleansed_and_bad_ones_kept_apart(spark, tmp_dir):
    def row(**given):
        fit = {"order_id": "a", "customer_id": "c", "order_status": "shipped", "order_purchase_timestamp": "2017-01-02 10:00:00"}
        return tuple({**fit, **given}.get(c) for c in RAW_ORDER_COLUMNS)

    rows = [row(), row(), row(order_id=None), row(order_id="b", order_purchase_timestamp="soon"), row(order_id="d", order_status=None)]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_ORDER_COLUMNS))
    for _ in range(2):
        assert cleanse_fit_orders(raw, tmp_dir).count() == 5
        bad = spark.read.parquet(quarantine_path(tmp_dir)).collect()
        assert sorted((r["order_id"] or "", r["reason"]) for r in bad) == [("", "null_id"), ("b", "bad_purchase_time"), ("d", "null_status")]
        assert [r["order_id"] for r in table_scan(spark, lake_layout(tmp_dir)["silver"]).collect()] == ["a"]
