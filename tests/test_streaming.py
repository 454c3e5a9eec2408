import glob
import os
import shutil

from pyspark.sql import functions as F

from helpers import assert_same_rows
from orderlake.plans.layers import bronze_all_days, gold_daily_summary, silver_orders
from orderlake.schemas import RAW_ORDER_COLUMNS, SOURCE_SCHEMAS
from orderlake.sources.lake import lake_layout, table_scan
from orderlake.streaming import orders as so
from orderlake.streaming.sinks import append_batch, read_appended

BRONZE_COLS = [f.name for f in SOURCE_SCHEMAS["shop_orders"].fields] + ["ingestion_date"]


def _feed(df, folder, slices):
    """Write ``df`` as ``slices`` files in the given row order, oldest first, into ``folder``."""
    os.makedirs(folder)
    seq = df.withColumn("_seq", F.monotonically_increasing_id())
    staged = folder + "-staged"
    seq.repartitionByRange(slices, "_seq").sortWithinPartitions("_seq").drop("_seq").write.parquet(staged)
    for k, path in enumerate(sorted(glob.glob(f"{staged}/part-*"))):
        target = os.path.join(folder, os.path.basename(path))
        shutil.copy(path, target)
        os.utime(target, (1_600_000_000 + k, 1_600_000_000 + k))


def _stream(spark, folder):
    return spark.readStream.schema(SOURCE_SCHEMAS["shop_orders"]).option("maxFilesPerTrigger", 1).parquet(folder)


def test_bronze_stream_is_exactly_once_across_a_restart(spark, data_root, tmp_dir):
    orders = spark.read.parquet(f"{data_root}/odd/shop_orders.parquet")
    _feed(orders, f"{tmp_dir}/feed", 5)
    q = so.start_bronze_ingest(_stream(spark, f"{tmp_dir}/feed"), f"{tmp_dir}/bronze", f"{tmp_dir}/ckpt", available_now=False)
    for _ in range(100):
        if q.lastProgress and q.lastProgress.get("batchId", -1) >= 1:
            break
        q.awaitTermination(0.2)
    q.stop()
    so.start_bronze_ingest(_stream(spark, f"{tmp_dir}/feed"), f"{tmp_dir}/bronze", f"{tmp_dir}/ckpt").awaitTermination()
    got = read_appended(spark, f"{tmp_dir}/bronze", BRONZE_COLS).collect()
    assert_same_rows(got, bronze_all_days(orders).collect())


def test_replayed_batch_writes_no_duplicates(spark, data_root, tmp_dir):
    bronze = bronze_all_days(spark.read.parquet(f"{data_root}/sf0.001/shop_orders.parquet"))
    append_batch(bronze, f"{tmp_dir}/b", 7)
    append_batch(bronze, f"{tmp_dir}/b", 7)
    assert read_appended(spark, f"{tmp_dir}/b", BRONZE_COLS).count() == bronze.count()


def test_streamed_silver_and_gold_do_not_depend_on_arrival_order(spark, data_root, tmp_dir):
    orders = spark.read.parquet(f"{data_root}/odd/shop_orders.parquet")
    reversed_orders = orders.withColumn("_k", F.monotonically_increasing_id()).orderBy(F.desc("_k")).drop("_k")
    _feed(reversed_orders, f"{tmp_dir}/feed", 4)
    so.start_layers_upsert(_stream(spark, f"{tmp_dir}/feed"), f"{tmp_dir}/lake", f"{tmp_dir}/ckpt").awaitTermination()
    silver = silver_orders(bronze_all_days(orders))
    layout = lake_layout(f"{tmp_dir}/lake")
    assert_same_rows(table_scan(spark, layout["silver"]).select(*silver.columns).collect(), silver.collect())
    gold = gold_daily_summary(silver)
    assert_same_rows(table_scan(spark, layout["gold"]).select(*gold.columns).collect(), gold.collect())
    # Every batch keeps its own candidates and rewrites no others.
    assert sorted(os.listdir(f"{tmp_dir}/lake/silver_candidates")) == [f"batch={k}" for k in range(4)]


def _drop(folder, name, columns, *orders):
    """Made-up orders as a headed CSV file; columns not named here are left empty."""
    lines = [",".join(columns), *(",".join(order.get(c, "") for c in columns) for order in orders)]
    with open(os.path.join(folder, name), "w") as out:
        out.write("\n".join(lines) + "\n")


def test_csv_drops_match_columns_by_name_and_survive_a_restart(spark, tmp_dir):
    drops, columns = f"{tmp_dir}/drops", list(RAW_ORDER_COLUMNS)
    os.makedirs(drops)

    def order(name):
        return {"order_id": name, "order_status": "shipped", "order_purchase_timestamp": "2017-11-24 10:00:00"}

    def run():
        files = spark.readStream.text(drops).select(F.col("_metadata.file_path").alias("_file"))
        so.start_csv_drop_ingest(files, f"{tmp_dir}/bronze", f"{tmp_dir}/rejects", f"{tmp_dir}/ckpt").awaitTermination()
        found = read_appended(spark, f"{tmp_dir}/bronze", ["order_id", "order_status", "ingestion_date"]).collect()
        return sorted(map(tuple, found))

    _drop(drops, "orders nov.csv", columns, order("a"), order("b"))
    _drop(drops, "reordered.csv", columns[::-1], order("c"))
    _drop(drops, "no status.csv", [c for c in columns if c != "order_status"], order("d"))
    want = [(name, "shipped", "2017-11-24") for name in "abc"]
    assert run() == want
    _drop(drops, "later.csv", columns, order("e"))
    assert run() == [*want, ("e", "shipped", "2017-11-24")]
    rejects = so.read_rejects(spark, f"{tmp_dir}/rejects").collect()
    assert [(os.path.basename(r["file"]), r["missing_columns"]) for r in rejects] == [("no status.csv", "order_status")]
