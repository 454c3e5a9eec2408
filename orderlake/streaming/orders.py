"""Structured Streaming jobs over the raw order stream, the change feed and reviews.

Each ``start_*`` function takes a streaming DataFrame and storage locations,
starts the query with a checkpoint and returns the ``StreamingQuery``.
Late rows are never dropped: results are keyed by purchase day (or order),
and every micro-batch rewrites only the days or buckets it touches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.timestamps import day_text, parse_time
from orderlake.operators.days import DAY_COLUMN
from orderlake.operators.dedup import keep_first
from orderlake.plans.changes import newest_changes
from orderlake.plans.layers import gold_daily_summary, parse_timestamps
from orderlake.schemas import RAW_ORDER_COLUMNS, SOURCE_SCHEMAS
from orderlake.sources.files import csv_layouts, csv_scan
from orderlake.sources.lake import BATCH_COLUMN, LakeTable, lake_layout, partition_scan, replace_partitions, table_exists, table_scan
from orderlake.streaming.sinks import append_batch, keep_batch, kept_on_disk, touched_keys, upsert_partitions

BUCKETS = 64
BUCKET_COLUMN = "bucket"
MONTH_COLUMN = "month"


def _bucket(col: str, buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("string")


def stamped(raw: DataFrame) -> DataFrame:
    """Raw order rows whose purchase text parses, with their purchase day (stream or batch)."""
    day = day_text(parse_time("order_purchase_timestamp"))
    return raw.withColumn(DAY_COLUMN, day).where(F.col(DAY_COLUMN).isNotNull())


def trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer


# ------------------------------------------------------------------- bronze


def start_bronze_ingest(raw_stream: DataFrame, bronze_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land raw orders into bronze by purchase day, exactly once across restarts."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(stamped(batch).select(*RAW_ORDER_COLUMNS, DAY_COLUMN), bronze_path, batch_id)

    w = raw_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger(w, available_now).start()


# ----------------------------------------------------------- silver and gold


def best_rows(rows: DataFrame) -> DataFrame:
    order = ["order_status"] + [c for c in RAW_ORDER_COLUMNS if c not in ("order_id", "order_status")]
    return keep_first(rows, [DAY_COLUMN, "order_id"], order=order)


def keep_candidates(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Keep a micro-batch's best rows, sorted by day so that later batches read just the days they need."""
    return keep_batch(best_rows(rows).sortWithinPartitions(DAY_COLUMN), path, batch_id)


def store_days(silver: DataFrame, layout: Mapping[str, LakeTable], days: Sequence[str]) -> None:
    """Replace ``days`` of silver, then the same days of gold from what silver now holds."""
    held = replace_partitions(silver, layout["silver"], days, clear_missing=True)
    if held:
        stored = partition_scan(silver.sparkSession, layout["silver"], held[0], held[-1], held)
        replace_partitions(gold_daily_summary(stored), layout["gold"], days, clear_missing=True)


def start_layers_upsert(raw_stream: DataFrame, lake: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep silver and gold current as raw orders stream in.

    Each micro-batch keeps its best raw row per (day, order id) as a candidate,
    rewrites the days it touches of silver from all their candidates (survivors
    with a status, times parsed) and recomputes those days of gold. Choosing is a
    ``min`` and hence idempotent, so a replayed batch changes nothing.
    """
    layout = lake_layout(lake)
    candidates = f"{lake.rstrip('/')}/silver_candidates"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = keep_candidates(stamped(batch).select(*RAW_ORDER_COLUMNS, DAY_COLUMN), candidates, batch_id)
        touched = touched_keys(rows, DAY_COLUMN)
        if not touched:
            return
        best = best_rows(batch.sparkSession.read.schema(rows.schema).parquet(candidates).where(F.col(DAY_COLUMN).isin(touched)))
        silver = parse_timestamps(best).where(F.col("order_status").isNotNull())
        store_days(silver.select(*RAW_ORDER_COLUMNS, DAY_COLUMN), layout, touched)

    w = raw_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger(w, available_now).start()


# ------------------------------------------------------------- hourly counts


def hourly_orders(raw: DataFrame) -> DataFrame:
    """Each non-NULL order id once per one-hour window of purchase time."""
    ts = parse_time("order_purchase_timestamp")
    rows = raw.select("order_id", F.date_trunc("hour", ts).cast("timestamp_ntz").alias("window_start"))
    return rows.where(F.col("order_id").isNotNull() & F.col("window_start").isNotNull()).distinct()


def start_hourly_order_counts(raw_stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Maintain hourly distinct order counts.

    Each batch stores the orders that no earlier batch had in the same hour, and adds their counts.
    """
    counted, counts = LakeTable(f"{table}/counted", partition_col=BATCH_COLUMN), f"{table}/counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = hourly_orders(batch)
        if table_exists(batch.sparkSession, counted):
            # A replayed batch must not take its own rows for earlier ones.
            earlier = table_scan(batch.sparkSession, counted).where(F.col(BATCH_COLUMN) != str(batch_id))
            rows = rows.join(earlier, ["window_start", "order_id"], "left_anti")
        new = keep_batch(rows, counted.path, batch_id)
        keep_batch(new.groupBy("window_start").agg(F.count(F.lit(1)).alias("orders")), counts, batch_id)

    w = raw_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger(w, available_now).start()


def _scan_or_empty(spark: SparkSession, table: LakeTable, ddl: str) -> DataFrame:
    """Stored rows of a result table; no rows (with the result's schema) before its first write."""
    if not table_exists(spark, table):
        return spark.createDataFrame([], ddl)
    return table_scan(spark, table)


def read_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    counts = LakeTable(f"{table}/counts", partition_col=BATCH_COLUMN)
    df = _scan_or_empty(spark, counts, "window_start timestamp_ntz, orders bigint, batch string")
    return df.groupBy("window_start").agg(F.sum("orders").alias("orders")).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "orders"
    )


# ------------------------------------------------------------ order changes


def start_order_status_current(changes_stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Upsert each order's current status, that of its newest change, into a table bucketed by order id."""
    target = LakeTable(table, partition_col=BUCKET_COLUMN)

    def bucketed(changes: DataFrame) -> DataFrame:
        return newest_changes(changes).withColumn(BUCKET_COLUMN, _bucket("order_id"))

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(bucketed(batch), target, bucketed)

    w = changes_stream.writeStream.foreachBatch(write)
    return trigger(w.option("checkpointLocation", checkpoint), available_now).start()


def read_order_status_current(spark: SparkSession, table: str) -> DataFrame:
    df = _scan_or_empty(
        spark,
        LakeTable(table, partition_col=BUCKET_COLUMN),
        "order_id string, changed_at timestamp_ntz, order_status string, order_delivered_carrier_date string, "
        "order_delivered_customer_date string, bucket string",
    )
    return df.select(
        "order_id",
        "order_status",
        parse_time("order_delivered_carrier_date").alias("order_delivered_carrier_date"),
        parse_time("order_delivered_customer_date").alias("order_delivered_customer_date"),
        "changed_at",
    )


# ------------------------------------------------------------------ reviews


def daily_review_scores(reviews_stream: DataFrame) -> DataFrame:
    """Reviews (one per review id and order) with a score, counted and averaged per creation day.

    Rows sharing (review_id, order_id) are copies, so dropping duplicates on
    that pair keeps exactly the cleansed survivor.
    """
    r = reviews_stream.dropDuplicates(["review_id", "order_id"]).where(F.col("review_score").isNotNull())
    day = day_text(parse_time("review_creation_date"))
    return r.where(day.isNotNull()).groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.sum("review_score").cast("bigint").alias("score_sum"),
    )


def start_review_scores_daily(reviews_stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Maintain the daily review scores. A day is just one row, so a file holds all days of a month."""
    target = LakeTable(table, partition_col=MONTH_COLUMN)

    def merge(days: DataFrame) -> DataFrame:
        months = days.repartition(MONTH_COLUMN)
        return keep_first(months, [MONTH_COLUMN, "day"], order=["reviews"], descending=["reviews"])

    def write(batch: DataFrame, batch_id: int) -> None:
        with kept_on_disk(batch.withColumn(MONTH_COLUMN, F.substring("day", 1, 7))) as days:
            upsert_partitions(days, target, merge)

    w = daily_review_scores(reviews_stream).writeStream.outputMode("update").foreachBatch(write)
    return trigger(w.option("checkpointLocation", checkpoint), available_now).start()


def read_review_scores_daily(spark: SparkSession, table: str) -> DataFrame:
    target = LakeTable(table, partition_col=MONTH_COLUMN)
    df = _scan_or_empty(spark, target, "day string, reviews bigint, score_sum bigint, month string")
    return df.select("day", "reviews", (F.col("score_sum") / F.col("reviews")).alias("avg_score"))


# ------------------------------------------------------------- CSV drops


def start_csv_drop_ingest(
    files_stream: DataFrame,
    bronze_path: str,
    rejects_path: str,
    checkpoint: str,
    required: Sequence[str] = RAW_ORDER_COLUMNS,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest CSV drops into bronze; files whose header lacks a required column are rejected.

    ``files_stream`` is a file stream over the drop folder carrying the file
    path in ``_file`` (one row per file is enough). Each batch checks the
    header of its new files, reads the accepted ones with the declared
    all-text schema and appends them to bronze; rejected files are recorded
    with their missing columns. The checkpoint records consumed files.
    """
    schema = SOURCE_SCHEMAS["shop_orders"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Paths arrive as URIs, in which a blank is %20.
        files = sorted(unquote(r[0]) for r in batch.select("_file").distinct().collect())
        if not files:
            return
        accepted, rejected = {}, []
        for (names, broken), having in csv_layouts(spark, files).items():
            missing = ",".join(c for c in required if c not in names)
            if missing:
                rejected += [(f, missing, int(batch_id)) for f in having]
            else:
                accepted[names, broken] = having
        if rejected:
            rej = spark.createDataFrame(rejected, "file string, missing_columns string, batch_id bigint")
            rej.write.mode("overwrite").parquet(f"{rejects_path.rstrip('/')}/batch={int(batch_id)}")
        if accepted:
            rows = _read_by_header(spark, accepted, schema)
            append_batch(stamped(rows).select(*RAW_ORDER_COLUMNS, DAY_COLUMN), bronze_path, batch_id)

    w = files_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger(w, available_now).start()


def _read_by_header(spark: SparkSession, files: Mapping[tuple[tuple[str, ...], bool], Sequence[str]], schema) -> DataFrame:
    """Files read with columns matched by header name, all as text; those with one header are read together.

    Several tasks share a large file, unless a field in it spans lines.
    """
    parts = []
    for (names, broken), having in files.items():
        text = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
        parts.append(csv_scan(spark, having, text, null_tokens=(), multi_line=broken).select(*[F.col(c.name) for c in schema.fields]))
    return reduce(DataFrame.unionByName, parts)


def read_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    if not table_exists(spark, LakeTable(rejects_path, partition_col="batch")):
        return spark.createDataFrame([], "file string, missing_columns string, batch_id bigint")
    return spark.read.parquet(rejects_path).select("file", "missing_columns", "batch_id")
