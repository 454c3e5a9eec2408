"""Alerts for orders delivered after their promised date, raised while changes stream in.

Two tables lie under the alerts' folder. ``alerts`` only grows: every batch adds the orders that
alert for the first time (``is_new``, the alerts to send) and corrections of earlier ones, for when an
older change arrives late. ``waiting`` holds deliveries of orders that aren't known yet; every batch
tries them again. Both are written anew when a batch is repeated, so a restart sends nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.timestamps import calendar_days_between, parse_time
from orderlake.operators.dedup import keep_first
from orderlake.sources.lake import BATCH_COLUMN, LakeTable, table_exists
from orderlake.streaming.orders import trigger

DELIVERY = "order_id string, changed_at timestamp_ntz, delivered timestamp_ntz"
ALERT = "order_id string, changed_at timestamp_ntz, days_late int, is_new boolean, batch bigint"


def _first_alerts(alerts: DataFrame) -> DataFrame:
    """Each order's earliest alerting change; of several at one time, the latest delivery."""
    return keep_first(alerts, ["order_id"], order=["changed_at", "days_late"], descending=["days_late"])


def sent_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the ``alerts`` table with the batch that added them."""
    path = f"{folder.rstrip('/')}/alerts"
    if not table_exists(spark, LakeTable(path, partition_col=BATCH_COLUMN)):
        return spark.createDataFrame([], ALERT)
    return spark.read.schema(ALERT).parquet(path)


def start_late_delivery_alerts(
    changes: DataFrame,
    read_orders: Callable[[], DataFrame],
    folder: str,
    checkpoint: str,
    new_orders: DataFrame | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Alert once for each order that a change reports delivered after its promised date.

    ``read_orders`` gives the orders known at the time of a batch, one row per ``order_id`` with its
    ``order_estimated_delivery_date`` (NULL: never alerts). Rows of the stream ``new_orders`` only start
    a batch, so that deliveries waiting for an order are looked at even when no further change comes.
    """
    root = folder.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delivered = parse_time("order_delivered_customer_date").alias("delivered")
        reported = batch.where(F.col("order_status").isNotNull()).select("order_id", "changed_at", delivered)
        reported = reported.where(F.col("delivered").isNotNull())
        if batch_id > 0:
            # Two folders take turns: the one being read is never the one being written.
            reported = reported.unionByName(spark.read.schema(DELIVERY).parquet(f"{root}/waiting/{(batch_id - 1) % 2}"))
        promised = F.col("order_estimated_delivery_date").alias("promised")
        orders = read_orders().select("order_id", promised, F.lit(True).alias("known"))
        matched = reported.join(orders, "order_id", "left").checkpoint()
        waiting = matched.where(F.col("known").isNull()).select("order_id", "changed_at", "delivered")
        waiting.write.mode("overwrite").parquet(f"{root}/waiting/{batch_id % 2}")

        days_late = calendar_days_between("delivered", "promised").cast("int").alias("days_late")
        late = _first_alerts(matched.select("order_id", "changed_at", days_late).where("days_late > 0"))
        sent = _first_alerts(sent_alerts(spark, root).where(F.col(BATCH_COLUMN) < batch_id).select(*late.columns))
        sent = sent.select("order_id", F.col("changed_at").alias("sent_at"), F.col("days_late").alias("sent_days"))
        earlier = (F.col("changed_at") < F.col("sent_at")) | (
            (F.col("changed_at") == F.col("sent_at")) & (F.col("days_late") > F.col("sent_days"))
        )
        added = late.join(sent, "order_id", "left").where(F.col("sent_at").isNull() | earlier)
        added = added.select(*late.columns, F.col("sent_at").isNull().alias("is_new"))
        added.write.mode("overwrite").parquet(f"{root}/alerts/{BATCH_COLUMN}={batch_id}")

    if new_orders is not None:
        nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in changes.schema.fields]
        changes = changes.unionByName(new_orders.select(*nothing))
    w = changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger(w, available_now).start()


def read_late_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order that has alerted, by its earliest alerting change known so far."""
    first = _first_alerts(sent_alerts(spark, folder).select("order_id", "changed_at", "days_late"))
    return first.select("order_id", F.col("changed_at").alias("first_alert_at"), "days_late")
