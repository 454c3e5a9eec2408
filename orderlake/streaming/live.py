"""The layers as one live job: orders and their later changes stream into bronze, silver and gold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.days import DAY_COLUMN, drop_null_rows
from orderlake.plans.changes import apply_order_changes, changed_days, newest_changes, winning_changes
from orderlake.plans.layers import parse_timestamps
from orderlake.schemas import RAW_ORDER_COLUMNS
from orderlake.sources.lake import lake_layout
from orderlake.streaming.orders import best_rows, keep_candidates, stamped, store_days, trigger
from orderlake.streaming.sinks import append_batch, keep_batch, touched_keys


def start_live_layers(
    orders: DataFrame, changes: DataFrame, lake: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep all three layers current from a stream of raw orders and one of their changes.

    Both are read as one query, so the layers have a single writer. The lake also keeps, of every
    batch, the best raw row per day and order and the newest change per order. A change whose
    order comes later therefore takes effect with the order, and an older one that comes late never
    overrides a newer one. A batch rebuilds the days of its orders and of the orders that it changes.
    Every step may be repeated, so a restart loses and repeats nothing.
    """
    layout, root = lake_layout(lake), lake.rstrip("/")
    candidates, feed = f"{root}/silver_candidates", f"{root}/order_changes"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        placed = stamped(batch.where("placed IS NOT NULL").select("placed.*")).select(*RAW_ORDER_COLUMNS, DAY_COLUMN)
        append_batch(placed, layout["bronze"].path, batch_id)
        new = keep_candidates(placed, candidates, batch_id)
        sent = keep_batch(newest_changes(batch.where("changed IS NOT NULL").select("changed.*")), feed, batch_id)
        placed_so_far = spark.read.schema(new.schema).parquet(candidates)
        changed = changed_days(placed_so_far, sent)
        days = sorted({*touched_keys(new, DAY_COLUMN), *touched_keys(changed, DAY_COLUMN)})
        if not days:
            return
        rows = placed_so_far.where(F.col(DAY_COLUMN).isin(days))
        silver = drop_null_rows(parse_timestamps(best_rows(rows)), ["order_status"])
        # Only changes of these days' orders are compared.
        known = spark.read.schema(sent.schema).parquet(feed).join(rows.select("order_id"), "order_id", "left_semi")
        merged = apply_order_changes(silver, winning_changes(known))
        store_days(merged.select(*RAW_ORDER_COLUMNS, DAY_COLUMN), layout, days)

    both = orders.select(F.struct("*").alias("placed")).unionByName(
        changes.select(F.struct("*").alias("changed")), allowMissingColumns=True
    )
    w = both.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger(w, available_now).start()
