"""Idempotent micro-batch writers for ``foreachBatch`` sinks.

A micro-batch may be replayed after a failure (its input is fixed by the
offset log, but the sink may already hold its output). Every writer here is
idempotent per batch, which together with the checkpoint gives
exactly-once results:

* :func:`append_batch` writes the batch under ``<day>/batch=<id>`` with
  dynamic partition overwrite, so a replay rewrites only its own folders. The scans of
  ``sources.lake`` read such days like any other, and replacing a day replaces its batches;
* :func:`keep_batch` stores the batch in one folder, for tables that are read whole;
* :func:`upsert_partitions` merges the batch into the stored rows of the
  partitions it touches and replaces those partitions, and merging the same
  rows twice gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.lake import BATCH_COLUMN, LakeTable, replace_partitions, stored_days, table_scan


def append_batch(df: DataFrame, path: str, batch_id: int, partition_col: str = "ingestion_date") -> None:
    """Append the rows of one micro-batch under ``path``, replayable without duplicates."""
    out = df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)))
    (
        out.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col, BATCH_COLUMN)
        .parquet(path)
    )


def read_appended(spark: SparkSession, path: str, columns: Sequence[str], partition_col: str = "ingestion_date"):
    """The given columns of a table that :func:`append_batch` writes to."""
    return table_scan(spark, LakeTable(path, partition_col=partition_col)).select(*columns)


def keep_batch(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Store the rows of one micro-batch in a folder of its own under ``path`` and read them back.

    A replay replaces them. Nothing that other batches stored is rewritten.
    """
    own = f"{path.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}"
    df.write.mode("overwrite").parquet(own)
    return df.sparkSession.read.schema(df.schema).parquet(own)


@contextmanager
def kept_on_disk(batch: DataFrame) -> Iterator[DataFrame]:
    """Compute a micro-batch once for all the writes and reads inside the block.

    This pays for small results of a stream with state, since each use would update the state again.
    The rows wait on the executors' disks and take none of their memory.
    """
    batch.persist(StorageLevel.DISK_ONLY)
    try:
        yield batch
    finally:
        batch.unpersist()


def touched_keys(df: DataFrame, col: str) -> list[str]:
    """Distinct partition values present in one micro-batch (bounded by the batch's days or buckets)."""
    return sorted(str(r[0]) for r in df.select(col).distinct().collect() if r[0] is not None)


def upsert_partitions(
    batch: DataFrame,
    table: LakeTable,
    merge: Callable[[DataFrame], DataFrame],
) -> list[str]:
    """Merge a batch into the stored rows of the partitions it touches and replace them.

    ``merge`` receives stored rows of those partitions unioned with the batch
    and must return the new content; it must be idempotent (merging the same
    batch twice gives the same rows). Partitions left empty are cleared.
    """
    spark = batch.sparkSession
    keys = touched_keys(batch, table.partition_col)
    if not keys:
        return []
    rows = batch
    if set(keys) & set(stored_days(spark, table)):
        stored = table_scan(spark, table).where(F.col(table.partition_col).isin(keys))
        rows = stored.select(*batch.columns).unionByName(batch)
    # Cut the lineage to the partitions being replaced before overwriting them.
    merged = merge(rows).checkpoint(eager=True)
    return replace_partitions(merged, table, keys, clear_missing=True)
