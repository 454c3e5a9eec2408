"""Global ranks without a single-partition window.

``rank() OVER (ORDER BY v)`` with no partition moves every row into one task.
Here the rank of a row is computed as one plus the number of rows with a
smaller value, a distributed prefix sum:

1. rows are counted per distinct value (map-side combined);
2. the distinct values are cut into buckets at approximate quantiles (the
   cut points are a bounded list of ``buckets - 1`` values);
3. each bucket's total is summed, and bucket offsets are a running sum over
   at most ``buckets`` rows;
4. within a bucket, a window ordered by value gives the running count, and
   the offset is added.

Each step is exact; only the bucket boundaries are approximate, which
affects balance, not results.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.joins import bounded_broadcast


def rank_by_value(
    df: DataFrame,
    value_col: str,
    rank_col: str = "rank",
    descending: bool = False,
    buckets: int = 64,
) -> DataFrame:
    """Append ``rank_col``: 1 + rows with a strictly smaller value (larger when ``descending``).

    Equal values share the lowest rank of their tie, as SQL ``rank()`` does.
    NULL values get a NULL rank.
    """
    key = F.col(value_col).cast("double")
    key = -key if descending else key
    keyed = df.withColumn("_rank_key", key)
    counts = keyed.where(F.col("_rank_key").isNotNull()).groupBy("_rank_key").agg(F.count(F.lit(1)).alias("_n"))
    cuts = counts.approxQuantile("_rank_key", [i / buckets for i in range(1, buckets)], 0.001) if buckets > 1 else []
    splits = [float("-inf")] + sorted(set(cuts)) + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_rank_key", outputCol="_bucket").transform(counts)
    totals = bucketed.groupBy("_bucket").agg(F.sum("_n").alias("_bucket_n"))
    offsets = totals.select(
        "_bucket",
        (F.sum("_bucket_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias(
            "_offset"
        ),
    )
    within = Window.partitionBy("_bucket").orderBy("_rank_key").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.join(F.broadcast(offsets), "_bucket").select(
        "_rank_key",
        (
            F.lit(1)
            + F.coalesce(F.col("_offset"), F.lit(0))
            + F.coalesce(F.sum("_n").over(within), F.lit(0))
        ).alias(rank_col),
    )
    # One row per distinct value: broadcast when few, so a value shared by most
    # rows (frequency 1, say) is never gathered into one join task.
    return keyed.join(bounded_broadcast(ranked), "_rank_key", "left").drop("_rank_key")


def ordered_positions(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    carry_cols: list[str] = (),
    chunks: int | None = None,
) -> DataFrame:
    """Position of each row within its group by ``order_cols``, with neighbours' values.

    Appends ``_pos`` (1, 2, ... within the group) and, for each column ``c`` of
    ``carry_cols``, ``prev_c`` and ``next_c``: the values of the rows just
    before and after in the group (NULL at the ends). ``order_cols`` must
    order the rows of a group totally.

    A window partitioned by the group would put a group holding a third of
    all rows into one task. Instead rows are range-partitioned on
    (group, order) into ``chunks`` pieces, so a large group spans several
    pieces; positions and neighbours are computed inside each piece, and a
    per-piece summary (one row per group and piece) supplies the offset and
    the neighbours across piece boundaries. The piece of each row is fixed
    by a reliable checkpoint, so recomputation after a lost executor cannot
    reshuffle rows between pieces.
    """
    spark = df.sparkSession
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols, order_cols, carry_cols = list(group_cols), list(order_cols), list(carry_cols)
    keyed = df.repartitionByRange(n, *group_cols, *order_cols).withColumn("_piece", F.spark_partition_id())
    keyed = keyed.checkpoint(eager=True)
    piece = group_cols + ["_piece"]
    w = Window.partitionBy(*piece).orderBy(*order_cols)
    local = keyed.withColumn("_lpos", F.row_number().over(w))
    for c in carry_cols:
        local = local.withColumn(f"_lprev_{c}", F.lag(c).over(w)).withColumn(f"_lnext_{c}", F.lead(c).over(w))
    edge = F.struct(*[F.col(c) for c in order_cols], *[F.col(c).alias(f"_v_{c}") for c in carry_cols])
    summary = keyed.groupBy(*piece).agg(
        F.count(F.lit(1)).alias("_n"), F.min(edge).alias("_first"), F.max(edge).alias("_last")
    )
    cw = Window.partitionBy(*group_cols).orderBy("_piece")
    summary = summary.select(
        *piece,
        "_n",
        F.coalesce(F.sum("_n").over(cw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(cw).alias("_before"),
        F.lead("_first").over(cw).alias("_after"),
    )
    j = local.join(summary, [local[c].eqNullSafe(summary[c]) for c in piece])
    out = [local[c] for c in df.columns]
    out.append((F.col("_offset") + F.col("_lpos")).alias("_pos"))
    for c in carry_cols:
        out.append(F.when(F.col("_lpos") == 1, F.col(f"_before._v_{c}")).otherwise(F.col(f"_lprev_{c}")).alias(f"prev_{c}"))
        out.append(F.when(F.col("_lpos") == F.col("_n"), F.col(f"_after._v_{c}")).otherwise(F.col(f"_lnext_{c}")).alias(f"next_{c}"))
    return j.select(*out)
