"""Stratified sampling with a per-stratum quota."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.aggregates import top_k_per_group


def stratified_sample(
    df: DataFrame, stratum_col: str, id_cols: Sequence[str], per_stratum: int, seed: int
) -> DataFrame:
    """Exactly ``min(per_stratum, n)`` rows of each stratum, drawn uniformly without replacement.

    Each row gets a pseudo-random key from a hash of the seed and its id
    columns, so the draw depends only on seed and content, not on partitioning
    or arrival order. Keeping the smallest keys per stratum is a top-k, which
    Spark limits per task before the shuffle, so a stratum holding most rows
    forwards only ``per_stratum`` rows from each task.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols])
    keyed = df.withColumn("_draw", key)
    picked = top_k_per_group(keyed, [stratum_col], [F.col("_draw"), *[F.col(c) for c in id_cols]], per_stratum, "_k")
    return picked.drop("_draw", "_k")
