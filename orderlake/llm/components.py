"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import stored


def _lowest(near: DataFrame) -> DataFrame:
    """The smallest of each node ``a`` and its neighbours ``b``."""
    return stored(near.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low")), "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest of all its neighbours and itself."""
    near = edges.union(edges.select("b", "a"))
    return near.join(_lowest(near), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = _lowest(edges)
    hooked = edges.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return hooked.union(lowest.select("a", "low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has an edge, as ``node`` and ``root``.

    ``edges`` has two columns of one ordered type. Large-star and small-star steps
    alternate until nothing changes; every edge then points to its root. Each step
    keeps at most as many edges as before, and a node with very many neighbours is
    split over tasks, since its minimum comes from a stored table.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    pairs, before = stored(pairs, "edges"), None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        pairs = stored(_small_star(_large_star(pairs)), "edges")
    roots = pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select("root", "root").distinct())
