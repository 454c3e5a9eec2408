"""Market-basket operators over per-order item sets."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_sets(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """One row per basket with its distinct non-NULL items as a sorted array."""
    pairs = df.where(F.col(item_col).isNotNull()).select(basket_col, item_col).distinct()
    return pairs.groupBy(basket_col).agg(F.array_sort(F.collect_list(item_col)).alias("items"))


def pair_cooccurrence(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Baskets holding each item and each unordered item pair, with lift.

    Pairs are formed within a basket from its distinct items, so a basket
    contributes at most ``k * (k - 1) / 2`` pairs for its ``k`` distinct items
    (bounded by the item vocabulary, not by its line count).
    """
    items = df.where(F.col(item_col).isNotNull()).select(basket_col, item_col).distinct()
    n = items.select(F.countDistinct(basket_col)).scalar()
    singles = items.groupBy(item_col).agg(F.count(F.lit(1)).alias("n"))
    a = items.select(basket_col, F.col(item_col).alias("a"))
    b = items.select(basket_col, F.col(item_col).alias("b"))
    both = a.join(b, basket_col).where(F.col("a") < F.col("b")).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("orders_both")
    )
    sa = singles.select(F.col(item_col).alias("a"), F.col("n").alias("orders_a"))
    sb = singles.select(F.col(item_col).alias("b"), F.col("n").alias("orders_b"))
    out = both.join(sa, "a").join(sb, "b")
    return out.select(
        F.col("a").alias("category_a"),
        F.col("b").alias("category_b"),
        F.col("orders_a").cast("bigint"),
        F.col("orders_b").cast("bigint"),
        F.col("orders_both").cast("bigint"),
        (F.col("orders_both") * n / (F.col("orders_a") * F.col("orders_b"))).cast("double").alias("lift"),
    )


def frequent_itemsets(sets: DataFrame, min_support: float, items_col: str = "items") -> DataFrame:
    """Every item set contained in at least ``min_support`` of the baskets (parallel FP-growth).

    FP-growth runs with a threshold a hair lower and the exact support test is
    applied afterwards, so float rounding of ``min_support * n`` cannot drop a
    set sitting exactly on the threshold.
    """
    n = sets.select(F.count(F.lit(1))).scalar()
    model = FPGrowth(itemsCol=items_col, minSupport=min_support * (1 - 1e-9)).fit(sets)
    fi = model.freqItemsets
    out = fi.select(
        F.array_sort("items").alias("categories"),
        F.size("items").cast("int").alias("set_size"),
        F.col("freq").cast("bigint").alias("orders"),
        (F.col("freq") / n).alias("support"),
    )
    return out.where(F.col("support") >= F.lit(min_support))
