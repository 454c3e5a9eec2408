"""Buyer analytics: recency/frequency/monetary values and scores, cohorts, purchase gaps and
the history of each buyer's postal prefix.

A buyer is a ``customer_unique_id``; one buyer has a customer row per order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.numeric import money_sum, safe_ratio
from orderlake.functions.timestamps import calendar_days_between
from orderlake.operators.aggregates import top_k
from orderlake.operators.days import DAY_COLUMN, parse_day
from orderlake.operators.history import value_versions
from orderlake.operators.ranking import ordered_positions, rank_by_value
from orderlake.plans.layers import first_day_orders


def rfm_customer_values(model: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Recency, frequency and monetary value per buyer as of a day.

    ``as_of`` defaults to the day after the model's last purchase day, found
    by a scalar subquery rather than a round trip through the Spark driver.
    """
    m = model.where(F.col("customer_unique_id").isNotNull())
    if as_of is None:
        ref = F.date_add(F.to_date(model.select(F.max(DAY_COLUMN)).scalar()), 1)
    else:
        ref = F.lit(parse_day(as_of).isoformat()).cast("date")
    agg = m.groupBy("customer_unique_id").agg(
        F.max(DAY_COLUMN).alias("last_purchase"),
        F.countDistinct("order_id").cast("bigint").alias("frequency"),
        money_sum("payment_total").alias("monetary"),
    )
    return agg.select(
        "customer_unique_id",
        "last_purchase",
        F.datediff(ref, F.to_date("last_purchase")).cast("int").alias("recency_days"),
        "frequency",
        F.coalesce("monetary", F.lit(0.0)).alias("monetary"),
    )


def _score(rank_col: str, n) -> F.Column:
    return (F.lit(1) + F.floor(F.lit(5) * (F.col(rank_col) - 1) / n)).cast("int")


def rfm_segments(values: DataFrame) -> DataFrame:
    """Score each buyer 1..5 on recency, frequency and monetary value; ``segment`` joins the digits.

    A score is ``1 + floor(5 * (rank - 1) / n)`` with ties sharing their lowest
    rank; recency is ranked descending so the most recent buyers score highest.
    """
    n = values.select(F.count(F.lit(1))).scalar()
    r = rank_by_value(values, "recency_days", "_r", descending=True)
    r = rank_by_value(r, "frequency", "_f")
    r = rank_by_value(r, "monetary", "_m")
    out = r.select(
        "customer_unique_id",
        _score("_r", n).alias("r_score"),
        _score("_f", n).alias("f_score"),
        _score("_m", n).alias("m_score"),
    )
    return out.withColumn(
        "segment", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    )


def customer_spend_top(values: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` buyers with the largest monetary value (ties by id), ranked 1..k."""
    ranked = top_k(values, [F.col("monetary").desc(), F.col("customer_unique_id").asc()], k)
    return ranked.select("rank", "customer_unique_id", "monetary", "frequency")


def _buyer_orders(model: DataFrame) -> DataFrame:
    return model.where(F.col("customer_unique_id").isNotNull()).select("customer_unique_id", "order_id", DAY_COLUMN)


def repeat_purchase_rate(model: DataFrame) -> DataFrame:
    """Per first-purchase month: buyers, buyers with two or more orders, and their share."""
    per_buyer = _buyer_orders(model).groupBy("customer_unique_id").agg(
        F.substring(F.min(DAY_COLUMN), 1, 7).alias("cohort_month"),
        F.countDistinct("order_id").alias("orders"),
    )
    agg = per_buyer.groupBy("cohort_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("buyers"),
        F.count(F.when(F.col("orders") >= 2, True)).cast("bigint").alias("repeat_buyers"),
    )
    return agg.withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))


def cohort_retention(events: DataFrame, entity_col: str, day_col: str = DAY_COLUMN) -> DataFrame:
    """Active entities per first-activity month and months since it, with the cohort's size.

    ``events`` holds one row per activity (an order, a sale) with its entity and
    day. Each task reduces its events to the distinct months per entity before they
    are shuffled, so an entity with very many events costs no more than any other.
    Every entity is active in its first month, which gives the cohort's size.
    """
    entities = events.where(F.col(entity_col).isNotNull()).groupBy(entity_col).agg(
        F.collect_set(F.trunc(F.to_date(day_col), "month")).alias("months")
    )
    active = (
        entities.select(F.array_min("months").alias("first_month"), F.explode("months").alias("month"))
        .groupBy(
            F.date_format("first_month", "yyyy-MM").alias("cohort_month"),
            F.months_between("month", "first_month").cast("int").alias("months_since"),
        )
        .agg(F.count(F.lit(1)).cast("bigint").alias("active"))
    )
    first_active = F.when(F.col("months_since") == 0, F.col("active"))
    out = active.withColumn("cohort_size", F.max(first_active).over(Window.partitionBy("cohort_month")))
    return out.select(
        "cohort_month", "months_since", "active", "cohort_size",
        safe_ratio(F.col("active"), F.col("cohort_size")).alias("retention"),
    )


def monthly_cohort_retention(model: DataFrame) -> DataFrame:
    """Active buyers per first-purchase month and months since it, with the cohort's size."""
    out = cohort_retention(_buyer_orders(model), "customer_unique_id")
    return out.withColumnRenamed("active", "active_buyers")


def seller_cohort_activity(lines: DataFrame) -> DataFrame:
    """Active sellers per first-sale month and months since it: the seller-side mirror of buyer retention.

    ``lines`` are order lines of orders in the order model, with the order's purchase day.
    """
    out = cohort_retention(lines.select("seller_id", DAY_COLUMN), "seller_id")
    return out.withColumnRenamed("active", "active_sellers")


def buyer_purchases(silver: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders (earliest day per id) with their buyer and postal prefix; orders without a customer dropped."""
    orders = first_day_orders(silver).select("order_id", "customer_id", "order_purchase_timestamp")
    buyers = customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix")
    return orders.join(buyers, "customer_id", "inner")


def purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Each buyer's orders numbered by purchase time (then id), with days since the previous one."""
    p = purchases.select("customer_unique_id", "order_id", "order_purchase_timestamp")
    pos = ordered_positions(
        p, ["customer_unique_id"], ["order_purchase_timestamp", "order_id"], ["order_purchase_timestamp"]
    )
    return pos.select(
        "customer_unique_id",
        "order_id",
        F.col("order_purchase_timestamp").alias("purchase_time"),
        F.col("_pos").cast("int").alias("order_number"),
        calendar_days_between(F.col("order_purchase_timestamp"), F.col("prev_order_purchase_timestamp"))
        .cast("int")
        .alias("days_since_previous"),
    )


def customer_address_history(purchases: DataFrame) -> DataFrame:
    """Versions of each buyer's postal prefix: a new version wherever it differs from the previous order's.

    ``valid_from`` is the first purchase of the version, ``valid_to`` the next
    version's ``valid_from`` (NULL for the current one).
    """
    known = purchases.where(F.col("customer_zip_code_prefix").isNotNull())
    order = ["order_purchase_timestamp", "order_id"]
    return value_versions(known, "customer_unique_id", "customer_zip_code_prefix", order)
