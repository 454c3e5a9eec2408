"""Review analytics: scores against lateness and sellers, answer times and comment words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.timestamps import calendar_days_between, hours_between, month_text
from orderlake.operators.aggregates import top_k_per_group
from orderlake.plans.layers import first_day_orders

# A word is a maximal run of Unicode letters; everything else separates words.
NON_LETTERS = r"[^\p{L}]+"


def delay_bucket(delivered: str, estimated: str):
    """Lateness class of an order from its delivery and estimated times."""
    delay = calendar_days_between(delivered, estimated)
    return (
        F.when(F.col(delivered).isNull() | F.col(estimated).isNull(), F.lit("not_delivered"))
        .when(delay <= 0, F.lit("on_time"))
        .when(delay <= 3, F.lit("late_1_3"))
        .when(delay <= 7, F.lit("late_4_7"))
        .otherwise(F.lit("late_8_plus"))
    )


def review_score_by_delay_bucket(reviews: DataFrame, silver: DataFrame) -> DataFrame:
    """Reviews, mean score and share of scores 1-2 per lateness class of the order."""
    o = first_day_orders(silver).select(
        "order_id", delay_bucket("order_delivered_customer_date", "order_estimated_delivery_date").alias("bucket")
    )
    r = reviews.where(F.col("review_score").isNotNull()).join(o, "order_id", "inner")
    return r.groupBy("bucket").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.avg("review_score").alias("avg_score"),
        F.avg(F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0)).alias("low_share"),
    )


def seller_review_scores(reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Mean review score per seller; a review counts once for every seller in its order."""
    sellers = items.select("order_id", "seller_id").distinct()
    r = reviews.where(F.col("review_score").isNotNull()).select("review_id", "order_id", "review_score")
    return r.join(sellers, "order_id", "inner").groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"), F.avg("review_score").alias("avg_score")
    )


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Per survey month: answered reviews, mean hours to answer and the share answered within 24 h."""
    r = reviews.where(F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull())
    hours = hours_between("review_answer_timestamp", "review_creation_date")
    return r.groupBy(month_text("review_creation_date").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.avg(hours).alias("mean_answer_hours"),
        F.avg(F.when(hours <= 24, 1.0).otherwise(0.0)).alias("within_24h_share"),
    )


def review_words(reviews: DataFrame) -> DataFrame:
    """One row per word occurrence in a scored comment: score, lower-case word, and ``first`` at its first one in the review."""
    r = reviews.where(F.col("review_score").isNotNull() & F.col("review_comment_message").isNotNull())
    found = F.filter(F.split("review_comment_message", NON_LETTERS), lambda w: F.length(w) > 0)
    r = r.select("review_score", F.sort_array(F.transform(found, F.lower)).alias("words"))
    # In sorted order equal words are neighbours, so a review's distinct words are known without a shuffle.
    first = F.transform("words", lambda w, i: F.struct(w.alias("word"), (~w.eqNullSafe(F.get("words", i - 1))).alias("first")))
    return r.select("review_score", F.inline(first))


def review_word_frequencies(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most used words per score, with occurrences and the reviews containing them.

    ``reviews`` has one row per review, as cleansing leaves it.
    """
    per_word = review_words(reviews).groupBy("review_score", "word").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_if("first").alias("reviews")
    )
    ranked = top_k_per_group(per_word, ["review_score"], [F.col("occurrences").desc(), F.col("word").asc()], k)
    return ranked.select("review_score", F.col("rank").cast("int"), "word", "occurrences", "reviews")
