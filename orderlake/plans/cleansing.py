"""Cleansing of the marketplace tables other than orders, and source-quality audits.

Every cleanse keeps one row per business key, choosing the survivor by a
fixed column order with NULLs last (see :func:`orderlake.operators.keep_first`),
so the result does not depend on input order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import normalize_category, tidy_text, title_key, trim_space, upper_trim
from orderlake.functions.timestamps import delivery_days, parse_time
from orderlake.operators.days import DAY_COLUMN
from orderlake.operators.dedup import keep_first
from orderlake.operators.joins import bounded_broadcast
from orderlake.schemas import ORDER_TIME_COLUMNS, RAW_ORDER_COLUMNS

# Bounding box of the country's territory used to discard stray coordinates.
LAT_RANGE = (-35.0, 6.0)
LNG_RANGE = (-75.0, -30.0)


def clean_customers(customers: DataFrame) -> DataFrame:
    """One row per ``customer_id``; city trimmed plus an accent-free lower-case ``city_key``."""
    kept = keep_first(customers, ["customer_id"])
    return kept.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        trim_space("customer_city").alias("customer_city"),
        title_key("customer_city").alias("city_key"),
        upper_trim("customer_state").alias("customer_state"),
    )


def clean_order_items(items: DataFrame) -> DataFrame:
    """One row per (order_id, order_item_id); shipping deadline parsed. Unknown orders kept."""
    kept = keep_first(items, ["order_id", "order_item_id"])
    return kept.withColumn("shipping_limit_date", parse_time("shipping_limit_date"))


def dedup_order_items(items: DataFrame) -> DataFrame:
    """One row per order line, the survivor sorting first by the other columns, raw values kept."""
    return keep_first(
        items,
        ["order_id", "order_item_id"],
        order=["product_id", "seller_id", "shipping_limit_date", "price", "freight_value"],
    )


def clean_order_payments(payments: DataFrame) -> DataFrame:
    """One row per (order_id, payment_sequential); values unchanged."""
    return keep_first(
        payments,
        ["order_id", "payment_sequential"],
        order=["payment_type", "payment_installments", "payment_value"],
    )


def clean_order_reviews(reviews: DataFrame) -> DataFrame:
    """One row per (review_id, order_id); times parsed, comments trimmed (empty becomes NULL)."""
    kept = keep_first(reviews, ["review_id", "order_id"])
    return kept.select(
        "review_id",
        "order_id",
        "review_score",
        tidy_text("review_comment_title").alias("review_comment_title"),
        tidy_text("review_comment_message").alias("review_comment_message"),
        parse_time("review_creation_date").alias("review_creation_date"),
        parse_time("review_answer_timestamp").alias("review_answer_timestamp"),
    )


def clean_products(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Products with a normalized category slug and its English name (NULL when unknown)."""
    names = bounded_broadcast(
        category_names.select(
            F.col("product_category_name").alias("_slug"),
            F.col("product_category_name_english").alias("category_english"),
        )
    )
    p = products.withColumn("product_category_name", normalize_category("product_category_name"))
    joined = p.join(names, p["product_category_name"] == names["_slug"], "left")
    return joined.select(
        "product_id",
        "product_category_name",
        "category_english",
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def clean_order_changes(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct change rows, delivery texts parsed, flagged when the order exists in the source."""
    known = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    known = known.withColumn("known_order", F.lit(True))
    d = changes.distinct().join(known, "order_id", "left")
    return d.select(
        "order_id",
        "order_status",
        parse_time("order_delivered_carrier_date").alias("order_delivered_carrier_date"),
        parse_time("order_delivered_customer_date").alias("order_delivered_customer_date"),
        "changed_at",
        F.coalesce("known_order", F.lit(False)).alias("known_order"),
    )


def zip_prefix_centroids(geolocation: DataFrame) -> DataFrame:
    """One point per postal prefix: mean of its distinct in-country points and their usual state.

    Sums and counts are taken per (prefix, state) first, then combined per
    prefix, so a prefix with very many points is reduced map-side.
    """
    g = geolocation.distinct().where(
        F.col("geolocation_lat").between(*LAT_RANGE) & F.col("geolocation_lng").between(*LNG_RANGE)
    )
    per_state = g.groupBy("geolocation_zip_code_prefix", "geolocation_state").agg(
        F.sum("geolocation_lat").alias("slat"),
        F.sum("geolocation_lng").alias("slng"),
        F.count(F.lit(1)).alias("n"),
    )
    per_prefix = per_state.groupBy("geolocation_zip_code_prefix").agg(
        (F.sum("slat") / F.sum("n")).alias("lat"),
        (F.sum("slng") / F.sum("n")).alias("lng"),
        F.sum("n").cast("bigint").alias("points"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("geolocation_state").alias("state"))).alias("mode"),
    )
    return per_prefix.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        "lat",
        "lng",
        "points",
        F.col("mode.state").alias("state"),
    )


# ------------------------------------------------------------------ audits


def _bad_time(c: str) -> Column:
    return F.col(c).isNotNull() & parse_time(c).isNull()


def quarantine_reason(purchase: str = "order_purchase_timestamp") -> Column:
    """First failed check of a raw order row, NULL when the row is fit for cleansing."""
    others = [c for c in ORDER_TIME_COLUMNS if c != purchase]
    any_bad = F.lit(False)
    for c in others:
        any_bad = any_bad | _bad_time(c)
    return (
        F.when(F.col("order_id").isNull(), F.lit("null_id"))
        .when(F.col(purchase).isNull(), F.lit("null_purchase_time"))
        .when(parse_time(purchase).isNull(), F.lit("bad_purchase_time"))
        .when(F.col("order_status").isNull(), F.lit("null_status"))
        .when(any_bad, F.lit("bad_time"))
    )


def quarantine_orders(raw: DataFrame) -> DataFrame:
    """Every raw order row with ``reason``: the first check it fails, NULL when it passes."""
    return raw.select(*RAW_ORDER_COLUMNS, quarantine_reason().alias("reason"))


def orders_quality_report(bronze: DataFrame) -> DataFrame:
    """Per purchase day, counts of the defects cleansing removes or blanks.

    Whole-row repeats and conflicting copies come from one aggregate over
    all raw columns (NULLs compare equal), combined per day afterwards.
    """
    raw = [c for c in RAW_ORDER_COLUMNS]
    others = [c for c in ORDER_TIME_COLUMNS if c != "order_purchase_timestamp"]
    bad_any = F.lit(False)
    for c in others:
        bad_any = bad_any | _bad_time(c)
    status = F.col("order_status")
    nonstandard = status.isNotNull() & ((F.length(status) == 0) | (status != F.lower(F.trim(status))))
    negative = delivery_days(parse_time("order_delivered_customer_date"), parse_time("order_purchase_timestamp")) < 0
    flagged = bronze.select(
        DAY_COLUMN,
        *raw,
        F.col("order_id").isNull().cast("int").alias("_null_id"),
        status.isNull().cast("int").alias("_null_status"),
        nonstandard.cast("int").alias("_nonstandard"),
        bad_any.cast("int").alias("_bad_times"),
        F.coalesce(negative, F.lit(False)).cast("int").alias("_negative"),
    )
    whole = flagged.groupBy(DAY_COLUMN, *raw).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("_null_id").alias("_null_id"),
        F.first("_null_status").alias("_null_status"),
        F.first("_nonstandard").alias("_nonstandard"),
        F.first("_bad_times").alias("_bad_times"),
        F.first("_negative").alias("_negative"),
    )
    per_id = whole.groupBy(DAY_COLUMN, "order_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("variants"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.sum(F.col("copies") * F.col("_null_status")).alias("null_status"),
        F.sum(F.col("copies") * F.col("_nonstandard")).alias("nonstandard"),
        F.sum(F.col("copies") * F.col("_bad_times")).alias("bad_times"),
        F.sum(F.col("copies") * F.col("_negative")).alias("negative"),
    )
    report = per_id.groupBy(DAY_COLUMN).agg(
        F.sum("rows").alias("raw_rows"),
        F.sum("repeats").alias("repeated_rows"),
        F.sum(F.when(F.col("order_id").isNull(), F.col("rows")).otherwise(0)).alias("null_ids"),
        F.count(F.when(F.col("order_id").isNotNull() & (F.col("variants") > 1), True)).alias("conflicting_ids"),
        F.sum("null_status").alias("null_status"),
        F.sum("nonstandard").alias("nonstandard_status"),
        F.sum("bad_times").alias("bad_times"),
        F.sum("negative").alias("negative_delivery"),
    )
    cols = [
        "raw_rows", "repeated_rows", "null_ids", "conflicting_ids",
        "null_status", "nonstandard_status", "bad_times", "negative_delivery",
    ]
    return report.select(DAY_COLUMN, *[F.col(c).cast("bigint").alias(c) for c in cols])


# Relations between the marketplace tables: (relation name, child table, child column, parent table, parent column).
RELATIONS = (
    ("shop_orders.customer_id", "shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items.order_id", "order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments.order_id", "order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews.order_id", "order_reviews", "order_id", "shop_orders", "order_id"),
    ("order_changes.order_id", "order_changes", "order_id", "shop_orders", "order_id"),
    ("order_items.product_id", "order_items", "product_id", "products", "product_id"),
    ("order_items.seller_id", "order_items", "seller_id", "sellers", "seller_id"),
    ("products.product_category_name", "products", "product_category_name", "category_names", "product_category_name"),
)


def dangling_references(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, name: str) -> DataFrame:
    """One row: non-NULL child values, those matching no parent value, and their distinct count.

    Child values are first counted per value (map-side combined), so the join
    sees one row per distinct value rather than every child row.
    """
    per_value = child.where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("_v")).agg(
        F.count(F.lit(1)).alias("n")
    )
    parents = parent.select(F.col(parent_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    parents = parents.withColumn("_found", F.lit(True))
    j = per_value.join(parents, "_v", "left")
    return j.agg(
        F.lit(name).alias("relation"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("dangling_rows"),
        F.count(F.when(F.col("_found").isNull(), True)).cast("bigint").alias("dangling_keys"),
    )


def referential_integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Dangling child rows and keys for every relation between the marketplace tables."""
    parts = [
        dangling_references(tables[ct], cc, tables[pt], pc, name) for name, ct, cc, pt, pc in RELATIONS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
