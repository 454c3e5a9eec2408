"""Declared schemas of the marketplace source tables and of the order layers.

Times arrive as text in the sources; silver and the cleansed tables carry
them as ``timestamp_ntz``. ``ingestion_date`` is the purchase day as text.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        *[(c, S) for c in ORDER_TIME_COLUMNS],
    ),
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S),
    ),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D),
    ),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", L), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S), ("review_answer_timestamp", S),
    ),
    "order_changes": _schema(
        ("order_id", S), ("order_status", S), ("order_delivered_carrier_date", S),
        ("order_delivered_customer_date", S), ("changed_at", TS),
    ),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_length", L),
        ("product_description_length", L), ("product_photos_qty", L), ("product_weight_g", L),
        ("product_length_cm", L), ("product_height_cm", L), ("product_width_cm", L),
    ),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
    "category_names": _schema(("product_category_name", S), ("product_category_name_english", S)),
}

#: Tables with text that people typed, which may hold line breaks.
FREE_TEXT_TABLES = frozenset({"order_reviews", "followup_reviews"})

RAW_ORDER_COLUMNS = [f.name for f in SOURCE_SCHEMAS["shop_orders"].fields]

BRONZE_SCHEMA = T.StructType(SOURCE_SCHEMAS["shop_orders"].fields + [T.StructField("ingestion_date", S, True)])

SILVER_SCHEMA = _schema(
    ("order_id", S), ("customer_id", S), ("order_status", S),
    *[(c, TS) for c in ORDER_TIME_COLUMNS],
    ("ingestion_date", S),
)

GOLD_SCHEMA = _schema(
    ("ingestion_date", S), ("order_status", S), ("total_orders", L), ("avg_delivery_days", D),
)


def require_columns(df, required) -> None:
    """Raise ``ValueError`` naming the columns a frame lacks; extra columns are allowed."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
