"""The unified order model and the sales analytics built on it.

Items and payments are totalled per order *before* joining, so no line is
counted twice. Both totals come out of an aggregate keyed by ``order_id``,
and the orders side is keyed by ``order_id`` too, so Spark joins the three
without re-shuffling them; only the customer lookup shuffles on ``customer_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.numeric import haversine_km, money_sum, round_half_away, safe_ratio
from orderlake.functions.text import upper_trim
from orderlake.functions.timestamps import calendar_days_between, delivery_days
from orderlake.operators.aggregates import top_k_per_group
from orderlake.operators.days import DAY_COLUMN
from orderlake.plans.layers import first_day_orders

UNIFIED_COLUMNS = [
    "order_id",
    DAY_COLUMN,
    "order_status",
    "customer_unique_id",
    "customer_state",
    "item_count",
    "items_price",
    "freight_total",
    "payment_count",
    "payment_total",
]


@dataclass(frozen=True)
class Cleansed:
    """The cleansed inputs the order model and its analytics read."""

    silver: DataFrame
    customers: DataFrame
    items: DataFrame
    payments: DataFrame
    products: DataFrame | None = None
    sellers: DataFrame | None = None
    centroids: DataFrame | None = None


def item_totals(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        money_sum("price").alias("items_price"),
        money_sum("freight_value").alias("freight_total"),
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        money_sum("payment_value").alias("payment_total"),
    )


def order_facts(c: Cleansed) -> DataFrame:
    """One row per distinct non-NULL silver order id (earliest day) with its buyer and totals.

    Carries the silver lifecycle times and the buyer's postal prefix besides
    the unified-model columns, for the delivery and distance analytics.
    """
    orders = first_day_orders(c.silver)
    totals = orders.join(item_totals(c.items), "order_id", "left").join(
        payment_totals(c.payments), "order_id", "left"
    )
    buyers = c.customers.select(
        "customer_id", "customer_unique_id", "customer_state", "customer_zip_code_prefix"
    )
    joined = totals.join(buyers, "customer_id", "left")
    return joined.select(
        "order_id",
        DAY_COLUMN,
        "order_status",
        "customer_id",
        "customer_unique_id",
        "customer_state",
        "customer_zip_code_prefix",
        F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
        F.coalesce("items_price", F.lit(0.0)).alias("items_price"),
        F.coalesce("freight_total", F.lit(0.0)).alias("freight_total"),
        F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"),
        F.coalesce("payment_total", F.lit(0.0)).alias("payment_total"),
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )


def unified_order_model(c: Cleansed) -> DataFrame:
    """The unified analytical order model: one row per order with buyer, item and payment totals."""
    return order_facts(c).select(*UNIFIED_COLUMNS)


def daily_sales_summary(model: DataFrame) -> DataFrame:
    """Orders, items, merchandise, freight and payments per purchase day."""
    agg = model.groupBy(DAY_COLUMN).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("item_count").cast("bigint").alias("items"),
        money_sum("items_price").alias("gross_merchandise"),
        money_sum("freight_total").alias("freight"),
        money_sum("payment_total").alias("payments"),
    )
    return agg.withColumn("average_ticket", F.col("payments") / F.col("orders"))


def order_lines(items: DataFrame, model: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Cleansed lines of orders in the model, with the order's day (and the product's category)."""
    lines = items.join(model.select("order_id", DAY_COLUMN), "order_id", "inner")
    if products is not None:
        lines = lines.join(products.select("product_id", "category_english"), "product_id", "left")
    return lines


def daily_sales_by_category(lines: DataFrame) -> DataFrame:
    """Items, distinct orders and revenue per purchase day and English category (NULL is a group)."""
    per_order = lines.groupBy(DAY_COLUMN, "category_english", "order_id").agg(
        F.count(F.lit(1)).alias("n"), money_sum("price").alias("rev")
    )
    return per_order.groupBy(DAY_COLUMN, "category_english").agg(
        F.sum("n").cast("bigint").alias("items"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        money_sum("rev").alias("revenue"),
    )


def payment_method_mix_daily(payments: DataFrame, model: DataFrame) -> DataFrame:
    """Payments, orders, value and share of the day's value per day and payment type."""
    p = payments.join(model.select("order_id", DAY_COLUMN), "order_id", "inner")
    per_order = p.groupBy(DAY_COLUMN, "payment_type", "order_id").agg(
        F.count(F.lit(1)).alias("n"), money_sum("payment_value").alias("v")
    )
    agg = per_order.groupBy(DAY_COLUMN, "payment_type").agg(
        F.sum("n").cast("bigint").alias("payments"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        money_sum("v").alias("payment_value"),
    )
    day_total = F.sum(F.col("payment_value").cast("decimal(38,10)")).over(Window.partitionBy(DAY_COLUMN)).cast("double")
    return agg.withColumn("share_of_value", safe_ratio(F.col("payment_value"), day_total))


def installment_profile(payments: DataFrame) -> DataFrame:
    """Payments and value per payment type and number of instalments."""
    agg = payments.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"), money_sum("payment_value").alias("total_value")
    )
    return agg.withColumn("mean_value", F.col("total_value") / F.col("payments"))


def payment_reconciliation(model: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Orders with items and payments whose rounded difference exceeds ``tolerance``."""
    m = model.where((F.col("item_count") > 0) & (F.col("payment_count") > 0))
    items_total = F.col("items_price") + F.col("freight_total")
    diff = round_half_away(F.col("payment_total") - items_total, 2)
    out = m.select("order_id", items_total.alias("items_total"), "payment_total", diff.alias("difference"))
    return out.where(~F.col("difference").between(-tolerance, tolerance))


def _late(delivered: str, estimated: str):
    return calendar_days_between(delivered, estimated) > 0


def seller_performance(items: DataFrame, facts: DataFrame) -> DataFrame:
    """Per seller: orders, lines, revenue, freight, delivered and late orders, late share.

    Lines are reduced to one row per (seller, order) first, so distinct-order
    counts are plain counts and a seller holding a tenth of all lines is
    combined map-side.
    """
    o = facts.select(
        "order_id",
        F.col("order_delivered_customer_date").isNotNull().alias("delivered"),
        (
            F.col("order_delivered_customer_date").isNotNull()
            & F.col("order_estimated_delivery_date").isNotNull()
            & F.coalesce(_late("order_delivered_customer_date", "order_estimated_delivery_date"), F.lit(False))
        ).alias("late"),
    )
    per_order = items.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("n"), money_sum("price").alias("rev"), money_sum("freight_value").alias("fr")
    )
    j = per_order.join(o, "order_id", "inner")
    agg = j.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("n").cast("bigint").alias("items"),
        money_sum("rev").alias("revenue"),
        money_sum("fr").alias("freight"),
        F.count(F.when(F.col("delivered"), True)).cast("bigint").alias("delivered_orders"),
        F.count(F.when(F.col("late"), True)).cast("bigint").alias("late_orders"),
    )
    return agg.withColumn("late_share", safe_ratio(F.col("late_orders"), F.col("delivered_orders")))


def category_performance(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Per English category: orders, lines, revenue and mean delivery days over distinct orders."""
    days = facts.select("order_id", delivery_days().alias("dd"))
    per_order = lines.groupBy("category_english", "order_id").agg(
        F.count(F.lit(1)).alias("n"), money_sum("price").alias("rev")
    )
    j = per_order.join(days, "order_id", "inner")
    return j.groupBy("category_english").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("n").cast("bigint").alias("items"),
        money_sum("rev").alias("revenue"),
        F.avg("dd").alias("avg_delivery_days"),
    )


def top_categories_by_revenue_monthly(by_category_day: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` English categories with the most revenue in each purchase month."""
    monthly = (
        by_category_day.where(F.col("category_english").isNotNull())
        .groupBy(F.substring(DAY_COLUMN, 1, 7).alias("month"), "category_english")
        .agg(money_sum("revenue").alias("revenue"))
    )
    ranked = top_k_per_group(monthly, ["month"], [F.col("revenue").desc(), F.col("category_english").asc()], k)
    return ranked.select("month", F.col("rank").cast("int"), "category_english", "revenue")


def top_sellers_per_state(performance: DataFrame, sellers: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` sellers with the most revenue in each seller state."""
    s = sellers.select("seller_id", upper_trim("seller_state").alias("seller_state"))
    j = performance.select("seller_id", "revenue").join(s, "seller_id", "inner")
    ranked = top_k_per_group(j, ["seller_state"], [F.col("revenue").desc(), F.col("seller_id").asc()], k)
    return ranked.select("seller_state", F.col("rank").cast("int"), "seller_id", "revenue")


def freight_ratio_by_category(lines: DataFrame) -> DataFrame:
    """Freight relative to merchandise value per English category (NULL category is a group)."""
    agg = lines.groupBy("category_english").agg(
        money_sum("price").alias("price_total"), money_sum("freight_value").alias("freight_total")
    )
    return agg.withColumn("freight_ratio", safe_ratio(F.col("freight_total"), F.col("price_total")))


# Weight classes in grams: (label, lower bound inclusive).
WEIGHT_BANDS = (("0-499", 0), ("500-1999", 500), ("2000-4999", 2000), ("5000-14999", 5000), ("15000+", 15000))


def weight_band(c):
    """Weight class label of a weight in grams (NULL for NULL or negative weights)."""
    out = F.lit(None).cast("string")
    for label, lower in WEIGHT_BANDS:
        out = F.when(c >= lower, F.lit(label)).otherwise(out)
    return out


def freight_by_weight_band(items: DataFrame, products: DataFrame) -> DataFrame:
    """Mean freight and price per line by the product's weight class."""
    p = products.where(F.col("product_weight_g").isNotNull()).select("product_id", "product_weight_g")
    j = items.join(p, "product_id", "inner")
    return j.groupBy(weight_band(F.col("product_weight_g")).alias("band")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.avg("freight_value").alias("mean_freight"),
        F.avg("price").alias("mean_price"),
    )


def state_monthly_sales(model: DataFrame) -> DataFrame:
    """Orders, distinct buyers and payments per customer state (NULL is a group) and month."""
    return model.groupBy(
        upper_trim("customer_state").alias("customer_state"), F.substring(DAY_COLUMN, 1, 7).alias("month")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.countDistinct("customer_unique_id").cast("bigint").alias("buyers"),
        money_sum("payment_total").alias("payments"),
    )


def seller_customer_state_flows(items: DataFrame, facts: DataFrame, sellers: DataFrame) -> DataFrame:
    """Lines, freight and mean delivery days per (seller state, customer state) pair."""
    s = sellers.select("seller_id", upper_trim("seller_state").alias("seller_state"))
    o = facts.select("order_id", upper_trim("customer_state").alias("customer_state"), delivery_days().alias("dd"))
    j = items.join(o, "order_id", "inner").join(s, "seller_id", "inner")
    j = j.where(F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull())
    return j.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        money_sum("freight_value").alias("freight_total"),
        F.avg("dd").alias("avg_delivery_days"),
    )


def customer_seller_distance(
    items: DataFrame, facts: DataFrame, sellers: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Great-circle km between the buyer's and the seller's postal-prefix centre for every line."""
    # Prefixes have five digits, so there are at most 100,000 points.
    pts = F.broadcast(centroids.select("zip_code_prefix", "lat", "lng"))
    buyer = facts.select("order_id", "customer_zip_code_prefix").join(
        pts.select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"),
                   F.col("lat").alias("b_lat"), F.col("lng").alias("b_lng")),
        "customer_zip_code_prefix",
        "left",
    )
    seller = sellers.select("seller_id", "seller_zip_code_prefix").join(
        pts.select(F.col("zip_code_prefix").alias("seller_zip_code_prefix"),
                   F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")),
        "seller_zip_code_prefix",
        "left",
    )
    j = items.select("order_id", "order_item_id", "seller_id").join(buyer, "order_id", "inner")
    j = j.join(seller.select("seller_id", "s_lat", "s_lng"), "seller_id", "left")
    return j.select(
        "order_id",
        "order_item_id",
        "seller_id",
        haversine_km(F.col("b_lat"), F.col("b_lng"), F.col("s_lat"), F.col("s_lng")).alias("distance_km"),
    )
