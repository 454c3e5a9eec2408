"""Jobs over a folder of source tables: each takes ``(spark, source_dir)`` and returns a DataFrame.

These are the runnable entry points of the library. Jobs that store tables
write them under a fresh folder inside the session's shared checkpoint
folder (see :mod:`orderlake.workspace`) and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from functools import cached_property

from orderlake.operators.days import DAY_COLUMN
from orderlake.operators.itemsets import basket_sets, frequent_itemsets, pair_cooccurrence
from orderlake.operators.sampling import stratified_sample
from orderlake.operators.sketches import heavy_hitters
from orderlake.plans import (
    backlog,
    changes,
    cleansing,
    customers,
    delivery,
    full_silver,
    histories,
    layers,
    learning,
    order_model,
    layer_runs,
    quarantine,
    reports,
    reviews,
    star_schema,
    timeseries,
)
from orderlake.sources.lake import (
    LakeTable,
    lake_layout,
    partition_scan,
    partitioned_write,
    replace_partitions,
    table_exists,
    table_scan,
)
from orderlake.sources.tables import read_source
from orderlake.schemas import BRONZE_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA, SOURCE_SCHEMAS
from orderlake.workspace import new_folder

BRONZE_COLUMNS = BRONZE_SCHEMA.fieldNames()
SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()
GOLD_COLUMNS = GOLD_SCHEMA.fieldNames()


class Inputs:
    """The source tables of one folder and the cleansed frames derived from them.

    Each frame is built once per job, so plans that use it twice share one
    definition and Spark can reuse its exchanges.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @cached_property
    def bronze(self) -> DataFrame:
        return layers.bronze_all_days(self.orders)

    @cached_property
    def silver(self) -> DataFrame:
        return layers.silver_orders(self.bronze)

    @cached_property
    def first_orders(self) -> DataFrame:
        """One silver row per order id. It is partitioned by that id, so further steps per order need no shuffle."""
        return layers.first_orders(self.bronze)

    @cached_property
    def gold(self) -> DataFrame:
        return layers.gold_daily_summary(self.silver)

    @cached_property
    def customers(self) -> DataFrame:
        return cleansing.clean_customers(self.table("customers"))

    @cached_property
    def items(self) -> DataFrame:
        return cleansing.clean_order_items(self.table("order_items"))

    @cached_property
    def payments(self) -> DataFrame:
        return cleansing.clean_order_payments(self.table("order_payments"))

    @cached_property
    def reviews(self) -> DataFrame:
        return cleansing.clean_order_reviews(self.table("order_reviews"))

    @cached_property
    def products(self) -> DataFrame:
        return cleansing.clean_products(self.table("products"), self.table("category_names"))

    @cached_property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @cached_property
    def centroids(self) -> DataFrame:
        return cleansing.zip_prefix_centroids(self.table("geolocation"))

    @cached_property
    def cleansed(self) -> order_model.Cleansed:
        return order_model.Cleansed(self.first_orders, self.customers, self.items, self.payments)

    @cached_property
    def facts(self) -> DataFrame:
        return order_model.order_facts(self.cleansed)

    @cached_property
    def model(self) -> DataFrame:
        return self.facts.select(*order_model.UNIFIED_COLUMNS)

    @cached_property
    def lines(self) -> DataFrame:
        return order_model.order_lines(self.items, self.model, self.products)

    @cached_property
    def delivered(self) -> DataFrame:
        return delivery.delivered_orders(self.first_orders)

    @cached_property
    def rfm(self) -> DataFrame:
        return customers.rfm_customer_values(self.model)

    @cached_property
    def winners(self) -> DataFrame:
        return changes.winning_changes(self.table("order_changes"))


def store(df: DataFrame, name: str, partition_col: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table under the shared folder and return it read back."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    if partition_col is None:
        df.write.parquet(path)
        return spark.read.parquet(path)
    table = LakeTable(path, partition_col=partition_col)
    partitioned_write(df, table)
    if not table_exists(spark, table):
        return spark.createDataFrame([], df.schema)
    return table_scan(spark, table).select(*df.columns)


def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "shop_orders")


def bronze_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze over every day of the source, not stored."""
    return layers.bronze_all_days(_orders(spark, source_dir))


def silver_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver over every day of the source, not stored."""
    return layers.silver_orders(bronze_frame(spark, source_dir))


def gold_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold over every day of the source, not stored."""
    return layers.gold_daily_summary(silver_frame(spark, source_dir))


def flagship_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and mean delivery days per purchase day and status, computed in one plan."""
    return gold_frame(spark, source_dir)


# ------------------------------------------------------------- stored layers


def _span(spark: SparkSession, source_dir: str) -> tuple[DataFrame, tuple[str, str] | None]:
    source = _orders(spark, source_dir)
    return source, layer_runs.source_span(source)


def bronze_extract_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract every purchase day of the source into a new bronze table; returns bronze."""
    source, span = _span(spark, source_dir)
    lake = new_folder(spark, "lake")
    if span is not None:
        layer_runs.build_bronze(source, lake, layer_runs.days_between(*map(layer_runs.parse_day, span)))
        return table_scan(spark, lake_layout(lake)["bronze"]).select(*BRONZE_COLUMNS)
    return layers.bronze_all_days(source).limit(0)


def silver_cleanse_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store bronze, then cleanse every stored day into a new silver table; returns silver."""
    source, span = _span(spark, source_dir)
    lake = new_folder(spark, "lake")
    if span is None:
        return layers.silver_orders(layers.bronze_all_days(source)).limit(0)
    days = layer_runs.days_between(*map(layer_runs.parse_day, span))
    written = layer_runs.build_bronze(source, lake, days)
    layer_runs.build_silver(spark, lake, written)
    return table_scan(spark, lake_layout(lake)["silver"]).select(*SILVER_COLUMNS)


def gold_daily_summary_stored(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build bronze and silver for the whole span, then gold from stored silver; returns gold."""
    return backfill_whole_span(spark, source_dir)


def backfill_whole_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill all three layers over the source's whole purchase span into a new lake."""
    source, span = _span(spark, source_dir)
    lake = new_folder(spark, "lake")
    if span is None:
        return layers.gold_daily_summary(layers.silver_orders(layers.bronze_all_days(source))).limit(0)
    return layer_runs.backfill(source, lake, span[0], span[1])


def busiest_day(source: DataFrame) -> str | None:
    """The purchase day with the most source rows (ties to the earliest), found by Spark."""
    bronze = layers.bronze_all_days(source)
    row = (
        bronze.groupBy(DAY_COLUMN)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col(DAY_COLUMN))
        .first()
    )
    return None if row is None else row[DAY_COLUMN]


def run_busiest_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily entry point run for the source's busiest purchase day in a new lake; returns its gold."""
    source = _orders(spark, source_dir)
    day = busiest_day(source)
    lake = new_folder(spark, "lake")
    if day is None:
        return layer_runs.read_gold(spark, lake, "1970-01-01", "1970-01-01")
    return layer_runs.run_day(source, lake, day)


# ------------------------------------------------------------------- reports


def chronological_gold_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.chronological_report(gold_frame(spark, source_dir))


def status_pivot_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.status_pivot(gold_frame(spark, source_dir))


def export_gold_for_bi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write gold of every day as headed CSV folders per day and read them back."""
    i = Inputs(spark, source_dir)
    span = layer_runs.source_span(i.orders)
    if span is None:
        return i.gold.limit(0)
    # Every gold day lies in the purchase span; days of the span without gold rows get no folder.
    days = layer_runs.days_between(layer_runs.parse_day(span[0]), layer_runs.parse_day(span[1]))
    return reports.export_gold_csv(i.gold, new_folder(spark, "bi-export"), days)


def layer_day_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    bronze = bronze_frame(spark, source_dir)
    silver = layers.silver_orders(bronze)
    gold = layers.gold_daily_summary(silver)
    return reports.layer_day_counts(bronze, silver, gold)


def parse_lifecycle_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.parse_timestamps(_orders(spark, source_dir))


def order_delivery_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.order_delivery_days(silver_frame(spark, source_dir))


def read_layer_range(spark: SparkSession, lake: str, layer: str, start: str, end: str) -> DataFrame:
    """Stored rows of ``layer`` for ``start``..``end``, days as text."""
    return partition_scan(spark, lake_layout(lake)[layer], start, end)


# ------------------------------------------------------------ cleansed tables


def dedup_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleansing.dedup_order_items(Inputs(spark, source_dir).table("order_items"))


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return store(Inputs(spark, source_dir).customers, "customers_clean")


def clean_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return store(Inputs(spark, source_dir).items, "order_items_clean")


def clean_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return store(Inputs(spark, source_dir).payments, "order_payments_clean")


def clean_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return store(Inputs(spark, source_dir).reviews, "order_reviews_clean")


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return store(Inputs(spark, source_dir).products, "products_clean")


def clean_order_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return store(cleansing.clean_order_changes(i.table("order_changes"), i.orders), "order_changes_clean")


def zip_prefix_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    return Inputs(spark, source_dir).centroids


def orders_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleansing.orders_quality_report(Inputs(spark, source_dir).bronze)


def quarantine_bad_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag every raw order row with its first failed check; store the failing rows apart and cleanse the others."""
    return quarantine.cleanse_fit_orders(_orders(spark, source_dir), new_folder(spark, "lake"))


def full_dataset_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleanse and store all source tables; returns the report of what each kept."""
    return full_silver.ingest_all(spark, Inputs(spark, source_dir).table, new_folder(spark, "silver"), tuple(SOURCE_SCHEMAS))


def nightly_gold_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store silver, build every gold table from it, and report totals of the stored gold tables."""
    i = Inputs(spark, source_dir)
    i.silver = store(i.silver, "silver_orders", partition_col=DAY_COLUMN)
    i.first_orders = layers.first_day_orders(i.silver)
    for name in ("customers", "items", "payments", "centroids"):
        # Everything derived from here on reads the stored table.
        setattr(i, name, store(getattr(i, name), f"silver_{name}"))
    i.rfm = i.rfm.checkpoint()
    tables = {
        "daily_orders_summary": i.gold,
        "daily_sales": order_model.daily_sales_summary(i.model),
        "customer_rfm": i.rfm.join(customers.rfm_segments(i.rfm), "customer_unique_id"),
        "postal_delivery": delivery.delivery_delay_by_zip_prefix(i.delivered, i.customers, i.centroids),
    }
    return reports.gold_totals({name: store(table, f"gold_{name}") for name, table in tables.items()})


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    names = {t for r in cleansing.RELATIONS for t in (r[1], r[3])}
    return cleansing.referential_integrity_report({n: i.table(n) for n in names})


# ---------------------------------------------------------------- order model


def unified_order_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return store(Inputs(spark, source_dir).model, "unified_orders", partition_col=DAY_COLUMN)


def sales_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store order lines as facts by day beside their four dimensions; returns the facts."""
    i = Inputs(spark, source_dir)
    orders = i.first_orders
    store(star_schema.date_dimension(orders), "dim_date")
    for name, members, key in (("customer", i.customers, "customer_id"), ("product", i.products, "product_id"), ("seller", i.sellers, "seller_id")):
        store(star_schema.with_unknown(members, key), f"dim_{name}")
    facts = star_schema.sales_facts(orders, i.items, i.customers, i.products, i.sellers)
    return store(facts, "fact_sales", partition_col=DAY_COLUMN)


def daily_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_model.daily_sales_summary(Inputs(spark, source_dir).model)


def daily_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_model.daily_sales_by_category(Inputs(spark, source_dir).lines)


def payment_method_mix_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return order_model.payment_method_mix_daily(i.payments, i.model)


def installment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_model.installment_profile(Inputs(spark, source_dir).payments)


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_model.payment_reconciliation(Inputs(spark, source_dir).model)


def seller_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return order_model.seller_performance(i.items, i.facts)


def category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return order_model.category_performance(i.lines, i.facts)


def top_categories_by_revenue_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return order_model.top_categories_by_revenue_monthly(order_model.daily_sales_by_category(i.lines))


def top_sellers_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return order_model.top_sellers_per_state(order_model.seller_performance(i.items, i.facts), i.sellers)


def freight_ratio_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_model.freight_ratio_by_category(Inputs(spark, source_dir).lines)


def freight_by_weight_band(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return order_model.freight_by_weight_band(i.items, i.table("products"))


def state_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_model.state_monthly_sales(Inputs(spark, source_dir).model)


def seller_customer_state_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return order_model.seller_customer_state_flows(i.items, i.facts, i.sellers)


def customer_seller_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return order_model.customer_seller_distance(i.items, i.facts, i.sellers, i.centroids)


# ------------------------------------------------------------------ customers


def rfm_customer_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return Inputs(spark, source_dir).rfm


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    # The values feed three rank computations; checkpointing computes them once.
    values = Inputs(spark, source_dir).rfm.checkpoint(eager=True)
    return store(customers.rfm_segments(values), "rfm_segments")


def customer_spend_top(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_spend_top(Inputs(spark, source_dir).rfm)


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.repeat_purchase_rate(Inputs(spark, source_dir).model)


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.monthly_cohort_retention(Inputs(spark, source_dir).model)


def seller_cohort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return customers.seller_cohort_activity(order_model.order_lines(i.items, i.model))


def purchase_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return customers.purchase_gaps(customers.buyer_purchases(i.first_orders, i.customers))


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    path = new_folder(spark, "customer_address_history")
    if not histories.merge_address_history(customers.buyer_purchases(i.first_orders, i.customers), path):
        return customers.customer_address_history(customers.buyer_purchases(i.first_orders, i.customers))
    return table_scan(spark, histories.address_table(path)).drop(histories.MONTH_COLUMN)


def rfm_kmeans_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.rfm_kmeans_clusters(Inputs(spark, source_dir).rfm)


def approx_distinct_buyers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Inputs(spark, source_dir).model.where(F.col("customer_unique_id").isNotNull())
    return m.groupBy(DAY_COLUMN).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.approx_count_distinct("customer_unique_id", 0.01).cast("double").alias("approx_buyers"),
    )


# ------------------------------------------------------------------- delivery


def late_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.late_deliveries(Inputs(spark, source_dir).delivered)


def delivery_delay_by_zip_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    out = delivery.delivery_delay_by_zip_prefix(i.delivered, i.customers, i.centroids)
    return store(out, "delivery_delay_by_zip_prefix")


def late_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return delivery.late_share_by_state(i.delivered, i.customers)


def approx_delivery_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return delivery.approx_delivery_days_quantiles(i.delivered, i.customers)


def delivery_days_by_seller_state(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return delivery.delivery_days_by_seller_state(i.delivered, i.items, i.sellers)


def approval_lag_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.approval_lag_by_day(Inputs(spark, source_dir).silver)


def carrier_handoff_vs_limit(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return delivery.carrier_handoff_vs_limit(i.items, i.first_orders)


def order_status_funnel_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.order_status_funnel_monthly(Inputs(spark, source_dir).silver)


def late_delivery_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    distances = order_model.customer_seller_distance(i.items, i.facts, i.sellers, i.centroids)
    feats = learning.late_delivery_features(i.facts, i.items, i.payments, i.table("products"), i.sellers, distances)
    return learning.late_delivery_classifier(feats)


# -------------------------------------------------------------------- reviews


def review_score_by_delay_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return reviews.review_score_by_delay_bucket(i.reviews, i.first_orders)


def seller_review_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return reviews.seller_review_scores(i.reviews, i.items)


def review_response_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.review_response_time(Inputs(spark, source_dir).reviews)


def review_word_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.review_word_frequencies(Inputs(spark, source_dir).reviews)


def review_score_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.review_score_classifier(Inputs(spark, source_dir).reviews)


# -------------------------------------------------------------------- changes


def apply_order_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build silver for every day, then merge the change feed into the stored days it touches."""
    i = Inputs(spark, source_dir)
    lake = _lake_with_silver(i)
    return changes_upsert(spark, lake, i.winners, refresh_gold=False)["silver"]


def refresh_gold_after_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all layers, merge the change feed into silver, then rewrite gold for the changed days."""
    i = Inputs(spark, source_dir)
    span = layer_runs.source_span(i.orders)
    lake = new_folder(spark, "lake")
    if span is not None:
        layer_runs.backfill(i.orders, lake, span[0], span[1])
    else:
        return i.gold.limit(0)
    return changes_upsert(spark, lake, i.winners, refresh_gold=True)["gold"]


def _lake_with_silver(i: Inputs) -> str:
    lake = new_folder(i.spark, "lake")
    span = layer_runs.source_span(i.orders)
    if span is not None:
        days = layer_runs.days_between(*map(layer_runs.parse_day, span))
        written = layer_runs.build_bronze(i.orders, lake, days)
        layer_runs.build_silver(i.spark, lake, written)
    return lake


def changes_upsert(spark: SparkSession, lake: str, winners: DataFrame, refresh_gold: bool) -> dict[str, DataFrame]:
    """Upsert winning changes into stored silver, rewriting only the days holding changed orders.

    With ``refresh_gold`` the same days are recomputed in gold from the merged silver.
    """
    layout = lake_layout(lake)
    silver = table_scan(spark, layout["silver"])
    days = sorted(r[0] for r in changes.changed_days(silver, winners).collect())
    if days:
        touched = partition_scan(spark, layout["silver"], days[0], days[-1], days=days)
        merged = _materialize(changes.apply_order_changes(touched, winners), "merged_silver")
        replace_partitions(merged, layout["silver"], days, clear_missing=True)
        if refresh_gold:
            # The merged rows are exactly the new silver of these days, already materialized.
            replace_partitions(layers.gold_daily_summary(merged), layout["gold"], days, clear_missing=True)
    out = {"silver": table_scan(spark, layout["silver"]).select(*SILVER_COLUMNS)}
    if refresh_gold:
        out["gold"] = table_scan(spark, layout["gold"]).select(*GOLD_COLUMNS)
    return out


def _materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, cutting its lineage.

    Needed before overwriting the partitions ``df`` was read from.
    """
    return store(df, name)


def open_orders_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open orders at the end of each day, by their newest known times."""
    i = Inputs(spark, source_dir)
    return backlog.open_orders_daily(layers.first_day_orders(changes.apply_order_changes(i.silver, i.winners)))


def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every status of every order with the time it held."""
    i = Inputs(spark, source_dir)
    return store(histories.order_status_history(i.first_orders, i.table("order_changes")), "order_status_history")


def status_transitions_from_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return changes.status_transitions(i.silver, i.winners)


# ------------------------------------------------------------------ timeseries


def rolling_7day_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeseries.rolling_7day_orders(Inputs(spark, source_dir).silver)


def order_volume_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the layers, then look for unusual days in stored gold."""
    return timeseries.order_volume_alerts(backfill_whole_span(spark, source_dir))


def days_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeseries.days_without_orders(Inputs(spark, source_dir).bronze)


def monthly_status_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeseries.monthly_status_rollup(Inputs(spark, source_dir).silver)


def purchase_weekday_hour_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeseries.purchase_weekday_hour_matrix(Inputs(spark, source_dir).silver)


def daily_order_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.daily_order_forecast(Inputs(spark, source_dir).silver)


# ------------------------------------------------------- sketches and baskets


def heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_hitters(Inputs(spark, source_dir).items, "product_id", 0.01)


def stratified_order_audit_sample(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    s = Inputs(spark, source_dir).silver.where(F.col("order_id").isNotNull())
    picked = stratified_sample(s, "order_status", [DAY_COLUMN, "order_id"], 25, seed)
    return picked.select(DAY_COLUMN, "order_id", "order_status")


def category_pair_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    return pair_cooccurrence(Inputs(spark, source_dir).lines, "order_id", "category_english")


def frequent_category_sets(spark: SparkSession, source_dir: str, min_support: float = 0.0005) -> DataFrame:
    sets = basket_sets(Inputs(spark, source_dir).lines, "order_id", "category_english")
    return frequent_itemsets(sets, min_support)
