"""Cleanse and store every table of the marketplace in one run, and report what each kept."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.text import title_key, trim_space, upper_trim
from orderlake.operators.days import DAY_COLUMN
from orderlake.plans import cleansing
from orderlake.plans.layers import bronze_all_days, silver_orders
from orderlake.sources.lake import LakeTable, partitioned_write, table_exists, table_scan

REPORT = "table_name string, raw_rows bigint, repeated_rows bigint, silver_rows bigint"


def tidy_places(places: DataFrame, prefix: str) -> DataFrame:
    """Distinct rows with city and state tidied, and ``city_key`` for grouping the city's spellings."""
    city, state = f"{prefix}_city", f"{prefix}_state"
    return places.distinct().withColumns({city: trim_space(city), state: upper_trim(state), "city_key": title_key(city)})


def silver_tables(source: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The cleansed form of each source table. Rows whose parent is missing are kept."""
    return {
        "shop_orders": silver_orders(bronze_all_days(source["shop_orders"])),
        "customers": cleansing.clean_customers(source["customers"]),
        "order_items": cleansing.clean_order_items(source["order_items"]),
        "order_payments": cleansing.clean_order_payments(source["order_payments"]),
        "order_reviews": cleansing.clean_order_reviews(source["order_reviews"]),
        "order_changes": cleansing.clean_order_changes(source["order_changes"], source["shop_orders"]),
        "products": cleansing.clean_products(source["products"], source["category_names"]),
        "sellers": tidy_places(source["sellers"], "seller"),
        "geolocation": tidy_places(source["geolocation"], "geolocation"),
        "category_names": source["category_names"],
    }


def distinct_count(df: DataFrame) -> int:
    """Number of distinct whole rows, NULLs comparing equal. Only two hashes of each row are shuffled."""
    values = [v for c in df.columns for v in (F.col(c), F.col(c).isNull())]
    return df.select(*[F.xxhash64(F.lit(seed), *values).alias(f"h{seed}") for seed in (1, 2)]).distinct().count()


def ingest_all(spark: SparkSession, read: Callable[[str], DataFrame], folder: str, tables: tuple[str, ...]) -> DataFrame:
    """Store the silver form of ``tables`` under ``folder``, orders by purchase day, and the report beside them.

    Each table is replaced whole, so a second run gives the same tables. Returns the report: ``raw_rows``,
    ``repeated_rows`` (raw rows less distinct ones) and ``silver_rows`` of each table. Row counts of
    stored tables come from file footers.
    """
    source = {name: read(name) for name in tables}
    report = []
    for name, silver in silver_tables(source).items():
        path = f"{folder.rstrip('/')}/{name}"
        if DAY_COLUMN in silver.columns:
            table = LakeTable(path)
            partitioned_write(silver, table, mode="overwrite")
            held = table_scan(spark, table).count() if table_exists(spark, table) else 0
        else:
            silver.write.mode("overwrite").parquet(path)
            held = spark.read.schema(silver.schema).parquet(path).count()
        raw = source[name].count()
        report.append((name, raw, raw - distinct_count(source[name]), held))
    told = spark.createDataFrame(report, REPORT)
    told.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/ingest_report")
    return told
