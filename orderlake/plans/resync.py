"""Find stored days that no longer match the source, and rebuild only those.

Orders arrive late and change after their day was extracted. Both sides are first reduced to
one checksum per day, which moves no order between machines. Whole rows are compared only
for days whose checksums differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.days import DAY_COLUMN, day_in
from orderlake.plans.layer_runs import replace_days
from orderlake.plans.layers import bronze_all_days
from orderlake.sources.lake import lake_layout, partition_scan, table_exists, table_scan
from orderlake.workspace import new_folder


def _checksum(columns: list[str]) -> Column:
    """A sum of row hashes: equal for the same rows in any order, repeats included."""
    # A hash skips NULLs, so each column also tells whether it is one.
    values = [v for c in columns for v in (F.col(c), F.col(c).isNull())]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")) for seed in (1, 2)]
    return F.struct(F.count(F.lit(1)), *sums)


def _differing_days(stored: DataFrame, source: DataFrame, columns: list[str]) -> tuple[DataFrame, list[str]]:
    """Rows per day on both sides, and the days whose rows differ."""
    sides = [df.groupBy(DAY_COLUMN).agg(F.count(F.lit(1)).alias(f"{name}_rows"), _checksum(columns).alias(name)) for name, df in (("stored", stored), ("source", source))]
    days = sides[0].join(sides[1], DAY_COLUMN, "full")
    counts = [F.coalesce(f"{name}_rows", F.lit(0)).cast("bigint").alias(f"{name}_rows") for name in ("stored", "source")]
    days = days.select(DAY_COLUMN, *counts, (~F.col("stored").eqNullSafe(F.col("source"))).alias("rebuilt")).checkpoint()
    return days, sorted(row[DAY_COLUMN] for row in days.where("rebuilt").select(DAY_COLUMN).collect())


def _row_differences(stored: DataFrame, source: DataFrame, columns: list[str]) -> DataFrame:
    """Per day, how many source rows the stored ones lack and the other way round; each row counts as often as it occurs."""
    sides = stored.select(DAY_COLUMN, *columns, F.lit(-1).alias("side")).union(source.select(DAY_COLUMN, *columns, F.lit(1).alias("side")))
    surplus = sides.groupBy(DAY_COLUMN, *columns).agg(F.sum("side").alias("surplus")).where("surplus <> 0")
    return surplus.groupBy(DAY_COLUMN).agg(
        F.sum(F.greatest("surplus", F.lit(0))).alias("missing_rows"), F.sum(F.greatest(-F.col("surplus"), F.lit(0))).alias("obsolete_rows")
    )


def resync_stale_days(spark: SparkSession, source: DataFrame, lake: str) -> DataFrame:
    """Rebuild every layer for the days on which stored bronze and ``source`` differ.

    Afterwards bronze holds exactly the source's readable orders; a day that the source no longer has
    is cleared. Matching days aren't written. Extra source columns count too. Returns one row per
    day of either side, as counted before: ``stored_rows``, ``source_rows``, ``missing_rows`` (in the source only),
    ``obsolete_rows`` (stored only) and ``rebuilt``.
    """
    bronze, present = lake_layout(lake)["bronze"], bronze_all_days(source)
    columns = [c for c in present.columns if c != DAY_COLUMN]
    exists = table_exists(spark, bronze)
    stored = table_scan(spark, bronze) if exists else present.limit(0)
    days, stale = _differing_days(stored, present, columns)
    none = F.lit(0).cast("bigint")
    if not stale:
        return days.select(DAY_COLUMN, "stored_rows", "source_rows", none.alias("missing_rows"), none.alias("obsolete_rows"), "rebuilt")
    if exists:
        stored = partition_scan(spark, bronze, stale[0], stale[-1], days=stale)
    wanted = present.where(day_in(DAY_COLUMN, stale))
    differences = _row_differences(stored, wanted, columns)
    report = days.join(differences, DAY_COLUMN, "left").select(
        DAY_COLUMN,
        "stored_rows",
        "source_rows",
        F.coalesce("missing_rows", none).alias("missing_rows"),
        F.coalesce("obsolete_rows", none).alias("obsolete_rows"),
        "rebuilt",
    )
    # The report tells what was stored before, so it is written down before anything changes.
    written = new_folder(spark, "resync-report")
    report.write.parquet(written)
    replace_days(source, lake, stale)
    return spark.read.schema(report.schema).parquet(written)
