import pytest
from pyspark.sql import functions as F

from golden import source, without_note
from orderlake.plans.layers import bronze_all_days
from orderlake.sources.lake import (
    LakeTable,
    partition_scan,
    partitioned_write,
    replace_partitions,
    stored_days,
    table_scan,
)


def _bronze(spark):
    return without_note(bronze_all_days(source(spark)))


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_replace_keeps_other_days_and_is_rerunnable(spark, tmp_dir):
    table = LakeTable(f"{tmp_dir}/bronze")
    bronze = _bronze(spark)
    partitioned_write(bronze, table)
    new = bronze.where(F.col("ingestion_date") == "2017-10-02").withColumn("order_status", F.upper("order_status"))
    replace_partitions(new, table, ["2017-10-02"])
    replace_partitions(new, table, ["2017-10-02"])
    want = bronze.where(F.col("ingestion_date") != "2017-10-02").unionByName(new)
    assert _rows(table_scan(spark, table).select(*bronze.columns)) == _rows(want)


def test_stray_row_fails_and_leaves_table_unchanged(spark, tmp_dir):
    table = LakeTable(f"{tmp_dir}/bronze")
    bronze = _bronze(spark)
    partitioned_write(bronze, table)
    before = _rows(table_scan(spark, table))
    with pytest.raises(Exception):
        replace_partitions(bronze, table, ["2017-10-02"])
    assert _rows(table_scan(spark, table)) == before


def test_changed_schema_is_rejected(spark, tmp_dir):
    table = LakeTable(f"{tmp_dir}/bronze")
    bronze = _bronze(spark)
    partitioned_write(bronze, table)
    with pytest.raises(ValueError):
        replace_partitions(bronze.withColumn("extra", F.lit(1)).where("ingestion_date = '2017-10-02'"), table, ["2017-10-02"])


def test_named_day_without_rows_is_cleared(spark, tmp_dir):
    table = LakeTable(f"{tmp_dir}/bronze")
    bronze = _bronze(spark)
    partitioned_write(bronze, table)
    replace_partitions(bronze.limit(0), table, ["2017-10-03"])
    assert stored_days(spark, table) == ["2017-10-02", "2017-10-05"]


def test_partition_scan_prunes_and_reads_day_as_text(spark, tmp_dir):
    table = LakeTable(f"{tmp_dir}/bronze")
    partitioned_write(_bronze(spark), table)
    df = partition_scan(spark, table, "2017-10-03", "2017-10-04")
    assert dict(df.dtypes)["ingestion_date"] == "string"
    assert {r[0] for r in df.select("ingestion_date").distinct().collect()} == {"2017-10-03"}
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "ingestion_date" in plan.split("PartitionFilters")[1][:200]
    assert partition_scan(spark, table, "2016-01-01", "2016-01-31").count() == 0


def test_missing_table_error_names_the_location(spark, tmp_dir):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        partition_scan(spark, LakeTable(f"{tmp_dir}/nowhere"), "2017-10-02")
