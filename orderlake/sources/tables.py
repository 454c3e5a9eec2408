"""Source tables stored as Parquet files named after the table, in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import SOURCE_SCHEMAS


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read source table ``name``; known tables are projected to their declared columns."""
    df = spark.read.parquet(source_path(source_dir, name))
    schema = SOURCE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
