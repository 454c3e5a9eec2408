"""Sources and sinks: source tables, day-partitioned lake tables, CSV files and JDBC databases."""
from orderlake.sources.lake import (
    LakeTable,
    check_schema,
    lake_layout,
    partition_scan,
    partitioned_write,
    replace_partitions,
    stored_days,
    table_exists,
    table_scan,
)

__all__ = [
    "LakeTable",
    "check_schema",
    "lake_layout",
    "partition_scan",
    "partitioned_write",
    "replace_partitions",
    "stored_days",
    "table_exists",
    "table_scan",
]
