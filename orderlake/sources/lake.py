"""Day-partitioned tables on a file system: scan, first write and day replacement.

A table is a folder of Parquet (or headed CSV) files laid out as
``<path>/ingestion_date=yyyy-MM-dd/``. Replacing days uses Spark's dynamic
partition overwrite: files are staged and only the partitions present in
the new rows are swapped in when the job commits, so every other day keeps
its files. On top of that, :func:`replace_partitions`

* fails the job (before commit, leaving the table unchanged) when a row
  belongs to a day that was not named,
* rejects rows whose schema differs from the stored one,
* optionally clears named days that received no rows.

Only one writer per table at a time is supported; readers during a commit
may see a partly swapped table. After a crash during commit, rerun the range.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.days import DAY_COLUMN, day_in, day_range, days_between

#: Folders inside a day that hold the rows of one streamed batch each.
BATCH_COLUMN = "batch"
BATCH_PREFIX = f"{BATCH_COLUMN}="
#: Up to so many days are listed by name instead of all.
LISTED_BY_NAME = 1000
#: Days that are cleared at the same time.
CLEARED_AT_ONCE = 16


@dataclass(frozen=True)
class LakeTable:
    """A day-partitioned table: its location, file format and partition column.

    ``schema`` is required for formats that do not store one (CSV); it lists
    the data columns followed by the partition column.
    """

    path: str
    fmt: str = "parquet"
    partition_col: str = DAY_COLUMN
    schema: T.StructType | None = None
    options: dict = field(default_factory=dict, hash=False, compare=False)
    read_options: dict = field(default_factory=dict, hash=False, compare=False)


def lake_layout(root: str) -> dict[str, LakeTable]:
    """The three order layers kept under one lake folder."""
    root = root.rstrip("/")
    return {
        "bronze": LakeTable(f"{root}/bronze/orders"),
        "silver": LakeTable(f"{root}/silver/orders"),
        "gold": LakeTable(f"{root}/gold/daily_orders_summary"),
    }


# ---------------------------------------------------------------- file system


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _entries(spark: SparkSession, table: LakeTable, days: Sequence[str] | None = None) -> dict[str, frozenset]:
    """Names in the folder of each stored day (or of the named ``days``): data files and streamed batches.

    One glob that lists only the wanted folders, or all of them for a very long list of days;
    a day without data is left out.
    """
    fs, root = _fs_path(spark, table.path)
    jvm = spark.sparkContext._jvm
    prefix = f"{table.partition_col}="
    wanted = "*" if days is None or len(days) > LISTED_BY_NAME else "{" + ",".join(days) + "}"
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, f"{prefix}{wanted}/[^._]*"))
    if not statuses:
        return {}
    out: dict[str, set] = {}
    for path in map(str, jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)):
        folder, _, name = path.rpartition("/")
        out.setdefault(folder.rpartition("/")[2][len(prefix) :], set()).add(name)
    named = out.keys() if days is None else out.keys() & set(days)
    return {day: frozenset(out[day]) for day in sorted(named)}


def table_exists(spark: SparkSession, table: LakeTable) -> bool:
    """True when the table holds data for at least one day (a folder left by a write of no rows,
    or whose days were all cleared, counts as absent)."""
    return bool(_entries(spark, table))


def stored_days(spark: SparkSession, table: LakeTable) -> list[str]:
    """Days that have data files, from a listing of names (no data read)."""
    return list(_entries(spark, table))


def _clear_day(spark: SparkSession, table: LakeTable, day: str, schema: T.StructType) -> None:
    """Overwrite one day with no rows, which leaves its folder without data files."""
    none = spark.createDataFrame([], schema).write.format(table.fmt).partitionBy(table.partition_col)
    none.mode("overwrite").option("partitionOverwriteMode", "static").save(_day_dir(table, day))


# ---------------------------------------------------------------------- reads


def _day_dir(table: LakeTable, day: str) -> str:
    return f"{table.path.rstrip('/')}/{table.partition_col}={day}"


def _read_schema(spark: SparkSession, table: LakeTable, entries: dict[str, frozenset]) -> T.StructType:
    """Stored schema with the partition column as text, never an inferred date.

    Taken from the declared schema, else from one stored file or streamed batch.
    """
    if table.schema is not None:
        return table.schema
    day, names = next(iter(entries.items()))
    inferred = spark.read.format(table.fmt).options(**table.options).load(f"{_day_dir(table, day)}/{min(names)}").schema
    fields = [f for f in inferred.fields if f.name != table.partition_col]
    return T.StructType(fields + [T.StructField(table.partition_col, T.StringType(), True)])


def _load(spark: SparkSession, table: LakeTable, entries: dict[str, frozenset], whole: bool) -> DataFrame:
    """Rows of the days in ``entries``; ``whole`` says that these are all days of the table.

    Streams keep each batch in a folder of its own inside the day. Spark reads only folders of
    equal depth together, so those are read apart from the files that lie in the day itself.
    """
    schema = _read_schema(spark, table, entries)
    reader = spark.read.format(table.fmt).options(**{**table.options, **table.read_options})
    reader = reader.schema(schema).option("basePath", table.path)
    streamed = {d for d, names in entries.items() if any(n.startswith(BATCH_PREFIX) for n in names)}
    if not streamed:
        return reader.load(table.path if whole else [_day_dir(table, d) for d in entries])
    rows = reader.load([f"{_day_dir(table, d)}/{BATCH_PREFIX}*" for d in entries if d in streamed]).select(*schema.names)
    direct = [d for d, names in entries.items() if any(not n.startswith(BATCH_PREFIX) for n in names)]
    if direct:
        files = [f"{_day_dir(table, d)}/part-*" if d in streamed else _day_dir(table, d) for d in direct]
        rows = rows.unionByName(reader.load(files).select(*schema.names))
    return rows


def table_scan(spark: SparkSession, table: LakeTable) -> DataFrame:
    """All days of a table. A missing table raises ``FileNotFoundError`` naming its location."""
    entries = _entries(spark, table)
    if not entries:
        raise FileNotFoundError(f"table not found at {table.path}")
    return _load(spark, table, entries, whole=True)


def partition_scan(
    spark: SparkSession,
    table: LakeTable,
    start: str | dt.date,
    end: str | dt.date | None = None,
    days: Sequence[str] | None = None,
) -> DataFrame:
    """Stored rows of the days from ``start`` to ``end`` (or of the listed ``days``).

    Only the folders of stored days in range are listed and read, and the
    partition predicate stays in the plan (``PartitionFilters``). A day
    without a folder contributes no rows; a missing table is an error.
    """
    s, e = day_range(start, end)
    wanted = sorted(set(days)) if days is not None else days_between(s, e)
    present = _entries(spark, table, wanted)
    if not present:
        entries = _entries(spark, table)
        if not entries:
            raise FileNotFoundError(f"table not found at {table.path}")
        return spark.createDataFrame([], _read_schema(spark, table, entries))
    return _load(spark, table, present, whole=False).where(day_in(table.partition_col, list(present)))


# --------------------------------------------------------------------- writes


def _comparable(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(spark: SparkSession, df: DataFrame, table: LakeTable) -> None:
    """Raise ``ValueError`` when ``df`` does not have the stored columns and types."""
    entries = _entries(spark, table)
    if not entries:
        return
    stored = _comparable(_read_schema(spark, table, entries))
    given = _comparable(df.schema)
    if sorted(stored) != sorted(given):
        raise ValueError(f"schema of new rows {given} differs from the table at {table.path}: {stored}")


def _ordered(df: DataFrame, table: LakeTable) -> DataFrame:
    cols = [c for c in df.columns if c != table.partition_col] + [table.partition_col]
    return df.select(*cols)


def _writer(df: DataFrame, table: LakeTable):
    # REBALANCE on the day lets adaptive execution split a heavy day into
    # several right-sized files and merge small days, instead of one task per day.
    w = df.hint("rebalance", table.partition_col).write.format(table.fmt).options(**table.options)
    return w.partitionBy(table.partition_col)


def partitioned_write(df: DataFrame, table: LakeTable, mode: str = "errorifexists") -> None:
    """First write of a table, laid out by its partition column."""
    _writer(_ordered(df, table), table).mode(mode).save(table.path)


def replace_partitions(
    df: DataFrame,
    table: LakeTable,
    days: Sequence[str],
    clear_missing: bool = True,
) -> list[str]:
    """Replace exactly the named ``days`` of ``table`` with the rows of ``df``.

    Every other day keeps its files. A row for a day not named makes the
    job fail before commit, and a schema different from the stored one is
    rejected before writing; in both cases the table is unchanged. With
    ``clear_missing`` a named day that receives no rows is cleared;
    otherwise it is left as it was. Rerunning with the same rows gives the
    same table. Returns the named days that now hold new rows.
    """
    spark = df.sparkSession
    names = sorted(set(days))
    if not names:
        return []
    df = _ordered(df, table)
    check_schema(spark, df, table)
    pc = table.partition_col
    guard = F.when(day_in(pc, names), F.col(pc)).otherwise(
        F.raise_error(
            F.concat(
                F.lit(f"row for {pc}="),
                F.coalesce(F.col(pc), F.lit("NULL")),
                F.lit(f" is outside the days being replaced in {table.path}"),
            )
        )
    )
    guarded = df.withColumn(pc, guard.cast("string"))
    before = _entries(spark, table, names)
    (
        _writer(guarded, table)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .save(table.path)
    )
    after = _entries(spark, table, names)
    written = [d for d in after if after[d] != before.get(d)]
    if clear_missing:
        # Each clearing is a job without tasks that waits for the file system, so they run side by side.
        with ThreadPoolExecutor(CLEARED_AT_ONCE) as pool:
            list(pool.map(lambda d: _clear_day(spark, table, d, df.schema), [d for d in after if d not in written]))
    return written
