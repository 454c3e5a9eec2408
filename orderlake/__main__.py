"""Command line: ``python -m orderlake <command> ...`` (or through ``spark-submit``).

Commands:
  run-day  SOURCE --lake DIR --day yyyy-MM-dd [--on-empty keep|clear]
  backfill SOURCE --lake DIR --start yyyy-MM-dd --end yyyy-MM-dd [--only-missing] [--on-empty ...]
  run-layer --lake DIR --layer bronze|silver|gold --start yyyy-MM-dd --end yyyy-MM-dd [SOURCE] [--follow]
                                                  retry one layer from the stored layer before it
  report   --lake DIR --start yyyy-MM-dd --end yyyy-MM-dd [--by-status] [--output DIR]
                                                  daily orders from stored gold, or one column per status
  load     --exports DIR DATABASE [FILE=TABLE ...]  replace database tables with headed CSV exports
  job      --source DIR --name JOB [--output DIR]   run any job of ``orderlake.jobs`` and show or store it

SOURCE is ``--source DIR``, a folder of ``<table>.parquet`` source tables, or DATABASE, from which only the
wanted days are read. DATABASE is ``--database URL [--connection FILE] [--table orders] [--text-sql SQL]``. FILE
holds a JSON object with the connection's properties (driver, user, password), so that no secret
appears among the arguments. A bad day argument exits with status 2 before anything is written.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, SparkSession

from orderlake import jobs
from orderlake.operators.days import parse_day
from orderlake.plans import layer_runs
from orderlake.plans.exports import PURCHASED
from orderlake.plans.reports import stored_report
from orderlake.schemas import SOURCE_SCHEMAS
from orderlake.sources.files import load_datasets
from orderlake.sources.jdbc import Database, database_tables, scan_days
from orderlake.sources.tables import read_source


def _day(text: str) -> str:
    try:
        return parse_day(text).isoformat()
    except ValueError as exc:
        raise argparse.ArgumentTypeError(str(exc)) from None


def _add_database(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--database", help="JDBC URL of the source database")
    parser.add_argument("--connection", help="JSON file with the connection's properties")
    parser.add_argument("--table", default="orders", help="the table of orders in the database")
    parser.add_argument("--text-sql", default="{}", help="SQL that makes a text column, written {}, comparable")


def _database(args: argparse.Namespace) -> Database:
    properties = {}
    if args.connection:
        with open(args.connection, encoding="utf-8") as file:
            properties = json.load(file)
    return Database(args.database, properties, args.text_sql)


def _orders(spark: SparkSession, args: argparse.Namespace, start: str, end: str) -> DataFrame:
    """The source's orders; a database is asked only for the wanted days."""
    if args.database:
        return scan_days(spark, _database(args), args.table, PURCHASED, start, end)
    return read_source(spark, args.source, "shop_orders")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderlake")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("run-day", "backfill", "run-layer"):
        command = sub.add_parser(name)
        command.add_argument("--source", help="folder of source tables")
        _add_database(command)
        command.add_argument("--lake", required=True)
        if name == "run-day":
            command.add_argument("--day", required=True, type=_day)
        else:
            command.add_argument("--start", required=True, type=_day)
            command.add_argument("--end", required=True, type=_day)
        if name == "run-layer":
            command.add_argument("--layer", required=True, choices=layer_runs.LAYERS)
            command.add_argument("--follow", action="store_true", help="rebuild the later layers too")
        else:
            command.add_argument("--on-empty", default="keep", choices=layer_runs.ON_EMPTY)
        if name == "backfill":
            command.add_argument("--only-missing", action="store_true")
    report = sub.add_parser("report")
    report.add_argument("--lake", required=True)
    report.add_argument("--start", required=True, type=_day)
    report.add_argument("--end", required=True, type=_day)
    report.add_argument("--by-status", action="store_true")
    report.add_argument("--output")
    load = sub.add_parser("load")
    load.add_argument("--exports", required=True, help="folder of headed CSV files")
    _add_database(load)
    load.add_argument("files", nargs="*", metavar="FILE=TABLE", help="default: every known source table")
    job = sub.add_parser("job")
    job.add_argument("--source", required=True)
    job.add_argument("--name", required=True)
    job.add_argument("--output")
    return parser


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    manifest = dict(entry.split("=", 1) for entry in args.files) or {f"{name}.csv": name for name in SOURCE_SCHEMAS}
    write = database_tables(_database(args), {"shop_orders": args.table})
    return load_datasets(spark, args.exports, manifest, write, SOURCE_SCHEMAS)


def _deliver(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.mode("errorifexists").parquet(output)
    else:
        df.show(50, truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    extracts = args.command in ("run-day", "backfill") or getattr(args, "layer", None) == "bronze"
    if extracts and bool(args.source) == bool(args.database):
        parser.error("orders are extracted from either --source or --database")
    if args.command == "load" and not args.database:
        parser.error("load needs --database")

    spark = SparkSession.builder.appName(f"orderlake-{args.command}").getOrCreate()
    if args.command == "job":
        fn = getattr(jobs, args.name.replace("-", "_"), None)
        if fn is None or not callable(fn):
            parser.error(f"unknown job {args.name}")
        _deliver(fn(spark, args.source), args.output)
    elif args.command == "report":
        _deliver(stored_report(spark, args.lake, args.start, args.end, args.by_status), args.output)
    elif args.command == "load":
        _load(spark, args).show(truncate=False)
    elif args.command == "run-layer":
        source = _orders(spark, args, args.start, args.end) if args.layer == "bronze" else None
        print(layer_runs.run_layer(spark, args.lake, args.layer, args.start, args.end, source, args.follow))
    else:
        if args.command == "run-day":
            orders = _orders(spark, args, args.day, args.day)
            out = layer_runs.run_day(orders, args.lake, args.day, on_empty=args.on_empty)
        else:
            orders = _orders(spark, args, args.start, args.end)
            out = layer_runs.backfill(
                orders, args.lake, args.start, args.end, only_missing=args.only_missing, on_empty=args.on_empty
            )
        out.orderBy("ingestion_date", "order_status").show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
