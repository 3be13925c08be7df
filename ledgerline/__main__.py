"""Command line: run one query on a data folder, or the daily job into a warehouse.

    python -m ledgerline list
    python -m ledgerline query kpi_daily /data/orders [--out /data/reports/kpi_daily] [--show 20]
    python -m ledgerline daily /data/orders --warehouse /shared/warehouse/sales --database sales

Queries run on the active Spark session when launched with ``spark-submit``,
or on a local session otherwise.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerline.plans import batch, checks, deliveries, forecasting, pipeline, streams, tables
from ledgerline.session import local_session

QUERY_MODULES = (batch, forecasting, checks, deliveries, streams, tables)
HELPERS = {"clean_lines", "clean_lines_once", "fact", "kpi", "typed", "cohorts"}


def available_queries() -> dict:
    """Query name -> function of (spark, data_dir), from the plan modules."""
    found = {}
    for m in QUERY_MODULES:
        for name in dir(m):
            fn = getattr(m, name)
            if callable(fn) and not name.startswith("_") and name not in HELPERS and getattr(fn, "__module__", "") == m.__name__:
                found[name] = fn
    found["refresh_warehouse"] = pipeline.refresh_warehouse_query
    found["daily_refresh"] = pipeline.daily_refresh_query
    return found


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    return active if active is not None else local_session()


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run it; returns the exit code."""
    parser = argparse.ArgumentParser(prog="ledgerline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    q = sub.add_parser("query", help="run one query on a data folder")
    q.add_argument("name")
    q.add_argument("data_dir")
    q.add_argument("--out", help="write the result as Parquet to this folder")
    q.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    d = sub.add_parser("daily", help="run the daily job into a warehouse database")
    d.add_argument("data_dir")
    d.add_argument("--warehouse", required=True, help="folder of the warehouse database")
    d.add_argument("--database", default="sales")
    d.add_argument("--strict", action="store_true", help="fail the run when a quality check fails")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(available_queries()):
            print(name)
        return 0
    spark = _session()
    if args.command == "query":
        queries = available_queries()
        if args.name not in queries:
            print(f"unknown query: {args.name}", file=sys.stderr)
            return 2
        df = queries[args.name](spark, args.data_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0
    from ledgerline.sources import Warehouse, read_domain_values, read_forecast_runs, read_order_lines

    wh = Warehouse(spark, args.database, args.warehouse)
    counts = pipeline.daily_refresh(
        wh, read_order_lines(spark, args.data_dir), read_forecast_runs(spark, args.data_dir),
        read_domain_values(spark, args.data_dir), strict=args.strict,
    )
    counts.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
