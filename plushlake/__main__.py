"""Command line: run the daily refresh or any query over a folder of raw tables.

    python -m plushlake refresh --source DIR --archive DIR --warehouse DIR [--run-time T]
    python -m plushlake query NAME --source DIR --out DIR
    python -m plushlake list
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from pyspark.sql import SparkSession

from plushlake.catalog import QUERIES
from plushlake.plans import refresh
from plushlake.session import configure_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="plushlake")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("refresh", help="ingest, stage, build, check and publish")
    daily.add_argument("--source", required=True, help="folder of <table>.parquet files, or a jdbc: URL")
    daily.add_argument("--user", help="database user; the password is read from DATABASE_PASSWORD")
    daily.add_argument("--driver", help="class name of the JDBC driver")
    daily.add_argument("--archive", required=True)
    daily.add_argument("--warehouse", required=True)
    daily.add_argument(
        "--run-time",
        help="UTC run time, e.g. 2015-03-20T08:00; rerun with the same value to resume a stopped run",
    )
    query = sub.add_parser("query", help="run one query and write its result as Parquet")
    query.add_argument("name", choices=sorted(QUERIES))
    query.add_argument("--source", required=True)
    query.add_argument("--out", required=True)
    sub.add_parser("list", help="list the queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(QUERIES):
            print(name)
        return 0
    spark = configure_session(SparkSession.builder.appName(f"plushlake-{args.command}").getOrCreate())
    # The first run finds no publish log or journal yet; keep those lookups out of the output.
    spark.sparkContext.setLogLevel("ERROR")
    if args.command == "refresh":
        login = {"user": args.user, "password": os.environ.get("DATABASE_PASSWORD"), "driver": args.driver}
        source = (
            refresh.jdbc_source(spark, args.source, {k: v for k, v in login.items() if v})
            if args.source.startswith("jdbc:")
            else refresh.parquet_source(spark, args.source)
        )
        run_time = dt.datetime.fromisoformat(args.run_time) if args.run_time else None
        report = refresh.full_refresh(spark, source, args.archive, args.warehouse, run_time)
        report.show(30, truncate=False)
        # A failed check fails the run; the failing marts were not published.
        return 0 if refresh.check_report_passed(report) else 1
    # An existing output folder is an error: the command never deletes data it did not write.
    QUERIES[args.name](spark, args.source).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
