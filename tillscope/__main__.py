"""Command line: list the reports, or run one over a folder of tables and write it as CSV.

    python -m tillscope list
    python -m tillscope run cohort_retention --tables /data/shop --out /data/reports --show 20
    python -m tillscope run sla_compliance --tables /data/fraud --as-of 2026-06-01 --sort total_cases:desc --show 5

Under spark-submit the session takes the cluster's configuration; started directly, it runs locally.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillscope.plans.catalog import reports
from tillscope.sources import write_csv


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillscope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list report names")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("name", help="report name (see 'list')")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", help="folder to write the report to as CSV (a new version per run)")
    run.add_argument("--as-of", help="report date of reports over a trailing window, e.g. 2026-06-01")
    run.add_argument("--sort", nargs="+", default=[], metavar="COLUMN[:desc]", help="order the rows by these columns")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    catalog = reports()
    if args.command == "list":
        print("\n".join(catalog))
        return 0
    if args.name not in catalog:
        parser.error(f"unknown report {args.name!r}; see 'list'")
    options = {"as_of": args.as_of} if args.as_of else {}
    if not options.keys() <= inspect.signature(catalog[args.name]).parameters.keys():
        parser.error(f"{args.name} has no report date")
    spark = SparkSession.builder.appName(f"tillscope {args.name}").getOrCreate()
    result = catalog[args.name](spark, args.tables, **options)
    if args.sort:
        keys = [key.partition(":") for key in args.sort]
        result = result.orderBy(*(F.desc(column) if order == "desc" else F.asc(column) for column, _, order in keys))
    if args.out:
        print(write_csv(result, f"{args.out.rstrip('/')}/{args.name}", single_file=False))
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
