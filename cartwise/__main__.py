"""Run one job over a folder of tables and write its result, or publish the text reports from raw text files.

    python -m cartwise list
    python -m cartwise reports --log raw/log --info raw/users.csv --packed raw/train.csv raw/test.csv --out /out/reports \\
        [--day 1111] [--k 100]
    python -m cartwise run top_items /data/shop /out/top_items [--format csv|parquet] [--master local[*]]

A job is any ``<name>_job(spark, tables_dir)`` of the plan modules.
"""

from __future__ import annotations

import argparse
import sys

from cartwise import schemas
from cartwise.plans import (activity, approx, demographics, features, ingest, leaderboards, modeling, packing, recommend,
                            retention, submission, text_reports, users)

PLAN_MODULES = (leaderboards, demographics, activity, features, packing, ingest, approx, modeling, recommend, retention,
                submission, users)


def available_jobs() -> dict:
    jobs = {}
    for module in PLAN_MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cartwise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("out_dir")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run.add_argument("--master", default=None)
    reports = sub.add_parser("reports", help="publish the boards and histograms from raw text files")
    reports.add_argument("--log", nargs="+", required=True, help="files or folders of the action log, in arrival order by name")
    reports.add_argument("--info", nargs="+", required=True, help="user profiles")
    reports.add_argument("--packed", nargs="+", required=True, help="packed logs of the labelled and the unlabelled pairs")
    reports.add_argument("--out", required=True, help="folder for the reports; it must not exist yet")
    reports.add_argument("--day", type=int, default=schemas.DOUBLE_ELEVEN)
    reports.add_argument("--k", type=int, default=100)
    reports.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.command == "run" and args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"cartwise-{args.job if args.command == 'run' else 'reports'}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    if args.command == "reports":
        text_reports.reports_from_text(spark, args.log, args.info, args.packed, args.out, args.day, args.k)
        return 0
    result = jobs[args.job](spark, args.tables_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.out_dir)
    else:
        writer.parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
