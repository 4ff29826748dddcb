"""Command line: run one job over a folder of exports or of loaded tables.

    python -m fieldforce --list
    python -m fieldforce etl_full_refresh /data/crm/2026-06 --tables /data/tables
    python -m fieldforce call_plan_gap /data/tables
    python -m fieldforce hcp_segmentation /data/crm/2026-06 --output /data/out/segmentation
    spark-submit --py-files fieldforce.zip fieldforce/cli.py channel_lift /data/crm/2026-06

Results are shown, or written as Parquet or CSV to a new folder; an existing
output folder is never replaced.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from fieldforce import jobs
from fieldforce.sources.csvfiles import export_text


def available_jobs() -> dict:
    """Public `(spark, export_dir)` functions of `fieldforce.jobs`."""
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fieldforce", description="Run a field-sales analytics job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("export_dir", nargs="?", help="folder holding the four CRM exports, or tables published by etl_full_refresh")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--tables", help="folder in which etl_full_refresh publishes the clean tables")
    parser.add_argument("--output", help="new folder to write the result to")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--checkpoint-dir", help="shared checkpoint folder, when the session names none")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.list:
        for name, fn in sorted(registry.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.export_dir:
        parser.error("give a job name from --list and an export folder")
    if args.tables and args.job != "etl_full_refresh":
        parser.error("--tables goes with etl_full_refresh; other jobs take the tables' folder in place of the exports")

    spark = SparkSession.builder.appName(f"fieldforce-{args.job}").getOrCreate()
    if args.checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    options = {"tables_dir": args.tables} if args.tables else {}
    result = registry[args.job](spark, args.export_dir, **options)
    if args.output:
        writer = (export_text(result) if args.format == "csv" else result).write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
