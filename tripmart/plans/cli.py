"""Command-line entry points for the report and compaction jobs.

    python -m tripmart.plans.cli report --input_green G --input_yellow Y --output TABLE [--year 2024]
    python -m tripmart.plans.cli compact --input_green RAW --input_yellow RAW --output_green CUR --output_yellow CUR --year 2024
    python -m tripmart.plans.cli lake --root LAKE [--years 2023 2024] [--namespace reports]

``report`` reads the two feeds' Parquet inputs, prints the per-feed trip counts
observed during the same scan, and publishes the report as table ``--output``.
``compact`` rewrites a year of each feed's raw months under its output root and
prints the month statuses.  ``lake`` compacts, reports and publishes every year (or the
given ones) of the raw files under one root.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tripmart.feeds import GREEN, YELLOW
from tripmart.operators import align
from tripmart.plans import compaction
from tripmart.plans.raw_jobs import publish_lake
from tripmart.plans.trip_jobs import report_with_counts
from tripmart.sinks.tables import publish


def run_report(spark: SparkSession, green: str, yellow: str, output: str, year: int | None, mode: str) -> dict:
    frames = {"green": spark.read.parquet(green), "yellow": spark.read.parquet(yellow)}
    if year is not None:
        frames = {k: v.where(F.col("src_year") == year) for k, v in frames.items()}
    result, counts = report_with_counts(align.unify(frames))
    publish(result, output, mode)
    return counts.get


def run_compact(spark: SparkSession, args) -> None:
    for feed, src, dst in ((GREEN, args.input_green, args.output_green), (YELLOW, args.input_yellow, args.output_yellow)):
        statuses = compaction.compact(spark, src, dst, args.year, feeds=(feed,),
                                      files_per_month=args.files_per_month or None, on_error=args.on_error,
                                      target_file_bytes=args.target_file_mb << 20)
        statuses.orderBy("feed", "src_month").show(24, truncate=False)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripmart")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="build and publish the monthly revenue report")
    rep.add_argument("--input_green", required=True)
    rep.add_argument("--input_yellow", required=True)
    rep.add_argument("--output", required=True, help="table name")
    rep.add_argument("--year", type=int)
    rep.add_argument("--mode", default="errorifexists")
    comp = sub.add_parser("compact", help="compact a year of raw months into curated Parquet")
    for name in ("input_green", "input_yellow", "output_green", "output_yellow"):
        comp.add_argument(f"--{name}", required=True)
    comp.add_argument("--year", type=int, required=True)
    comp.add_argument("--files_per_month", type=int, default=4, help="0 sizes the file count from the month's bytes")
    comp.add_argument("--target_file_mb", type=int, default=256)
    comp.add_argument("--on_error", choices=["skip", "fail"], default="skip")
    lake = sub.add_parser("lake", help="compact, report and publish the years of a data lake")
    lake.add_argument("--root", required=True, help="folder that holds raw/ and gets pq/")
    lake.add_argument("--years", type=int, nargs="+")
    lake.add_argument("--namespace", default="default", help="where the tables reports_<year> are kept")
    lake.add_argument("--mode", choices=["ignore", "overwrite"], default="ignore", help="what to do with existing tables")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tripmart-{args.command}").getOrCreate()
    if args.command == "report":
        counts = run_report(spark, args.input_green, args.input_yellow, args.output, args.year, args.mode)
        for feed, n in sorted(counts.items()):
            print(f"{feed}: {n} trips")
    elif args.command == "lake":
        publish_lake(spark, args.root, args.years, args.mode, args.namespace).groupBy("report_year").count().show()
    else:
        run_compact(spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
