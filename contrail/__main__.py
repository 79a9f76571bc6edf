"""Command line: run one report or the whole study on a folder of tables.

    python -m contrail list
    python -m contrail report delays_by_route /data/tables /out/delays_by_route
    spark-submit --py-files contrail.zip contrail/__main__.py study /data/tables /out/study

Reports are written as CSV folders with a header; an existing output folder is an error.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from contrail.plans import jobs

NOT_REPORTS = {"tables", "cleaned_flights", "cleaned_delays"}


def report_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in NOT_REPORTS)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="contrail", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    rep = sub.add_parser("report", help="write one report as a CSV folder")
    rep.add_argument("name", choices=report_names())
    rep.add_argument("data_dir")
    rep.add_argument("out_dir")
    study = sub.add_parser("study", help="clean both feeds and write every suite")
    study.add_argument("data_dir")
    study.add_argument("out_dir")
    for p in (rep, study):
        p.add_argument("--shuffle-partitions", type=int, default=None,
                       help="apply the cluster settings with this starting shuffle partition count")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(report_names()))
        return 0

    from pyspark.sql import SparkSession

    from contrail.plans import reports
    from contrail.session import apply_cluster_settings
    from contrail.sinks.csv import write_csv

    spark = SparkSession.builder.appName(f"contrail {args.command}").getOrCreate()
    if args.shuffle_partitions:
        apply_cluster_settings(spark, args.shuffle_partitions)
    if args.command == "report":
        job = getattr(jobs, args.name)
        if "out_dir" in inspect.signature(job).parameters:
            write_csv(job(spark, args.data_dir, out_dir=f"{args.out_dir}/tables"), f"{args.out_dir}/summary")
        else:
            write_csv(job(spark, args.data_dir), args.out_dir)
    else:
        reports.run_full_study(spark, args.data_dir, args.out_dir).show(200, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
