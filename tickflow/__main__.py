"""Command line: list the jobs, or run one over a data folder and write its result.

    python -m tickflow list
    python -m tickflow run bars_1m --data-dir /landed --output /out/bars_1m [--format parquet]
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tickflow.jobs import catalogue


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--data-dir", required=True, help="folder holding <table>.parquet")
    run.add_argument("--output", required=True, help="new folder to write the result to (must not exist)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)

    jobs = catalogue()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m tickflow list'", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"tickflow-{args.job}").getOrCreate()
    df = jobs[args.job](spark, args.data_dir)
    writer = df.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
