"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files stocktake.zip stocktake/__main__.py version_drift /data/captures /data/out/drift
    python -m stocktake --master local[8] drift_summary /data/captures /data/out/summary

The job name is the part after ``run_`` of a function in ``stocktake.plans``
or ``stocktake.streaming.jobs``; ``--list`` prints them. The result is written
to the output folder, which must not exist yet.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job by name."""
    from stocktake.plans import drift, files, records, repos, snapshots
    from stocktake.streaming import jobs as streams

    found = {}
    for module in (drift, snapshots, files, repos, records, streams):
        for attr in dir(module):
            if attr.startswith("run_") and callable(getattr(module, attr)):
                found[attr[len("run_"):]] = getattr(module, attr)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stocktake", description="Run one stocktake job and write its result as Parquet.")
    parser.add_argument("job", nargs="?", help="job name, for example version_drift")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--master", help="Spark master when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list:
        print("\n".join(available))
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("job, tables_dir and output are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")

    from stocktake.session import build_session

    spark = build_session(args.master, f"stocktake-{args.job}")
    available[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
