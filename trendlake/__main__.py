"""Command line: run one job over a tables folder and write or show its result.

    python -m trendlake list
    python -m trendlake run category_summary --tables /data/tables --out /data/out/category_summary
    python -m trendlake run channel_leaderboard --tables /data/tables --show 20
"""

from __future__ import annotations

import argparse
import sys

from trendlake.plans import JOBS
from trendlake.session import local_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trendlake", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder with one Parquet dataset per stored table")
    run.add_argument("--out", help="write the result here as Parquet (overwriting)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            print(f"{name:36s} {(JOBS[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.master:
        spark = local_session(args.master.removeprefix("local[").removesuffix("]"))
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"trendlake-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=80)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
