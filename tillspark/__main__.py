"""Command line: run one job on a data folder and write or show its result.

    python -m tillspark list
    python -m tillspark units_by_category /data/sales --show 20
    python -m tillspark sales_wide /data/sales --out /data/out/sales_wide --format parquet

The session takes its master and settings from spark-submit or the
environment; ``spark.checkpoint.dir`` should name a folder shared by all
executors.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs
from .session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillspark", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result to this path")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.job == "list":
        for name in sorted(registry):
            print(name)
        return 0
    if args.job not in registry or not args.data:
        parser.error("unknown job or missing data folder (try 'list')")
    spark = build_session(app_name=f"tillspark-{args.job}")
    result = registry[args.job](spark, args.data)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
