"""Command line: run one job over a folder of stored tables and save its result.

    python -m fleetlens list
    python -m fleetlens run analytics_cycle /data/fleet /data/out/metrics --format parquet
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.plans import cycle, fleet, intake, inventory, maintenance, report, stored
from fleetlens.streaming import jobs as streams


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of (spark, tables_dir), by name."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (cycle, fleet, intake, inventory, maintenance, report, stored):
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                    found[name] = fn
    for name, fn in vars(streams).items():
        if name.startswith("run_") and callable(fn):
            found["stream_" + name[len("run_"):]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and list or run a job."""
    parser = argparse.ArgumentParser(prog="fleetlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and save its result")
    run.add_argument("job")
    run.add_argument("tables_dir", help="folder holding <table>.parquet files")
    run.add_argument("out", help="where to save the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"fleetlens-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    if args.format == "csv":
        # CSV holds no lists; they are written as JSON text.
        lists = {name for name, kind in result.dtypes if kind.startswith(("array", "map", "struct"))}
        result = result.select(*(F.to_json(c).alias(c) if c in lists else c for c in result.columns))
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true").option("escape", '"')
    writer.save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
