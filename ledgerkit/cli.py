"""Command line: list the jobs, or run one and write its result.

    python -m ledgerkit list
    spark-submit ledgerkit/cli.py run route_cost /data/tables /data/out/route_cost

Every job is a ``run_<name>(spark, tables_dir)`` entry point of a workload
module; its result is written as Parquet (or CSV, or to the ``noop`` sink for
timing) at the output path.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

WORKLOADS = (
    "ledgerkit.plans.flights.jobs",
    "ledgerkit.plans.admissions.jobs",
    "ledgerkit.plans.orders.jobs",
    "ledgerkit.plans.audit.reports",
)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``run_<name>`` entry point, by name."""
    import importlib

    found = {}
    for module_name in WORKLOADS:
        module = importlib.import_module(module_name)
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.startswith("run_") and fn.__module__ == module_name:
                found[attr[len("run_"):]] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and list or run a job; returns the exit code."""
    parser = argparse.ArgumentParser(prog="ledgerkit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("tables_dir", help="folder holding <table>.parquet")
    run.add_argument("output", help="where to write the result (ignored for noop)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "noop"])
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (inspect.getdoc(fn) or "").split("\n", 1)[0]
            print(f"{name}\t{doc}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"ledgerkit-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "noop":
        result.write.format("noop").mode("overwrite").save()
    elif args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    if __package__ in (None, ""):
        # Run as a file (e.g. by spark-submit): make the package importable.
        import os

        sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    sys.exit(main())
