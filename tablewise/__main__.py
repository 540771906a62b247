"""Command line: list the analyses and jobs, or run one and write its result.

    python -m tablewise list
    python -m tablewise run sales_top_products /data/raw --output /data/out/top_products

``run`` reads the raw tables from the given folder, runs the named analysis
or job with its default parameters and writes the result as Parquet (or
shows the first rows when no output is given).
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from tablewise.session import build_session

# Modules whose public (spark, folder) functions are runnable by name.
RUNNABLE_MODULES = ("tablewise.plans.sales", "tablewise.plans.games", "tablewise.plans.loyalty",
                    "tablewise.plans.models", "tablewise.plans.reports",
                    "tablewise.sources.jobs", "tablewise.streaming.runs")
PREFIXES = ("sales_", "games_", "loyalty_", "ingest_", "upsert_", "stream_", "dedupe_",
            "restaurant_")


def _takes_session_and_folder(fn) -> bool:
    required = [p for p in inspect.signature(fn).parameters.values()
                if p.default is inspect.Parameter.empty]
    return len(required) == 2


def runnable() -> dict[str, object]:
    found = {}
    for module_name in RUNNABLE_MODULES:
        module = importlib.import_module(module_name)
        for name in dir(module):
            fn = getattr(module, name)
            if (name.startswith(PREFIXES) and callable(fn) and fn.__module__ == module_name
                    and _takes_session_and_folder(fn)):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tablewise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list runnable analyses and jobs")
    run = sub.add_parser("run", help="run one analysis or job")
    run.add_argument("name")
    run.add_argument("folder", help="folder holding <table>.parquet for each raw table")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--master", help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)
    jobs = runnable()
    if args.command == "list":
        for name in sorted(jobs):
            print(name)
        return
    if args.name not in jobs:
        parser.error(f"unknown analysis {args.name!r}; see 'python -m tablewise list'")
    spark = build_session(args.master, f"tablewise {args.name}")
    result = jobs[args.name](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
