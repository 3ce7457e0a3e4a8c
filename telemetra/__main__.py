"""Run a named job over a folder of tables and write its result.

    python -m telemetra JOB TABLES_FOLDER OUTPUT [--format parquet] [--show N]
    python -m telemetra --list

The job name is a function of ``telemetra.plans`` (for example ``json_to_points``,
``points_ingest``, ``device_outage_intervals``); see the README for the list.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from telemetra.plans import documents, logs, points, reports, rows, stores

_MODULES = (logs, points, rows, reports, documents, stores)


def named_jobs() -> dict:
    """Every public (spark, folder) function of the plan modules, by name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "folder"]:
                    jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m telemetra", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=0, help="also print this many rows")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    jobs = named_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return
    if not (args.job and args.tables and args.output):
        parser.error("JOB, TABLES_FOLDER and OUTPUT are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; use --list")
    spark = SparkSession.builder.appName(f"telemetra {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables)
    result.write.mode("errorifexists").format(args.format).save(args.output)
    if args.show:
        spark.read.format(args.format).load(args.output).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
