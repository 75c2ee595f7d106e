"""Run one job from the command line.

    python -m tickstack --list
    python -m tickstack daily_avg_volume /data/quotes --out /data/results/daily_avg_volume
    python -m tickstack rolling_volatility /data/quotes --show 20
    python -m tickstack rolling_volatility /data/quotes --explain --show 5

The job reads the tables in the folder and its result is written as Parquet to
``--out`` (overwriting it) or shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tickstack.plans import bar_jobs, feature_jobs, keyed_jobs, landing_jobs, message_jobs, progress_jobs, quote_jobs, repair_jobs, stream_jobs

MODULES = (landing_jobs, quote_jobs, message_jobs, bar_jobs, keyed_jobs, feature_jobs, repair_jobs, progress_jobs, stream_jobs)
# Readers shared by the jobs; they return inputs, not results.
READERS = {"landing", "responses", "messages", "writes", "bars", "decodable"}


def jobs() -> dict:
    """Every job: public functions of the job modules taking (spark, tables_dir) with
    all other parameters optional."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            if (fn.__module__ == module.__name__ and not name.startswith("_") and not name.endswith("_stream")
                    and name not in READERS
                    and [p.name for p in params[:2]] == ["spark", "tables_dir"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, then list the jobs or run one."""
    parser = argparse.ArgumentParser(prog="tickstack", description="Run a tickstack job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="show this many rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--explain", action="store_true", help="print the result's formatted physical plan")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error("give a job from --list and a tables folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tickstack {args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.explain:
        result.explain("formatted")
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
