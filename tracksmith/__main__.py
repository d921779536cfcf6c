"""Run one job from the command line.

    python -m tracksmith --list
    python -m tracksmith gender_yearly_count /data/catalogue
    python -m tracksmith refresh_song_reports /data/catalogue --out /data/out/reports

Shuffle partitions and AQE settings are sized from the size of the input folder
(``--no-tune`` keeps the session's own); settings given at launch are kept.
Without ``--out`` the first rows are printed; with it the result is written as
Parquet (write-once: an existing complete output is kept). The Spark session
comes from the environment (``spark-submit`` or a local default).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tracksmith.plans import (
    audits,
    catalog_jobs,
    deliveries,
    estimates,
    labelling,
    landing,
    lookups,
    models,
    reports,
    streams,
)
from tracksmith.plans.tuning import apply_settings, root_bytes

MODULES = (reports, labelling, estimates, audits, lookups, catalog_jobs, deliveries, landing, streams, models)


def jobs() -> dict:
    """Every public ``job(spark, root)`` function of the plans, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tracksmith", description="Run a catalogue job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument(
        "--no-tune", action="store_true", help="keep the session's SQL settings instead of sizing them from the input"
    )
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in registry.items():
            print(f"{name:38s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; see --list")
    spark = SparkSession.builder.appName(f"tracksmith-{args.job}").getOrCreate()
    if not args.no_tune:
        apply_settings(spark, total_bytes=root_bytes(spark, args.root))
    result = registry[args.job](spark, args.root)
    if args.out:
        from tracksmith.sinks.storage import write_once

        write_once(result, args.out)
        print(f"{args.job}: stored at {args.out}")
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
