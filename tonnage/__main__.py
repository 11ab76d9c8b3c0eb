"""Run one job from the command line.

    python -m tonnage county_summary /data/reports --output /data/out/county_summary
    python -m tonnage refresh_all /data/reports --run-date 2026-04-01
    python -m tonnage --list

Without ``--output`` the first rows are printed. Settings given with ``--conf key=value``
are those of the new session.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs
from .session import PUBLICATION_YEAR_CONF, RUN_DATE_CONF, build_session


def available_jobs() -> dict[str, object]:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tonnage", description="Run one tonnage job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder with one Parquet table per input name")
    parser.add_argument("--output", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--run-date", help="run date, ISO format")
    parser.add_argument("--publication-year", type=int)
    parser.add_argument("--master", help="Spark master, for local runs")
    parser.add_argument("--conf", action="append", default=[], help="extra session setting key=value")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.list:
        for name, fn in sorted(registry.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.source_dir:
        parser.error("give a job name from --list and a source folder")

    spark = build_session(master=args.master, conf=dict(item.split("=", 1) for item in args.conf))
    if args.run_date:
        spark.conf.set(RUN_DATE_CONF, args.run_date)
    if args.publication_year:
        spark.conf.set(PUBLICATION_YEAR_CONF, str(args.publication_year))

    result = registry[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
