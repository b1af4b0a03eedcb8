"""Run one job from the command line and write its result as Parquet.

    python -m ridelens daily_revenue --data /data/taxi --out /data/reports/daily_revenue
    python -m ridelens load_delivery --data /data/taxi --store /data/store --delivery /data/incoming/monday
    python -m ridelens report_from_sql --data /data/taxi --sql question.sql
    spark-submit --master yarn -m ridelens ...   (or package the module and submit it)

``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from ridelens import catalog
from ridelens.session import STORE, build_session

_HELPERS = {"trip_fares", "fare_licenses"}


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(catalog, inspect.isfunction)
                  if fn.__module__ == catalog.__name__ and not name.startswith("_") and name not in _HELPERS)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="ridelens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("--data", help="folder holding trips, fares, licenses and landing_lines Parquet tables")
    parser.add_argument("--out", help="folder to write the result to (Parquet); prints it when omitted")
    parser.add_argument("--store", help="folder where joined tables, models, the register and stream progress are kept")
    parser.add_argument("--delivery", help="folder with delivered raw CSV files, for jobs that load them")
    parser.add_argument("--sql", help="statements, or a file of them, for report_from_sql")
    parser.add_argument("--source", help="trips, fares or licenses, for ingest_inferred_lines")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.data:
        parser.error("--data is required")
    job = getattr(catalog, args.job)
    options = {name: getattr(args, name) for name in ("delivery", "sql", "source") if getattr(args, name)}
    for name in options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no --{name}")
    if os.path.isfile(options.get("sql", "")):
        with open(options["sql"], encoding="utf-8") as f:
            options["sql"] = f.read()
    spark = build_session(master=args.master, app=f"ridelens {args.job}")
    if args.store:
        spark.conf.set(STORE, args.store)
    result = job(spark, args.data, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
