"""Run one job over a data folder and write its result.

    python -m tickpulse JOB DATA_DIR OUTPUT [--format parquet]
    python -m tickpulse --list
    spark-submit --py-files tickpulse.zip tickpulse/__main__.py JOB DATA_DIR OUTPUT

The session comes from ``spark-submit`` (or local defaults); the time zone
is pinned to UTC and ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tickpulse.plans import queries
from tickpulse.session import use_utc


def jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if fn.__module__ == queries.__name__ and not name.startswith("_")}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tickpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    catalogue = jobs()
    if args.list:
        for name, fn in sorted(catalogue.items()):
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name}: {summary}")
        return
    if not (args.job and args.data_dir and args.output):
        parser.error("job, data_dir and output are required")
    if args.job not in catalogue:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = use_utc(SparkSession.builder.appName(f"tickpulse-{args.job}").getOrCreate())
    result = catalogue[args.job](spark, args.data_dir)
    result.write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
