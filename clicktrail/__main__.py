"""Run one job from the command line.

    python -m clicktrail <job> <input_dir> [--output PATH] [--format parquet|csv|json] [--show N] [--ui]

``<job>`` is any function of ``clicktrail.runs`` (``python -m clicktrail
--list`` prints them).  The result is written to ``--output`` when given,
otherwise its first rows are printed.  Submit the same module with
``spark-submit`` to run it on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from clicktrail import runs
from clicktrail.session import RECOMMENDED_CONF


def job_names() -> list[str]:
    """Public functions of ``clicktrail.runs`` that take ``(spark, input_dir)``."""
    names = []
    for name, fn in vars(runs).items():
        if name.startswith("_") or not callable(fn) or inspect.isclass(fn):
            continue
        try:
            params = list(inspect.signature(fn).parameters)
        except (TypeError, ValueError):
            continue
        if params[:2] == ["spark", "root"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m clicktrail", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("input_dir", nargs="?", help="folder holding the raw Parquet tables")
    parser.add_argument("--output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--ui", action="store_true", help="serve the Spark web UI while the job runs")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list or not args.job:
        print("\n".join(names))
        return 0
    if args.job not in names or not args.input_dir:
        parser.error(f"unknown job {args.job!r} or missing input_dir; use --list")
    builder = SparkSession.builder.appName(f"clicktrail {args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "true" if args.ui else "false")
    spark = builder.getOrCreate()
    result = getattr(runs, args.job)(spark, args.input_dir)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
