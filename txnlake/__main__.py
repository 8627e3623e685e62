"""Run a job by name: ``python -m txnlake JOB RAW_FOLDER [--out PATH] [--show N]``.

The job reads the raw tables from RAW_FOLDER; its result is written as Parquet to PATH (replacing
it) or, without ``--out``, its first rows are printed.  ``python -m txnlake --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from .plans import jobs


def available_jobs() -> dict[str, object]:
    """Job name -> function of (spark, raw_folder)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "source_dir"]:
            out[name[: -len("_job")] if name.endswith("_job") else name] = fn
    return dict(sorted(out.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m txnlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("raw_folder", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here (replaced)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI while the job runs")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in registry.items():
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry or not args.raw_folder:
        parser.error(f"unknown job {args.job!r} or missing RAW_FOLDER (see --list)")
    builder = SparkSession.builder.appName(f"txnlake-{args.job}")
    spark = builder.config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate()
    result: DataFrame = registry[args.job](spark, args.raw_folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
