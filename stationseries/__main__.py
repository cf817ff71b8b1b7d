"""Run one job from the command line and write its result as Parquet.

    python -m stationseries list
    python -m stationseries JOB DATA_DIR OUTPUT_DIR [--master local[*]] [--partitions 8]

On a cluster, submit this module with ``spark-submit`` and leave ``--master``
out; the job then runs in the session Spark provides.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import analysis, collection, forecasting, history, quality, raw, reports, series, uploads
from .streaming import jobs as streaming

MODULES = (uploads, raw, collection, quality, series, analysis, forecasting, history, reports, streaming)


def available_jobs() -> dict:
    """Public functions of the job modules that take (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m stationseries", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the stored tables")
    parser.add_argument("output_dir", nargs="?", help="new folder for the result (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[*]")
    parser.add_argument("--partitions", type=int, default=None, help="shuffle partitions for a local run")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in jobs or not args.data_dir or not args.output_dir:
        parser.error("give a job from 'list', a data folder and an output folder")
    from pyspark.sql import SparkSession

    from .session import apply_settings, build_session

    if args.master:
        spark = build_session(args.master, args.partitions or 8)
    else:
        spark = SparkSession.builder.getOrCreate()
        apply_settings(spark)
    jobs[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
