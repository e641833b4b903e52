"""Run one job from the command line.

    python -m pitlane JOB TABLES_FOLDER [--out PATH] [--show N]

JOB is a job name (``python -m pitlane --list`` prints them); TABLES_FOLDER
holds the Parquet tables.  With ``--out`` the result is written as Parquet,
otherwise its first rows are shown.  Session settings (master, memory,
``spark.checkpoint.dir``) come from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the package by name: the public (spark, folder) functions of the plan modules."""
    import inspect

    from pitlane.plans import artifact_jobs, forecast_jobs, insight_jobs, lap_jobs, model_jobs, race_jobs, results_jobs, run_jobs, season_jobs, stream_jobs, track_jobs

    found: dict[str, Callable] = {}
    for module in (results_jobs, lap_jobs, race_jobs, run_jobs, model_jobs, artifact_jobs, season_jobs, stream_jobs, track_jobs,
                   forecast_jobs, insight_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pitlane", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = SparkSession.builder.appName(f"pitlane {args.job}").getOrCreate()
    result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
