"""Run one job from the command line.

    python -m martlet --list
    python -m martlet grade_mart /data/portal --out /data/marts/grade_report
    spark-submit --py-files martlet.zip martlet/__main__.py grade_mart /data/portal --out ...

The job reads the ``<table>.parquet`` files of the data folder; its result is
written as Parquet to ``--out`` (overwritten), or its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from martlet.jobs import activity, graph, logs, portal, real_estate, staff, streams, student_marts, synth
from martlet.session import build_session

JOB_MODULES = (activity, portal, logs, student_marts, streams, real_estate, graph, staff, synth)


def available_jobs() -> dict:
    """Public ``job(spark, data_dir)`` functions of the job modules."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    """Parse the command line and run or list jobs."""
    parser = argparse.ArgumentParser(prog="martlet", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="folder to write the result to as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            print(name)
        return
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")
    spark = build_session(app_name=f"martlet-{args.job}")
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
