"""Run one named job from the command line and write its result.

    spark-submit --py-files tickerpulse.zip -m tickerpulse <job> <tables folder> <output folder>
    python -m tickerpulse --list

The result is written as Parquet to the output folder. Jobs that land their
own layout (streams, writers) use the session's ``spark.checkpoint.dir`` for
working folders.
"""

from __future__ import annotations

import argparse
import inspect

from tickerpulse.plans import follow_jobs, heat_jobs, ingest_jobs, news_jobs, quality_jobs, stream_jobs

MODULES = (heat_jobs, quality_jobs, follow_jobs, ingest_jobs, news_jobs, stream_jobs)


def available_jobs() -> dict:
    """Every ``*_job`` function of the plan modules, by its name without the suffix."""
    jobs = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == mod.__name__:
                jobs[name[:-4]] = fn
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tickerpulse", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name:28s} {(inspect.getdoc(fn) or '').splitlines()[0] if fn.__doc__ else ''}")
        return
    if not (args.tables and args.output):
        parser.error("job, tables folder and output folder are required")
    from tickerpulse.session import build_session
    spark = build_session(app_name=f"tickerpulse-{args.job}", master=args.master)
    jobs[args.job](spark, args.tables).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
