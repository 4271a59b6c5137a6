"""Run one job from the command line and write its result.

    spark-submit tatami/jobs/run.py athlete_records s3a://bucket/tables s3a://bucket/out/records
    python -m tatami.jobs.run method_counts /data/tables /data/out/methods --format csv
    python -m tatami.jobs.run method_specialists /data/tables /data/out/triangle --set method=Triangle
    python -m tatami.jobs.run monthly_refresh /data/tables /data/out/june --set root=/data/runs --set name=2026-06

The Spark session comes from the environment (spark-submit or a local master); its
``spark.checkpoint.dir`` must name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tatami.jobs import extraction, quality, reports, storage


def available_jobs() -> dict:
    """Every job function ``(spark, tables_dir) -> DataFrame`` of the job modules, by name."""
    found = {}
    for module in (reports, extraction, quality, storage):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def job_options(job, settings: list[str]) -> dict:
    """``name=value`` settings as arguments of ``job``, numbers where it takes numbers."""
    known = dict(list(inspect.signature(job).parameters.items())[2:])
    options = {}
    for setting in settings:
        name, equals, value = setting.partition("=")
        if not equals or name not in known:
            raise SystemExit(f"{setting!r}: {job.__name__} takes {', '.join(f'{k}=...' for k in known) or 'no settings'}")
        options[name] = int(value) if "int" in str(known[name].annotation) else value
    return options


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(description="Run one tatami job over a table folder.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="an argument of the job, such as method=Triangle")
    args = parser.parse_args(argv)
    options = job_options(jobs[args.job], args.set)
    spark = SparkSession.builder.appName(f"tatami-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir, **options)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()
