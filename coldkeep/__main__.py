"""Run one job from the command line.

    python -m coldkeep <job> <folder of tables> [--out PATH] [--show N] [--param key=value ...]

The job's result is written as Parquet to ``--out`` (a new folder) and/or its first
rows are printed.  ``--param`` overrides a keyword parameter of the job, for example
``--param as_of=2026-08-01T00:00:00Z``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import coldkeep.jobs as jobs_pkg


def find_job(name: str):
    for info in pkgutil.iter_modules(jobs_pkg.__path__):
        mod = importlib.import_module(f"coldkeep.jobs.{info.name}")
        fn = getattr(mod, name, None)
        if inspect.isfunction(fn) and fn.__module__ == mod.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="coldkeep", description="Run one coldkeep job over a folder of tables.")
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="print this many rows (0: none)")
    parser.add_argument("--param", action="append", default=[], help="key=value keyword parameter")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"coldkeep-{args.job}").getOrCreate()
    job = find_job(args.job)
    defaults = {name: p.default for name, p in inspect.signature(job).parameters.items()}
    params = {key: int(value) if isinstance(defaults.get(key), int) else value for key, value in (p.split("=", 1) for p in args.param)}
    result = job(spark, args.folder, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
