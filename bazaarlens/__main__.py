"""Run one job over a folder of landed tables and write its result.

    python -m bazaarlens JOB TABLES_DIR OUTPUT [--master URL] [--checkpoint-dir DIR] [--stored-master DIR]

JOB is a function of ``bazaarlens.plans.jobs``, ``bazaarlens.plans.runs`` or
``bazaarlens.streaming.streams`` taking (spark, tables folder). The result is
written as Parquet to OUTPUT (which must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect

from bazaarlens.plans import jobs, runs
from bazaarlens.session import build_session
from bazaarlens.streaming import streams


def available_jobs() -> dict:
    found = {}
    for module in (jobs, runs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"] and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    catalog = available_jobs()
    parser = argparse.ArgumentParser(prog="bazaarlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints and run state")
    parser.add_argument("--stored-master", default=None, help="location of a lasting master, for jobs that merge into one")
    args = parser.parse_args(argv)
    options = {"master": args.stored_master} if args.stored_master else {}
    if options and "master" not in inspect.signature(catalog[args.job]).parameters:
        parser.error(f"{args.job} does not take a stored master")
    spark = build_session(args.master)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    catalog[args.job](spark, args.tables_dir, **options).write.parquet(args.output)


if __name__ == "__main__":
    main()
