"""Run one job from the command line.

    python -m pedalwise <job> <source_folder> [--show N] [--output PATH]
    spark-submit --py-files pedalwise.zip pedalwise/__main__.py gold_daily_activity s3://bucket/raw

``<job>`` is the name of a runner ``run_<job>`` in one of the ``pedalwise.plans`` modules; it
reads the raw tables stored as ``<source_folder>/<table>.parquet``. The result is shown, or
written as Parquet to ``--output`` (which must not exist yet).
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

import pedalwise.plans
from pedalwise.session import build_session


def find_runner(job: str):
    """The ``run_<job>`` function of the plans package, or ``LookupError`` listing the known jobs."""
    known = {}
    for info in pkgutil.iter_modules(pedalwise.plans.__path__):
        module = importlib.import_module(f"pedalwise.plans.{info.name}")
        for name in dir(module):
            if name.startswith("run_"):
                known[name[4:]] = getattr(module, name)
    if job not in known:
        raise LookupError(f"unknown job {job!r}; known jobs: {sorted(known)}")
    return known[job]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pedalwise", description="Run one pedalwise job.")
    parser.add_argument("job")
    parser.add_argument("source", help="folder holding the raw tables as <table>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)
    runner = find_runner(args.job)
    spark = build_session(f"pedalwise-{args.job}")
    result = runner(spark, args.source)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
