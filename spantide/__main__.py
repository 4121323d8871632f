"""Run one job from the command line.

    python -m spantide <job> <folder> [name=value ...] [--show N] [--write PATH] [--cores N]

``<job>`` is a job of ``spantide.plans`` written as ``module.function`` (for
example ``dashboard.service_stats``); ``<folder>`` holds the store's tables.
Extra ``name=value`` pairs become keyword parameters (integers and decimals
are converted).  The result is shown, or written as Parquet with ``--write``.
Without an existing session a local one is started.
"""

from __future__ import annotations

import argparse
import importlib

from spantide.session import local_session


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spantide", description="Run a spantide job over a folder of tables.")
    parser.add_argument("job", help="module.function under spantide.plans, e.g. dashboard.service_stats")
    parser.add_argument("folder", help="folder holding the store's Parquet tables")
    parser.add_argument("params", nargs="*", help="keyword parameters as name=value")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--write", help="write the result as Parquet to this folder instead of showing it")
    parser.add_argument("--cores", type=int, default=8, help="local cores when no cluster session exists")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"spantide.plans.{module_name}"), function_name)
    params = dict(p.split("=", 1) for p in args.params)
    spark = local_session(cores=args.cores)
    result = job(spark, args.folder, **{k: _value(v) for k, v in params.items()})
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
