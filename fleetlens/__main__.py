"""Run one table-level job and store its result.

    spark-submit fleetlens/__main__.py JOB --tables DIR --out DIR [--format parquet]
    python -m fleetlens --list

JOB is the name of a ``*_job`` function without the suffix, for example
``device_health_report`` or ``location_ingest_split``. The tables are read from
``DIR/<table>.parquet``; the result is written to ``--out`` (which must not exist).
"""

from __future__ import annotations

import argparse
import importlib
import inspect

JOB_MODULES = (
    "fleetlens.plans.device_health", "fleetlens.plans.device_history", "fleetlens.plans.device_watch",
    "fleetlens.plans.orders", "fleetlens.plans.order_store", "fleetlens.plans.delivery_plan", "fleetlens.plans.locations",
    "fleetlens.plans.repairs", "fleetlens.plans.charges", "fleetlens.streaming.locations",
    "fleetlens.streaming.repairs", "fleetlens.streaming.devices", "fleetlens.streaming.errors",
    "fleetlens.streaming.charges",
)


def available_jobs() -> dict:
    """Every public ``*_job(spark, tables_dir)`` function, by name without suffix."""
    jobs = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and not name.startswith("_") and fn.__module__ == module_name:
                jobs[name[:-len("_job")]] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="folder to write the result to")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.tables or not args.out:
        parser.error("give a known JOB, --tables and --out (see --list)")

    from fleetlens.session import build_session
    spark = build_session(app_name=f"fleetlens-{args.job}")
    result = jobs[args.job](spark, args.tables)
    result.write.mode("errorifexists").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
