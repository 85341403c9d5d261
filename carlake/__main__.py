"""Run one job from the command line.

    python -m carlake <job> <source_dir> [--output PATH] [--show N] [--master local[*]]
    python -m carlake daily_run <source_dir> --warehouse <root>
    python -m carlake load_tables <source_dir> --warehouse <root> [--tables cidades vendas | --failed]

``<job>`` is any job in ``carlake.jobs`` (``python -m carlake --list`` prints
them). The result is written as Parquet to ``--output`` or its first rows are
printed. ``daily_run`` loads the raw tables into the warehouse at
``--warehouse`` and refreshes its models incrementally; run it once a day.
``load_tables`` loads all tables, the named ones or those that failed last time,
prints how each went and ends with status 1 if any has failed.
Other stored tables go under ``spark.checkpoint.dir``; pass
``--conf spark.checkpoint.dir=<shared folder>`` on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from carlake.jobs import analytics, checks, learned, loads, models, operators, refresh, streams

JOB_MODULES = [models, loads, operators, refresh, checks, analytics, streams, learned]


def available_jobs() -> dict:
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "source_dir"]:
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m carlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    parser.add_argument("--warehouse", help="warehouse root for daily_run and load_tables")
    parser.add_argument("--tables", nargs="+", help="source tables for load_tables")
    parser.add_argument("--failed", action="store_true", help="load_tables: only those whose latest load failed")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs) + ["daily_run", "load_tables"]))
        return 0
    if args.job == "daily_run":
        return _daily(args)
    if args.job == "load_tables":
        return _load(args)
    if args.job not in jobs or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source_dir; see --list")
    from carlake.session import build_session

    extra = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(master=args.master, extra=extra)
    result = jobs[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


def _daily(args) -> int:
    from carlake.plans.refresh import daily_run
    from carlake.session import build_session
    from carlake.sources.store import Warehouse
    from carlake.sources.tables import ParquetSource

    if not args.source_dir or not args.warehouse:
        raise SystemExit("daily_run needs <source_dir> and --warehouse")
    spark = build_session(master=args.master, extra=dict(item.split("=", 1) for item in args.conf))
    for step, rows in daily_run(spark, ParquetSource(spark, args.source_dir), Warehouse(spark, args.warehouse)):
        print(f"{step}\t{rows}")
    spark.stop()
    return 0


def _load(args) -> int:
    from carlake.plans.loading import load_tables, retry_failed_tables
    from carlake.session import build_session
    from carlake.sources.store import Warehouse
    from carlake.sources.tables import ParquetSource

    if not args.source_dir or not args.warehouse or (args.tables and args.failed):
        raise SystemExit("load_tables needs <source_dir> and --warehouse, and --tables or --failed but not both")
    spark = build_session(master=args.master, extra=dict(item.split("=", 1) for item in args.conf))
    source, store = ParquetSource(spark, args.source_dir), Warehouse(spark, args.warehouse)
    record = retry_failed_tables(spark, source, store) if args.failed else load_tables(spark, source, store, args.tables)
    rows = record.collect()
    for table, attempts, extracted, held, error in rows:
        print(f"{table}\t{attempts}\t" + (f"FAILED: {error}" if error else f"{extracted}\t{held}"))
    return int(any(row["erro"] for row in rows))


if __name__ == "__main__":
    sys.exit(main())
