"""Run one catalogue query from the command line.

    python -m chartlake QUERY TABLES_DIR [--show N] [--output PATH] [--master URL]

QUERY is a function of :mod:`chartlake.plans.catalog` (``--list`` prints
them).  Without ``--output`` the first N rows are shown; with it the result
is written as Parquet to PATH, which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from chartlake.plans import catalog, jobs
from chartlake.session import build_session


def catalogue() -> dict:
    return {
        name: fn for name, fn in vars(catalog).items()
        if inspect.isfunction(fn) and fn.__module__ == catalog.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    }


def main(argv: list[str] | None = None) -> None:
    queries = catalogue()
    parser = argparse.ArgumentParser(prog="python -m chartlake", description="Run a chartlake query.")
    parser.add_argument("query", nargs="?", help="query name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--output", help="write the result as Parquet to this new path")
    parser.add_argument("--refreshed", action="store_true", help="dashboard queries: read the marts of the last refresh, not the snapshots")
    parser.add_argument("--master", help="Spark master URL, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the queries")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        for name in sorted(queries):
            summary = (inspect.getdoc(queries[name]) or "").split("\n")[0]
            print(f"{name:30s} {summary}".rstrip())
        return
    if args.query not in queries or not args.tables_dir:
        parser.error(f"unknown query {args.query!r} or missing TABLES_DIR; see --list")
    if args.refreshed and "marts" not in inspect.signature(queries[args.query]).parameters:
        parser.error(f"{args.query} does not read published marts")
    spark = build_session(master=args.master)
    options = {"marts": jobs.marts_dir(spark, args.tables_dir)} if args.refreshed else {}
    result = queries[args.query](spark, args.tables_dir, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
