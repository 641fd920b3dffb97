"""Command line: run one job over a data folder and show or store its result.

    python -m deskpulse list
    python -m deskpulse mart_support_monthly /data/support --show 20
    python -m deskpulse dim_company /data/support --out /warehouse/dim_company
"""

from __future__ import annotations

import argparse
import inspect
import sys

from deskpulse import jobs

EXCLUDED = {"models", "with_stored", "with_accounts", "accounts"}


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and name not in EXCLUDED}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="deskpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list' to print the jobs")
    parser.add_argument("data", nargs="?", help="folder holding the seven source tables")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    table = available()
    if args.job == "list":
        for name, fn in sorted(table.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.data:
        parser.error("give a job from 'list' and a data folder")
    from deskpulse.session import build_session
    spark = build_session(master=args.master)
    result = table[args.job](spark, args.data)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
