"""Run one query from the command line.

    python -m tallyflow QUERY TABLES_DIR [--master local[8]] [--out PATH] [--show N]

QUERY is any function name of :mod:`tallyflow.plans.queries` (for example
``monthly_report`` or ``ingest_snapshot_files``); TABLES_DIR holds the input
tables as ``<table>.parquet``.  With ``--out`` the result is written there as
Parquet (replacing earlier output), otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from tallyflow.plans import queries
from tallyflow.session import build_session


def available() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(queries, inspect.isfunction)
                  if fn.__module__ == queries.__name__ and not name.startswith("_")
                  and _required(fn) == ["spark", "tables_dir"])


def _required(fn) -> list[str]:
    return [p.name for p in inspect.signature(fn).parameters.values()
            if p.default is inspect.Parameter.empty]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tallyflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", choices=available())
    parser.add_argument("tables_dir")
    parser.add_argument("--master", default=None)
    parser.add_argument("--out", default=None)
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = getattr(queries, args.query)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
