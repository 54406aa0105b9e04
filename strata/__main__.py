"""Run one job over a folder of source tables and show or store its result.

    python -m strata JOB SOURCE_DIR [--show N] [--output PATH] [--master URL]

JOB is the name of a job function in `strata.plans` (for example
`medallion_refresh`, `gold_customer_summary` or `transactions_dedup`);
`python -m strata --list` prints them all.
"""

from __future__ import annotations

import argparse
import inspect

from strata.plans import customers, exchange, extracts, marketing, models, payments, refresh
from strata.session import build_session

PLAN_MODULES = (marketing, extracts, customers, payments, exchange, refresh, models)


def jobs() -> dict[str, object]:
    """Job functions taking (spark, base_dir): public functions of the plan modules defined there."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m strata", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--output", help="also write the result here as Parquet, replacing it")
    parser.add_argument("--master", help="Spark master URL, when not given by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source folder; see --list")
    spark = build_session(f"strata-{args.job}", master=args.master)
    result = available[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
