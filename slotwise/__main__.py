"""Command line: list the queries, run one into a table, run the settlement, merge trade exports, or look at a saved table.

    python -m slotwise list
    python -m slotwise query best_of_infeed_job /data/landed /data/out/infeed
    python -m slotwise settle /data/landed /data/out/run --first-day 2026-03-28 --last-day 2026-03-31
    python -m slotwise exports /data/out/public /data/incoming/2026-03-28 /data/incoming/2026-03-29
    python -m slotwise show /data/out/infeed --order-by asset_id delivery_start --columns asset_id best_kw
"""

from __future__ import annotations

import argparse
import inspect
import sys

from slotwise.plans import queries as Q


def query_names() -> list[str]:
    """Queries callable as ``(spark, base)`` over a folder of landed tables."""
    return sorted(name for name, fn in inspect.getmembers(Q, inspect.isfunction)
                  if fn.__module__ == Q.__name__ and not name.startswith(("stage_", "_"))
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="slotwise", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("query", help="run one query and save its result")
    run.add_argument("name", choices=query_names())
    run.add_argument("input", help="folder holding <table>.parquet")
    run.add_argument("output", help="folder to write the result to")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    settle = sub.add_parser("settle", help="run every job in order, resuming a stopped run")
    settle.add_argument("input")
    settle.add_argument("output")
    settle.add_argument("--first-day")
    settle.add_argument("--last-day")
    exports = sub.add_parser("exports", help="merge the exchange's public export files into the saved trade tape")
    exports.add_argument("output", help="folder of the tape")
    exports.add_argument("files", nargs="+", help="files, or folders of files, that have arrived")
    show = sub.add_parser("show", help="print the first rows of a saved table")
    show.add_argument("table")
    show.add_argument("--order-by", nargs="+", required=True)
    show.add_argument("--columns", nargs="+", help="those to print, if the table has them")
    show.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(query_names()))
        return 0

    from pyspark.sql import SparkSession

    from slotwise.sources import files
    from slotwise.sources.sinks import write_table

    spark = SparkSession.builder.appName("slotwise").getOrCreate()
    if args.command == "query":
        write_table(getattr(Q, args.name)(spark, args.input), args.output, fmt=args.format)
        return 0
    if args.command == "exports":
        from slotwise.plans.exports import merge_exports

        arrived = files.union_batches(*[files.read_public_trade_files(spark, path) for path in args.files])
        for table, path in merge_exports(spark, arrived, args.output).items():
            print(f"{table}\t{path}")
        return 0
    if args.command == "show":
        files.preview(files.read_result(spark, args.table), args.order_by, args.rows, args.columns).show(args.rows, truncate=False)
        return 0
    from slotwise.plans.settlement import settlement_run

    done = settlement_run(spark, args.input, args.output, first_day=args.first_day, last_day=args.last_day)
    for row in done.collect():
        print(f"{row.job}\t{row.table}\t{row.status}\t{row.path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
