"""Command line for scheduled runs: ``python -m tidemark <command> ...``, or this file under
``spark-submit`` with the package shipped by ``--py-files``.

Commands:

* ``refresh``: rebuild the three layers of a store for one window from a raw log;
* ``resume``: finish a refresh of a window that stopped part-way;
* ``validate``: print the validation report of the stored layers for a window.

The session comes from ``spark-submit`` (or the local defaults); the store folder
must be one every executor can reach.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from tidemark.functions.window import DEFAULT_LOOKBACK_DAYS, DateWindow
from tidemark.operators.validation import validated
from tidemark.plans import refresh
from tidemark.plans.store import LayerStore
from tidemark.sources.tables import order_events


def _arguments(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tidemark")
    parser.add_argument("command", choices=("refresh", "resume", "validate"))
    parser.add_argument("--tables", required=True, help="folder holding order_events.parquet and the other tables")
    parser.add_argument("--store", help="folder of the stored layers")
    parser.add_argument("--reference-date", default=dt.date.today().isoformat(), help="last business date, YYYY-MM-DD")
    parser.add_argument("--lookback-days", type=int, default=DEFAULT_LOOKBACK_DAYS, help="days before the reference date")
    parser.add_argument("--strict", action="store_true", help="refuse a window holding statuses the layers reject")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _arguments(sys.argv[1:] if argv is None else argv)
    spark = spark or SparkSession.builder.appName(f"tidemark-{args.command}").getOrCreate()
    window = DateWindow.lookback(args.reference_date, args.lookback_days)
    if not args.store:
        raise SystemExit("--store is required")
    store = LayerStore(spark, args.store)
    raw = order_events(spark, args.tables)
    if args.command == "validate":
        found = validated(raw, *(store.read(layer) for layer in refresh.STAGES), window)
        for check, item, value in found.collect():
            print(check, item, value, sep="\t")
        return 0
    if args.command == "refresh":
        result = refresh.refresh_window(store, raw, window, strict=args.strict)
    else:
        result = refresh.resume_refresh(store, raw, window)
    result.stage_frame(spark).show(truncate=False)
    refresh.gate_frame(spark, result.gate).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
