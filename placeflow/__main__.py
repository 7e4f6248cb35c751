"""Run one named job: ``python -m placeflow JOB DATA_DIR [--out PATH] [--master URL]``.

Without ``--out`` the first rows are shown; with it the result is written as
Parquet.  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from placeflow.plans import addresses, logs, market, orders, pairs, spatial, status, streams, views
from placeflow.session import build_session

MODULES = [status, orders, logs, pairs, addresses, spatial, market, streams, views]
HELPERS = {"status_lines", "status_events", "order_messages", "service_log", "address_lines",
           "gazetteer", "locations", "point_lines", "areas", "market_regions", "segment_labels",
           "accepted_polygons", "distinct_polygons", "geocoded_points", "enriched_addresses",
           "run_status_stats", "state_partitions"}


def jobs() -> dict[str, object]:
    """Public functions of the plan modules taking (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in HELPERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="placeflow", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir")
    spark = build_session(args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
