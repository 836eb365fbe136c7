"""Command line: run one job or report over a source folder.

    python -m citylens report parking --source /data/violations --out /data/dash \\
        --borough Bronx --period Morning
    python -m citylens refresh --source /data/violations --out /data/dash
    python -m citylens job parking_top_violations --source /data/violations --out /tmp/x
"""

from __future__ import annotations

import argparse
import inspect

from citylens.plans import (
    addresses,
    ages,
    approx,
    before_after,
    combined,
    dob,
    history,
    housing,
    models,
    overview,
    parking,
    places,
    quality,
    reports,
    slices,
)
from citylens.session import builder
from citylens.sources import load
from citylens.sources.sinks import write_panel
from citylens.streaming import jobs as streams

JOB_MODULES = (parking, housing, dob, overview, combined, addresses, quality, slices, approx,
               models, ages, places, before_after, history, load, streams)


def find_job(name: str):
    """The job taking (spark, source) for a query name."""
    for module in JOB_MODULES:
        for candidate in (f"job_{name}", name):
            job = getattr(module, candidate, None)
            if callable(job):
                return job
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="citylens")
    ap.add_argument("command", choices=["report", "refresh", "job"])
    ap.add_argument("name", nargs="?")
    ap.add_argument("--source", required=True)
    ap.add_argument("--out", required=True)
    for key in ("borough", "period", "class", "status"):
        ap.add_argument(f"--{key}")
    ap.add_argument("--format", default="json", choices=["json", "parquet"])
    args = ap.parse_args(argv)
    filters = {k: getattr(args, k) for k in ("borough", "period", "class", "status")}
    # Batch runs from the shell need no web UI.
    spark = builder(**{"spark.ui.enabled": "false"}).getOrCreate()
    if args.command == "report":
        reports.write_report(spark, args.source, args.out, args.name, filters, args.format).show()
    elif args.command == "refresh":
        reports.refresh_dashboard(spark, args.source, args.out, filters).show(40)
    else:
        chosen = {k: v for k, v in filters.items() if v is not None}
        job = find_job(args.name)
        if chosen and "filters" not in inspect.signature(job).parameters:
            ap.error(f"{args.name} takes no filters")
        result = job(spark, args.source, **({"filters": chosen} if chosen else {}))
        rows = write_panel(result, args.out, args.format,
                           single_file=False)
        print(f"{args.name}: {rows} rows written to {args.out}")


if __name__ == "__main__":
    main()
