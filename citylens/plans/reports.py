"""The five dashboard reports and the resumable dashboard refresh.

A report is a dict of lazy panel DataFrames under one filter set.  Writing a
report writes every panel as JSON under ``<out>/<report>/<panel>`` and
returns (panel, rows); if any panel fails the whole report fails.  The
refresh writes all five reports and records each finished panel in a
manifest, so a stopped refresh resumes with only the missing panels.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from citylens.filters import Filters
from citylens.operators.core import literal_rows
from citylens.plans import combined, dob, housing, overview, parking
from citylens.schema import TABLE_SCHEMAS
from citylens.sources.sinks import scratch_folder, write_json, write_panel
from citylens.sources.tables import Tables, table_path

REPORT_SCHEMA = StructType([StructField("panel", StringType()), StructField("rows", LongType())])
MANIFEST_SCHEMA = StructType([
    StructField("rows", LongType()),
    StructField("report", StringType()), StructField("panel", StringType()),
])
# What an entry's own files hold; report and panel are in its path.
ENTRY_SCHEMA = StructType([StructField("rows", LongType()), StructField("inputs", StringType())])

# Panels are independent Spark jobs; this many are submitted at once so that
# small panels do not leave the cluster idle between jobs.
PANEL_PARALLELISM = 8


def write_panels(jobs: list[tuple[object, DataFrame, str]],
                 parallelism: int = PANEL_PARALLELISM,
                 fmt: str = "json") -> list[tuple[object, int]]:
    """Write each (key, panel, path) as JSON (or Parquet); return (key, rows)
    in input order.

    Jobs run concurrently on the shared session.  If any panel fails, the
    error is raised once every submitted write has finished.
    """
    if not jobs:
        return []
    with ThreadPoolExecutor(max_workers=min(parallelism, len(jobs))) as pool:
        write = write_json if fmt == "json" else partial(write_panel, fmt=fmt)
        futures = [(key, pool.submit(write, df, path)) for key, df, path in jobs]
        return [(key, f.result()) for key, f in futures]


def _panels(makers: dict[str, Callable], wanted: Collection[str] | None,
            *tables: DataFrame) -> dict[str, DataFrame]:
    """The wanted panels (None: all); others run no job, not even a preparing one."""
    return {name: make(*tables) for name, make in makers.items() if wanted is None or name in wanted}


def overview_panels(t: Tables, f: Filters, wanted: Collection[str] | None = None) -> dict[str, DataFrame]:
    return _panels(overview.PANELS, wanted, f.parking(t.parking()), f.housing(t.housing()), f.dob(t.dob()))


def parking_panels(t: Tables, f: Filters, wanted: Collection[str] | None = None) -> dict[str, DataFrame]:
    return _panels(parking.PANELS, wanted, f.parking(t.parking()))


def housing_panels(t: Tables, f: Filters, wanted: Collection[str] | None = None) -> dict[str, DataFrame]:
    return _panels(housing.PANELS, wanted, f.housing(t.housing()))


def dob_panels(t: Tables, f: Filters, wanted: Collection[str] | None = None) -> dict[str, DataFrame]:
    return _panels(dob.PANELS, wanted, f.dob(t.dob()))


def combined_panels(t: Tables, f: Filters, wanted: Collection[str] | None = None) -> dict[str, DataFrame]:
    """Cross-agency panels; the filter set is accepted and ignored."""
    return combined.panels(t, combined.PANEL_NAMES if wanted is None else wanted)


# Panel names of each report, in the order they are written.
REPORT_PANELS = {
    "overview": tuple(overview.PANELS),
    "parking": tuple(parking.PANELS),
    "housing": tuple(housing.PANELS),
    "dob": tuple(dob.PANELS),
    "combined": combined.PANEL_NAMES,
}

REPORTS: dict[str, Callable[..., dict[str, DataFrame]]] = {
    "overview": overview_panels,
    "parking": parking_panels,
    "housing": housing_panels,
    "dob": dob_panels,
    "combined": combined_panels,
}


def write_report(spark: SparkSession, source: str, out: str, report: str,
                 filters=None, fmt: str = "json") -> DataFrame:
    """Write every panel of ``report`` (JSON or Parquet, one folder per
    panel); return (panel, rows) in panel order."""
    panels = REPORTS[report](Tables(spark, source), Filters.of(filters))
    counts = write_panels([(name, df, f"{out.rstrip('/')}/{report}/{name}")
                           for name, df in panels.items()], fmt=fmt)
    return literal_rows(spark, counts, REPORT_SCHEMA)


def _inputs(spark: SparkSession, source: str, filters: Filters) -> str:
    """Names the filter set and the input files as they are now."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(source, table) for table in TABLE_SCHEMAS])
             .select("path", "length", "modificationTime"))  # listed, not read
    state = files.agg(F.bit_xor(F.xxhash64(*files.columns)), F.count("path")).first()
    return f"{filters} {state[0]} {state[1]}"


def _manifest(spark: SparkSession, out: str) -> DataFrame:
    """Committed manifest entries, one per panel, with the inputs it was made from.

    The manifest is a JSON folder with one ``report=<r>/panel=<p>`` entry
    per panel, each written by its own job (concurrent jobs never share an
    output folder).  A hidden marker creates the folder, so it can be read
    before any panel is finished.
    """
    path = f"{out}/_manifest"
    marker = literal_rows(spark, [], ENTRY_SCHEMA)
    marker.write.mode("overwrite").json(f"{path}/_created")
    schema = StructType([*MANIFEST_SCHEMA.fields, ENTRY_SCHEMA["inputs"]])
    return spark.read.schema(schema).json(path).select("report", "panel", "rows", "inputs")


def refresh_dashboard(spark: SparkSession, source: str, out: str, filters=None) -> DataFrame:
    """Write all five reports under ``out``, resuming after a stop.

    A panel counts as finished once its manifest entry is committed, which
    happens only after the panel's own files were committed.  On restart,
    panels finished for the same filters and the same input files are kept and
    only the others are (re)written.  Returns (report, panel, rows) for all
    panels, read from the manifest.
    """
    out = out.rstrip("/")
    t, f = Tables(spark, source), Filters.of(filters)
    inputs = _inputs(spark, source, f)
    known = {(r["report"], r["panel"]): r["inputs"] for r in _manifest(spark, out).collect()}
    done = {key for key, made_from in known.items() if made_from == inputs}
    todo = [((report, panel), df, f"{out}/{report}/{panel}")
            for report, build in REPORTS.items()
            for panel, df in build(t, f, [p for p in REPORT_PANELS[report] if (report, p) not in done]).items()]

    def record(key, rows, made_from):
        literal_rows(spark, [(rows, made_from)], ENTRY_SCHEMA).coalesce(1).write.mode("overwrite").json(
            f"{out}/_manifest/report={key[0]}/panel={key[1]}")

    def write_and_record(key, df, path):
        if key in known:  # its files are about to change
            record(key, None, None)
        record(key, write_json(df, path), inputs)

    with ThreadPoolExecutor(max_workers=PANEL_PARALLELISM) as pool:
        futures = [pool.submit(write_and_record, *job) for job in todo]
        for fut in futures:
            fut.result()
    return _manifest(spark, out).drop("inputs")


def _report_job(report: str):
    def job(spark: SparkSession, source: str, filters=None, out: str | None = None) -> DataFrame:
        target = out or scratch_folder(spark, f"reports/{report}")
        return write_report(spark, source, target, report, filters)
    job.__name__ = f"{report}_report"
    job.__doc__ = f"Write the {report} report's panels as JSON; return (panel, rows)."
    return job


overview_report = _report_job("overview")
parking_report = _report_job("parking")
housing_report = _report_job("housing")
dob_report = _report_job("dob")
combined_report = _report_job("combined")


def dashboard_refresh(spark: SparkSession, source: str, filters=None,
                      out: str | None = None) -> DataFrame:
    """Refresh every panel of the dashboard into ``out`` (a new folder under
    the shared working folder when not given)."""
    return refresh_dashboard(spark, source, out or scratch_folder(spark, "dashboard"), filters)
