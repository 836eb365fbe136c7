"""One dated history of all violations, and the merge of new deliveries.

The history brings the four record tables into common columns.  The merge adds
a delivery to stored tables: it writes new tables beside the old ones, so a run
that stops part-way leaves what is stored as it was.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.domains import BOROUGHS
from citylens.functions.columns import normalise, title_case
from citylens.schema import DOB_SAFETY_TABLE, DOB_TABLE, HOUSING_TABLE, MONEY, PARKING_TABLE
from citylens.sources.sinks import materialise, scratch_folder
from citylens.sources.tables import Tables, table_path

#: Columns of the history and, for each source, where they come from.
HISTORY = {"record_id": "long", "occurred_at": "timestamp", "borough": "string", "zip": "string", "house": "string",
           "street": "string", "kind": "string", "class": "string", "status": "string",
           "fine": MONEY.simpleString(), "latitude": "double", "longitude": "double"}
ORIGINS = {
    "parking": {"record_id": "summons_number", "occurred_at": "issued_at", "borough": "borough",
                "house": "house_number", "street": "street_name", "kind": "violation_description",
                "fine": "calculated_fine"},
    "housing": {"record_id": "violationid", "occurred_at": "inspectiondate", "borough": "boro", "zip": "zip",
                "house": "housenumber", "street": "streetname", "kind": "violation_category", "class": "class",
                "status": "currentstatus", "latitude": "latitude", "longitude": "longitude"},
    "dob": {"record_id": "isn_dob_bis_viol", "occurred_at": "issue_date", "borough": "borough",
            "house": "house_number", "street": "street", "kind": "violation_type", "status": "violation_status",
            "latitude": "latitude", "longitude": "longitude"},
    "safety": {"record_id": "safety_id", "occurred_at": "violation_issue_date", "borough": "borough",
               "zip": "zip_code", "kind": "violation_type", "status": "violation_status"},
}

#: Tables that deliveries change: source name, record id and status column.
MERGED = {HOUSING_TABLE: ("housing", "violationid", "currentstatus"),
          DOB_TABLE: ("dob", "isn_dob_bis_viol", "violation_status"),
          DOB_SAFETY_TABLE: ("safety", "safety_id", "violation_status")}


def history(parking: DataFrame, housing: DataFrame, dob: DataFrame, safety: DataFrame) -> DataFrame:
    """Every record of the four tables in common columns; copies of a ticket count once."""
    copied = list(ORIGINS["parking"].values())
    tables = {"parking": parking.select(*copied).dropDuplicates(["summons_number"]), "housing": housing, "dob": dob, "safety": safety}
    out = None
    for source, df in tables.items():
        origin = ORIGINS[source]
        part = df.select(F.lit(source).alias("source"), *[
            (F.col(origin[c]) if c in origin else F.lit(None).cast(kind)).alias(c) for c, kind in HISTORY.items()])
        out = part if out is None else out.unionByName(part)
    trimmed = F.trim("borough")
    known = F.lower(trimmed).isin([b.lower() for b in BOROUGHS])
    return out.withColumns({"borough": F.when(known, title_case(trimmed)).otherwise(trimmed),
                            "house": normalise("house"), "street": normalise("street")})


def write_history(records: DataFrame, folder: str) -> DataFrame:
    """Write the history as one table and return it as read back.

    Each file is sorted by place, so looking up an address or a borough skips
    most row groups by their statistics.
    """
    records.sortWithinPartitions("borough", "street", "house").write.parquet(folder)
    return records.sparkSession.read.schema(records.schema).parquet(folder)


def merged(stored: DataFrame, delivery: DataFrame, record_id: str) -> DataFrame:
    """The delivered rows and all stored ones that were not delivered."""
    return delivery.unionByName(stored.join(delivery.select(record_id), record_id, "left_anti"))


def changes(stored: DataFrame, delivery: DataFrame, record_id: str, status: str) -> DataFrame:
    """(record_id, status, change) of each row after the merge.

    ``change`` is added, updated (delivered with another status), unchanged or
    kept (not delivered).
    """
    old = stored.select(F.col(record_id).alias("record_id"), F.col(status).alias("_old"), F.lit(1).alias("_stored"))
    new = delivery.select(F.col(record_id).alias("record_id"), F.col(status).alias("_new"), F.lit(1).alias("_sent"))
    sent = F.col("_sent").isNotNull()
    change = (F.when(~sent, "kept").when(F.col("_stored").isNull(), "added")
              .when(F.col("_old").eqNullSafe(F.col("_new")), "unchanged").otherwise("updated"))
    return old.join(new, "record_id", "full_outer").select(
        "record_id", F.when(sent, F.col("_new")).otherwise(F.col("_old")).alias("status"), change.alias("change"))


def merge_delivery(stored: Mapping[str, DataFrame], delivery: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Merge a delivery into the stored tables; return what became of each violation.

    Both map table names to rows with unique record ids.  ``out`` must be new:
    it gets the merged tables with all their columns and, last, ``change_log``
    with the added and updated violations.  Once the log is complete, ``out``
    can take the place of the stored tables.
    """
    report = None
    for table, (source, record_id, status) in MERGED.items():
        merged(stored[table], delivery[table], record_id).write.parquet(table_path(out, table))
        part = changes(stored[table], delivery[table], record_id, status).select(
            F.lit(source).alias("source"), "record_id", "status", "change")
        report = part if report is None else report.unionByName(part)
    report = materialise(report)
    report.where(F.col("change").isin("added", "updated")).write.parquet(f"{out}/change_log")
    return report


def violation_history(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Write the history of all violations into ``out`` (a new shared folder by default)."""
    t = Tables(spark, source)
    return write_history(history(t.table(PARKING_TABLE), t.housing(), t.dob(), t.dob_safety()),
                         out or scratch_folder(spark, "history"))


# Reference SQL (DuckDB dialect).

_BOROUGH_SQL = """CASE lower(trim({0}, ' ')) WHEN 'bronx' THEN 'Bronx' WHEN 'brooklyn' THEN 'Brooklyn'
  WHEN 'manhattan' THEN 'Manhattan' WHEN 'queens' THEN 'Queens' WHEN 'staten island' THEN 'Staten Island'
  ELSE trim({0}, ' ') END"""

HISTORY_SQL = f"""
SELECT DISTINCT 'parking' AS source, summons_number AS record_id, issued_at AS occurred_at,
       {_BOROUGH_SQL.format("borough")} AS borough, NULL AS zip, upper(trim(house_number, ' ')) AS house,
       upper(trim(street_name, ' ')) AS street, violation_description AS kind, NULL AS class, NULL AS status,
       calculated_fine AS fine, NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude
FROM parking_violations
UNION ALL
SELECT 'housing', violationid, inspectiondate, {_BOROUGH_SQL.format("boro")}, zip, upper(trim(housenumber, ' ')),
       upper(trim(streetname, ' ')), violation_category, class, currentstatus, NULL, latitude, longitude
FROM housing_violations
UNION ALL
SELECT 'dob', isn_dob_bis_viol, issue_date, {_BOROUGH_SQL.format("borough")}, NULL, upper(trim(house_number, ' ')),
       upper(trim(street, ' ')), violation_type, NULL, violation_status, NULL, latitude, longitude
FROM dob_violations
UNION ALL
SELECT 'safety', safety_id, violation_issue_date, {_BOROUGH_SQL.format("borough")}, zip_code, NULL, NULL,
       violation_type, NULL, violation_status, NULL, NULL, NULL
FROM dob_safety_violations
"""
