"""Data-quality jobs over the raw enforcement tables.

They describe the dirt the report jobs have to live with: NULL, empty and
padded text, malformed model years, tickets delivered more than once and
incomplete coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from citylens.functions.columns import all_digits
from citylens.operators.core import literal_rows
from citylens.schema import DOB_TABLE, HOUSING_TABLE, TABLE_SCHEMAS
from citylens.sources.tables import Tables

# Characters counted as outer white space by the column profile:
# space, tab, line feed, carriage return and no-break space.
_PADDED = r"\A[ \t\n\r\u00A0]|[ \t\n\r\u00A0]\z"


def string_column_profile(df: DataFrame, table: str) -> DataFrame:
    """Per string column: rows, NULLs, empty, padded and distinct values.

    Every value becomes its column's number, a 96-bit digest and three flags
    before anything is shuffled, so long texts do not travel.  Columns of an
    empty table have a row of zeros.
    """
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]

    def digest(number: int, c: str):
        v = F.col(c)
        return F.struct(F.lit(number).alias("_column"), F.xxhash64(v).alias("_h1"), F.hash(v).alias("_h2"),
                        v.isNull().alias("_null"), F.coalesce(v == "", F.lit(False)).alias("_empty"),
                        F.coalesce((v != "") & v.rlike(_PADDED), F.lit(False)).alias("_padded"))

    values = df.select(F.inline(F.array(*[digest(i, c) for i, c in enumerate(cols)])))
    per_value = values.groupBy(*values.columns).agg(F.count(F.lit(1)).alias("n"))
    names = ("rows", "nulls", "empty", "padded", "distinct")
    counted = per_value.groupBy("_column").agg(
        F.sum("n").alias("rows"), *[F.sum(F.when(F.col(flag), F.col("n")).otherwise(0)).alias(name)
                                    for flag, name in (("_null", "nulls"), ("_empty", "empty"), ("_padded", "padded"))],
        F.count_if(~F.col("_null")).alias("distinct"))
    listed = literal_rows(df.sparkSession, list(enumerate(cols)), StructType(
        [StructField("_column", IntegerType()), StructField("column_name", StringType())]))
    return (listed.join(counted, "_column", "left").orderBy("_column")
            .select(F.lit(table).alias("table_name"), "column_name",
                    *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in names]))


def source_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Text-column profile of all four tables."""
    t = Tables(spark, source)
    out = None
    for table in TABLE_SCHEMAS:
        part = string_column_profile(t.table(table), table)
        out = part if out is None else out.unionByName(part)
    return out


def year_rejects(parking: DataFrame) -> DataFrame:
    """Non-NULL vehicle years that are not all ASCII digits, with ticket counts."""
    y = F.col("vehicle_year")
    return (parking.where(y.isNotNull() & ~all_digits(y))
            .groupBy("vehicle_year").agg(F.count(F.lit(1)).alias("count")))


def vehicle_year_rejects(spark: SparkSession, source: str) -> DataFrame:
    return year_rejects(Tables(spark, source).parking())


def repeated_tickets(parking: DataFrame) -> DataFrame:
    """Ticket numbers delivered more than once; whether all copies are equal.

    Copies are equal when the whole row is (NULL equal to NULL).  Each row is
    reduced to a 96-bit digest of its values and of which are NULL; all copies
    agree where the least and the greatest digests do.  These are combined
    before the shuffle, so a ticket with many copies sends one row per task.
    """
    values = [*parking.columns, *[F.col(c).isNull() for c in parking.columns]]
    rows = parking.select("summons_number", F.xxhash64(*values).alias("_h1"), F.hash(*values).alias("_h2"))
    same = [F.min(h) == F.max(h) for h in ("_h1", "_h2")]
    return (rows.groupBy("summons_number")
            .agg(F.count(F.lit(1)).alias("copies"), (same[0] & same[1]).alias("identical"))
            .where(F.col("copies") >= 2))


def repeated_ticket_audit(spark: SparkSession, source: str) -> DataFrame:
    return repeated_tickets(Tables(spark, source).parking())


def coordinate_quality(df: DataFrame, table: str) -> DataFrame:
    """One row: all, both, one or no coordinates, and exact (0.0, 0.0) points."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lat.isNotNull() & lon.isNotNull()).alias("both"),
        F.count_if(lat.isNull() != lon.isNull()).alias("only_one"),
        F.count_if(lat.isNull() & lon.isNull()).alias("neither"),
        F.count_if((lat == 0.0) & (lon == 0.0)).alias("zero_point"),
    ).select(F.lit(table).alias("table_name"), "*")


def geocode_quality(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return coordinate_quality(t.housing(), HOUSING_TABLE).unionByName(
        coordinate_quality(t.dob(), DOB_TABLE))


# Reference SQL (DuckDB dialect).

def _profile_sql(table: str) -> str:
    cols = [f.name for f in TABLE_SCHEMAS[table].fields if isinstance(f.dataType, StringType)]
    parts = []
    for c in cols:
        q = f'"{c}"'
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) AS \"rows\", "
            f"COUNT(*) FILTER (WHERE {q} IS NULL) AS nulls, "
            f"COUNT(*) FILTER (WHERE {q} = '') AS empty, "
            f"COUNT(*) FILTER (WHERE {q} <> '' AND regexp_matches({q}, "
            f"'^[ \\t\\n\\r\\x{{00A0}}]|[ \\t\\n\\r\\x{{00A0}}]$')) AS padded, "
            f"COUNT(DISTINCT {q}) AS \"distinct\" FROM {table}")
    return "\nUNION ALL\n".join(parts)


SOURCE_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(t) for t in TABLE_SCHEMAS)

VEHICLE_YEAR_REJECTS_SQL = """
SELECT vehicle_year, COUNT(*) AS "count" FROM parking_violations
WHERE vehicle_year IS NOT NULL AND NOT regexp_full_match(vehicle_year, '[0-9]+')
GROUP BY vehicle_year
"""

REPEATED_TICKET_AUDIT_SQL = """
SELECT summons_number, COUNT(*) AS copies,
       COUNT(DISTINCT (issued_at, borough, time_period, violation_description, calculated_fine,
                       is_high_value, violation_precinct, vehicle_make, vehicle_year,
                       registration_state, house_number, street_name)) = 1 AS identical
FROM parking_violations GROUP BY summons_number HAVING COUNT(*) >= 2
"""

GEOCODE_QUALITY_SQL = """
SELECT 'housing_violations' AS table_name, COUNT(*) AS "rows",
       COUNT(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS both,
       COUNT(*) FILTER (WHERE (latitude IS NULL) <> (longitude IS NULL)) AS only_one,
       COUNT(*) FILTER (WHERE latitude IS NULL AND longitude IS NULL) AS neither,
       COUNT(*) FILTER (WHERE latitude = 0.0 AND longitude = 0.0) AS zero_point
FROM housing_violations
UNION ALL
SELECT 'dob_violations', COUNT(*),
       COUNT(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
       COUNT(*) FILTER (WHERE (latitude IS NULL) <> (longitude IS NULL)),
       COUNT(*) FILTER (WHERE latitude IS NULL AND longitude IS NULL),
       COUNT(*) FILTER (WHERE latitude = 0.0 AND longitude = 0.0)
FROM dob_violations
"""
