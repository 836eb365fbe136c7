"""Housing violations before and after a construction violation at the same address.

Pairs are counted, never written out.  All times of an address lie on one line:
a running count of inspections, read at the issue time and at either end of its
window, gives the number between any two.  The running count is split over
tasks by address and time, so a hot address is no single task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.functions.columns import half_up_ratio, normalise
from citylens.operators.core import cumulative_counts
from citylens.schema import ADDRESS_COLUMNS, DOB_TABLE, HOUSING_TABLE
from citylens.sources.tables import Tables

DAYS = 90


def housing_change(housing: DataFrame, dob: DataFrame, days: int = DAYS) -> DataFrame:
    """Inspections ``days`` before and after construction violations, per raw type.

    Only construction violations with an address and a whole window inside the
    time of all inspections are observed.
    """
    reach = days * 86_400_000_000
    inspected = F.unix_micros("inspectiondate")
    first, last = housing.agg(F.min(inspected), F.max(inspected)).first()
    house, street = (normalise(c) for c in ADDRESS_COLUMNS[DOB_TABLE])
    issued = F.unix_micros("issue_date")
    observed = F.coalesce(house.isNotNull() & street.isNotNull()
                          & (issued - reach >= F.lit(first)) & (issued + reach <= F.lit(last)), F.lit(False))

    def reading(time, before, after):
        return F.struct(F.struct(time.alias("time"), F.lit(1).alias("turn")).alias("at"),
                        F.lit(before).alias("before"), F.lit(after).alias("after"))

    # At equal times, readings (turn 1) come ahead of inspections (turn 2).
    readings = dob.where(observed).select(
        house.alias("house"), street.alias("street"), F.col("violation_type").alias("type"), F.lit(0).alias("n"),
        F.inline(F.array(reading(issued - reach, -1, 0), reading(issued, 1, -1), reading(issued + reach, 0, 1))))
    house, street = (normalise(c) for c in ADDRESS_COLUMNS[HOUSING_TABLE])
    inspections = housing.where(house.isNotNull() & street.isNotNull() & inspected.isNotNull()).select(
        house.alias("house"), street.alias("street"), F.lit(1).alias("n"),
        F.struct(inspected.alias("time"), F.lit(2).alias("turn")).alias("at"))
    counted = (cumulative_counts(readings.unionByName(inspections, allowMissingColumns=True), ["house", "street"], "at")
               .where("n = 0").groupBy("type")
               .agg(*[F.sum(F.col("_cum") * F.col(c)).alias(c) for c in ("before", "after")]))
    types = dob.groupBy(F.col("violation_type").alias("type")).agg(
        F.count(F.lit(1)).alias("dob"), F.count_if(observed).alias("observed"))
    change = half_up_ratio((F.col("after") - F.col("before")) * 10_000, "before").cast("double") / 100
    return (types.join(counted.withColumnRenamed("type", "_type"), F.col("type").eqNullSafe(F.col("_type")), "left")
            .select("type", "dob", "observed", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("before", "after")])
            .withColumn("change", F.when(F.col("before") > 0, change)))


def housing_change_after_construction(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return housing_change(t.housing(), t.dob())


# Reference SQL (DuckDB dialect).

HOUSING_CHANGE_SQL = """
WITH span AS (SELECT MIN(inspectiondate) AS a, MAX(inspectiondate) AS b FROM housing_violations),
works AS (
  SELECT isn_dob_bis_viol AS id, violation_type AS type, issue_date AS t, upper(trim(house_number, ' ')) AS h,
         upper(trim(street, ' ')) AS s,
         coalesce(h IS NOT NULL AND s IS NOT NULL AND t - INTERVAL 2160 HOUR >= a AND t + INTERVAL 2160 HOUR <= b,
                  false) AS seen
  FROM dob_violations, span),
pairs AS (
  SELECT id, COUNT(*) FILTER (WHERE inspectiondate < t) AS before, COUNT(*) FILTER (WHERE inspectiondate >= t) AS after
  FROM works JOIN housing_violations ON h = upper(trim(housenumber, ' ')) AND s = upper(trim(streetname, ' '))
  WHERE seen AND inspectiondate >= t - INTERVAL 2160 HOUR AND inspectiondate < t + INTERVAL 2160 HOUR
  GROUP BY id),
types AS (
  SELECT type, COUNT(*) AS dob, COUNT(*) FILTER (WHERE seen) AS observed,
         CAST(coalesce(SUM(before), 0) AS BIGINT) AS before, CAST(coalesce(SUM(after), 0) AS BIGINT) AS after
  FROM works LEFT JOIN pairs USING (id) GROUP BY type)
SELECT *, CASE WHEN before > 0 THEN round(CAST(100 * (after - before) AS DECIMAL(38, 6)) / before, 2) END FROM types
"""
