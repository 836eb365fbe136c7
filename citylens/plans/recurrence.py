"""How long buildings stay free of a further housing violation of the same class.

Waits that have not ended when the data ends are counted as lasting at least
until then (a Kaplan-Meier estimate).  All waits become one count for each class
and number of days first, so what is accumulated is as long as the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.functions.columns import utc_date
from citylens.sources.tables import Tables


def recurrence(housing: DataFrame) -> DataFrame:
    """Per class and days waited: waits that lasted so long, those that ended, and the share that outlasts them.

    A wait runs from a building's visit to the next one with a violation of the
    same class.  Rows without an inspection date or a building play no part.
    """
    building = F.col("buildingid")
    visits = (housing.where(F.col("inspectiondate").isNotNull() & building.isNotNull() & (building != "0"))
              .select("buildingid", "class", utc_date("inspectiondate").alias("day")).distinct())
    following = F.lead("day").over(Window.partitionBy("buildingid", "class").orderBy("day"))
    waits = visits.select("class", "day", following.alias("_next")).groupBy("class", "day", "_next").agg(
        F.count(F.lit(1)).alias("n"))
    last = F.max("day").over(Window.partitionBy())  # over at most a row for each class and pair of days
    lasted = waits.withColumn("days", F.date_diff(F.coalesce("_next", last), F.col("day"))).groupBy("class", "days").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("_next").isNotNull(), F.col("n")).otherwise(0)).alias("returned"))
    longer = Window.partitionBy("class").orderBy(F.desc("days"))
    shorter = Window.partitionBy("class").orderBy("days")
    return (lasted.withColumn("at_risk", F.sum("n").over(longer)).where("returned > 0")
            .withColumn("clean", F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter))
            .select("class", "days", "at_risk", "returned", "clean"))


def housing_violation_recurrence(spark: SparkSession, source: str) -> DataFrame:
    return recurrence(Tables(spark, source).housing())


# Reference SQL (DuckDB dialect).

RECURRENCE_SQL = """
WITH visits AS (
  SELECT DISTINCT buildingid AS b, class, CAST(timezone('UTC', inspectiondate) AS DATE) AS day
  FROM housing_violations WHERE inspectiondate IS NOT NULL AND buildingid <> '0'),
waits AS (
  SELECT class, lead(day) OVER (PARTITION BY b, class ORDER BY day) AS again,
         coalesce(again, (SELECT MAX(day) FROM visits)) - day AS days FROM visits),
ended AS (SELECT class, days, COUNT(*) AS returned FROM waits WHERE again IS NOT NULL GROUP BY ALL),
risk AS (SELECT e.class, e.days, returned, COUNT(*) AS at_risk
         FROM ended e JOIN waits w ON e.class IS NOT DISTINCT FROM w.class AND w.days >= e.days GROUP BY ALL)
SELECT class, CAST(days AS INTEGER) AS days, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY class ORDER BY days) AS clean
FROM risk
"""
