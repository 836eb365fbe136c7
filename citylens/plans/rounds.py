"""Rounds of enforcement: tickets written in one street of a precinct in close succession."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.functions.columns import normalise, utc_date
from citylens.operators.core import repeated
from citylens.sources.sinks import materialise
from citylens.sources.tables import Tables

#: The longest pause within a round.
PAUSE_MINUTES = 30

#: A day in microseconds.
DAY = 86_400_000_000


def _joined(parts: DataFrame, keys: list[str], pause: int) -> DataFrame:
    """Join parts of rounds that follow each other within the pause."""
    in_order = Window.partitionBy(*keys).orderBy("started")
    goes_on = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(in_order)) <= pause
    return (parts.withColumn("_begun", F.when(goes_on, None).otherwise(F.col("started")))
            .withColumn("started", F.max("_begun").over(in_order)).groupBy(*keys, "started")
            .agg(F.max("ended").alias("ended"), F.sum("tickets").alias("tickets"), F.sum("fines").alias("fines")))


def enforcement_rounds(parking: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Tickets and revenue of each round, from its first to its last ticket.

    A round goes on while the next ticket follows within the pause.  Copies of a
    ticket count once; tickets without a precinct or street are left out.

    Tickets are joined day by day, so the tickets of a busy street are spread over
    many tasks.  Only what lies within the pause of midnight, a few parts a day for
    each street, can be part of a longer round.
    """
    pause = pause_minutes * 60_000_000
    tickets = (parking.select(F.col("violation_precinct").alias("precinct"), normalise("street_name").alias("street"),
                              "issued_at", "summons_number", "calculated_fine", utc_date("issued_at").alias("day"))
               .where("precinct is not null and street is not null and issued_at is not null"))
    in_order = Window.partitionBy("precinct", "street", "day").orderBy("issued_at", "summons_number", "calculated_fine")
    once = (tickets.withColumn("_again", repeated(["issued_at", "summons_number", "calculated_fine"], in_order)).where("not _again")
            .select("precinct", "street", "day", F.col("issued_at").alias("started"), F.col("issued_at").alias("ended"),
                    F.lit(1).alias("tickets"), F.col("calculated_fine").alias("fines")))
    since, until = F.pmod(F.unix_micros("started"), F.lit(DAY)), DAY - F.pmod(F.unix_micros("ended"), F.lit(DAY))
    daily = materialise(_joined(once, ["precinct", "street", "day"], pause).drop("day")
                        .withColumn("whole", (since > pause) & (until > pause)))
    rounds = daily.where("whole").drop("whole").unionByName(_joined(daily.where("not whole"), ["precinct", "street"], pause))
    return rounds.select("precinct", "street", "started", "ended", "tickets",
                         F.coalesce(F.col("fines").cast("double"), F.lit(0.0)).alias("revenue"))


def parking_enforcement_rounds(spark: SparkSession, source: str) -> DataFrame:
    return enforcement_rounds(Tables(spark, source).parking())


# Reference SQL (DuckDB dialect).

ENFORCEMENT_ROUNDS_SQL = """
WITH tickets AS (
  SELECT DISTINCT summons_number, violation_precinct AS precinct, upper(trim(street_name, ' ')) AS street, issued_at AS t,
         calculated_fine AS fine
  FROM parking_violations WHERE violation_precinct IS NOT NULL AND street_name IS NOT NULL),
starts AS (SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 30 MINUTE, true) AS new FROM tickets
           WINDOW w AS (PARTITION BY precinct, street ORDER BY t)),
numbered AS (SELECT *, COUNT(*) FILTER (WHERE new) OVER (PARTITION BY precinct, street ORDER BY t) AS n FROM starts)
SELECT precinct, street, MIN(t) AS started, MAX(t) AS ended, COUNT(*) AS tickets,
       coalesce(CAST(SUM(fine) AS DOUBLE), 0) AS revenue
FROM numbered GROUP BY precinct, street, n
"""
