"""What was being built where a parking ticket was written.

An as-of join: tickets and construction violations of an address lie on one line
of time, and each ticket takes the latest violation before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.functions.columns import normalise
from citylens.operators.core import latest_before
from citylens.schema import ADDRESS_COLUMNS, DOB_TABLE, PARKING_TABLE
from citylens.sources.tables import Tables

DAY = 86_400_000_000


def construction_state(parking: DataFrame, dob: DataFrame) -> DataFrame:
    """Each ticket with the latest construction violation at its address by then, and whether it was open.

    A violation was open if it is still active, or if it was resolved later than
    the ticket.  Copies of a ticket count once.
    """
    def at(time: str, turn: int):
        return F.struct(F.unix_micros(time).alias("time"), F.lit(turn).alias("turn")).alias("at")

    house, street = (normalise(c) for c in ADDRESS_COLUMNS[PARKING_TABLE])
    tickets = parking.select("summons_number", house.alias("house"), street.alias("street"), at("issued_at", 2))
    house, street = (normalise(c) for c in ADDRESS_COLUMNS[DOB_TABLE])
    sites = dob.select(house.alias("house"), street.alias("street"), at("issue_date", 1), F.struct(
        F.unix_micros("issue_date").alias("issued"), F.col("isn_dob_bis_viol").alias("violation"),
        F.col("violation_type").alias("type"), (F.col("violation_status") == "Active").alias("active"),
        F.col("days_lag").alias("lag")).alias("site"))
    dated = latest_before(tickets.unionByName(sites.dropna(subset=["house", "street"]), allowMissingColumns=True),
                          ["house", "street"], "at", "site").where("at.turn = 2")
    since = F.col("at.time") - F.col("_latest.issued")
    still = F.when(F.col("_latest.active"), True).otherwise(F.col("_latest.lag") * DAY > since.cast("decimal(20,0)"))
    return dated.select("summons_number", F.col("_latest.violation").alias("violation"), F.col("_latest.type").alias("type"),
                        F.floor(since / DAY).cast("int").alias("days"),
                        F.when(F.col("_latest").isNotNull(), still).alias("open"))


def ticket_construction_state(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return construction_state(t.parking(), t.dob())


# Reference SQL (DuckDB dialect).

CONSTRUCTION_STATE_SQL = """
WITH tickets AS (
  SELECT DISTINCT summons_number AS ticket, issued_at AS t, upper(trim(house_number, ' ')) AS h,
         upper(trim(street_name, ' ')) AS s FROM parking_violations),
sites AS (SELECT *, upper(trim(house_number, ' ')) AS h, upper(trim(street, ' ')) AS s FROM dob_violations),
latest AS (
  SELECT ticket, t, max_by(struct_pack(id := isn_dob_bis_viol, type := violation_type, status := violation_status,
                                       lag := days_lag, since := issue_date), (issue_date, isn_dob_bis_viol)) AS v
  FROM tickets JOIN sites USING (h, s) WHERE issue_date <= t GROUP BY ALL)
SELECT tickets.ticket AS summons_number, v.id AS violation, v.type AS type,
       CAST((epoch_us(latest.t) - epoch_us(v.since)) // 86400000000 AS INTEGER) AS days,
       CASE WHEN v.status = 'Active' THEN true
            ELSE v.lag::DECIMAL(28, 2) * 86400000000 > epoch_us(latest.t) - epoch_us(v.since) END AS open
FROM tickets LEFT JOIN latest USING (ticket)
"""
