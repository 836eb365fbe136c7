"""How long violations that are still open have been open, as of a stated date.

Ages are whole calendar days, so a group has few distinct ones: the exact
median combines them inside each map task, and a hot group stays small.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.functions.columns import half_up_ratio, utc_date
from citylens.sources.tables import Tables

AS_OF = datetime.date(2025, 1, 1)
OPEN_STATUSES = ("VIOLATION OPEN", "VIOLATION REOPENED")


def age_stats(since: str, as_of: datetime.date) -> list[Column]:
    """Mean (2 places), exact median and greatest age in days; NULL without dated rows."""
    days = F.datediff(F.lit(as_of), utc_date(since))
    mean = F.when(F.count(since) > 0, half_up_ratio(F.sum(days) * 100, F.count(since)).cast("double") / 100)
    return [mean.alias("mean_days"), F.median(days).alias("median_days"), F.max(days).alias("max_days")]


def housing_open_ages(housing: DataFrame, as_of: datetime.date = AS_OF,
                      open_statuses: Sequence[str] = OPEN_STATUSES) -> DataFrame:
    """Open housing violations and their ages per raw (class, boro) pair."""
    return (housing.where(F.col("currentstatus").isin(list(open_statuses)))
            .groupBy("class", "boro")
            .agg(F.count(F.lit(1)).alias("violations"), F.count("inspectiondate").alias("dated"),
                 *age_stats("inspectiondate", as_of)))


def dob_open_lags(dob: DataFrame, as_of: datetime.date = AS_OF) -> DataFrame:
    """Active construction violations and the days since their issue per raw borough."""
    return (dob.where(F.col("violation_status") == "Active").groupBy("borough")
            .agg(F.count(F.lit(1)).alias("active"), *age_stats("issue_date", as_of)))


def housing_open_violation_age(spark: SparkSession, source: str) -> DataFrame:
    return housing_open_ages(Tables(spark, source).housing())


def dob_open_lag_by_borough(spark: SparkSession, source: str) -> DataFrame:
    return dob_open_lags(Tables(spark, source).dob())


# Reference SQL (DuckDB dialect).

def _age_sql(since: str) -> str:
    age = f"date_diff('day', CAST(timezone('UTC', {since}) AS DATE), DATE '{AS_OF}')"
    return (f"round(CAST(SUM({age}) AS DECIMAL(38, 6)) / NULLIF(COUNT({since}), 0), 2) AS mean_days, "
            f"median({age}) AS median_days, CAST(MAX({age}) AS INTEGER) AS max_days")


HOUSING_OPEN_AGE_SQL = f"""
SELECT class, boro, COUNT(*) AS violations, COUNT(inspectiondate) AS dated, {_age_sql("inspectiondate")}
FROM housing_violations WHERE currentstatus IN ('VIOLATION OPEN', 'VIOLATION REOPENED')
GROUP BY class, boro
"""

DOB_OPEN_LAG_SQL = f"""
SELECT borough, COUNT(*) AS active, {_age_sql("issue_date")}
FROM dob_violations WHERE violation_status = 'Active' GROUP BY borough
"""
