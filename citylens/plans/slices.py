"""Precomputed answers for every state of the dashboard's filter selectors.

Rows are first counted per (borough, second filter column, key) - a small
table - and each count is then credited to the four slices it belongs to
(All/All, borough/All, All/value, borough/value).  One scan answers all 30
slices, and every window below is partitioned by slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.domains import ALL, BOROUGHS, PERIODS, STATUSES
from citylens.functions.columns import percent_half_up
from citylens.sources.tables import Tables


def _slice_counts(df: DataFrame, second: str, key: str, second_values: Sequence[str],
                  second_name: str) -> DataFrame:
    """(borough_filter, <second_name>, key, count, slice_rows) for all slices."""
    pre = df.groupBy("borough", second, key).agg(F.count(F.lit(1)).alias("n"))
    b_ok = F.col("borough").isin(list(BOROUGHS))
    s_ok = F.col(second).isin(list(second_values))
    slice_cols = [
        F.struct(F.lit(ALL).alias("b"), F.lit(ALL).alias("s")),
        F.when(b_ok, F.struct(F.col("borough").alias("b"), F.lit(ALL).alias("s"))),
        F.when(s_ok, F.struct(F.lit(ALL).alias("b"), F.col(second).alias("s"))),
        F.when(b_ok & s_ok, F.struct(F.col("borough").alias("b"), F.col(second).alias("s"))),
    ]
    expanded = (pre.select(F.explode(F.array(*slice_cols)).alias("sl"), key, "n")
                .where(F.col("sl").isNotNull())
                .select(F.col("sl.b").alias("borough_filter"),
                        F.col("sl.s").alias(second_name), key, "n"))
    per_key = expanded.groupBy("borough_filter", second_name, key).agg(
        F.sum("n").alias("count"))
    slice_total = Window.partitionBy("borough_filter", second_name)
    return per_key.withColumn("_slice_rows", F.sum("count").over(slice_total))


def top_violations_by_slice(parking: DataFrame, k: int = 10) -> DataFrame:
    """Top k descriptions with shares for every borough x period slice."""
    c = _slice_counts(parking, "time_period", "violation_description", PERIODS, "period_filter")
    ranked = (c.where(F.col("violation_description").isNotNull())
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("borough_filter", "period_filter")
                  .orderBy(F.desc("count"), F.asc("violation_description")))))
    return (ranked.where(F.col("rank") <= k)
            .select("borough_filter", "period_filter", F.col("rank").cast("int"),
                    F.col("violation_description").alias("desc"),
                    F.col("count").cast("bigint").alias("count"),
                    percent_half_up("count", "_slice_rows").alias("pct")))


def type_distribution_by_slice(dob: DataFrame) -> DataFrame:
    """Violation type counts and shares for every borough x status slice."""
    c = _slice_counts(dob, "violation_status", "violation_type",
                      [v for v, _ in STATUSES], "status_filter")
    return (c.where(F.col("violation_type").isNotNull())
            .select("borough_filter", "status_filter", F.col("violation_type").alias("type"),
                    F.col("count").cast("bigint").alias("count"),
                    percent_half_up("count", "_slice_rows").alias("pct")))


def parking_top_violations_by_slice(spark: SparkSession, source: str) -> DataFrame:
    return top_violations_by_slice(Tables(spark, source).parking())


def dob_type_distribution_by_slice(spark: SparkSession, source: str) -> DataFrame:
    return type_distribution_by_slice(Tables(spark, source).dob())


# Reference SQL (DuckDB dialect).

TOP_VIOLATIONS_BY_SLICE_SQL = """
WITH b AS (SELECT * FROM (VALUES ('All'), ('Bronx'), ('Brooklyn'), ('Manhattan'), ('Queens'),
                                 ('Staten Island')) t(bf)),
     p AS (SELECT * FROM (VALUES ('All'), ('Morning'), ('Afternoon'), ('Evening'), ('Night'))
           t(pf)),
     rows AS (SELECT bf, pf, v.violation_description AS d
              FROM b, p, parking_violations v
              WHERE (bf = 'All' OR v.borough = bf) AND (pf = 'All' OR v.time_period = pf)),
     tot AS (SELECT bf, pf, COUNT(*) AS n FROM rows GROUP BY bf, pf),
     g AS (SELECT bf, pf, d, COUNT(*) AS c FROM rows WHERE d IS NOT NULL GROUP BY bf, pf, d),
     r AS (SELECT g.*, tot.n, ROW_NUMBER() OVER (PARTITION BY g.bf, g.pf ORDER BY c DESC, d)
                  AS rk FROM g JOIN tot USING (bf, pf))
SELECT bf AS borough_filter, pf AS period_filter, CAST(rk AS INTEGER) AS rank, d AS "desc",
       c AS "count", CAST((20000 * c + n) // (2 * n) AS DOUBLE) / 100 AS pct
FROM r WHERE rk <= 10
"""

TYPE_DISTRIBUTION_BY_SLICE_SQL = """
WITH b AS (SELECT * FROM (VALUES ('All'), ('Bronx'), ('Brooklyn'), ('Manhattan'), ('Queens'),
                                 ('Staten Island')) t(bf)),
     s AS (SELECT * FROM (VALUES ('All'), ('Active'), ('Dismissed'), ('Disputed Successfully'),
                                 ('Waived - Pending Dismissal')) t(sf)),
     rows AS (SELECT bf, sf, v.violation_type AS ty
              FROM b, s, dob_violations v
              WHERE (bf = 'All' OR v.borough = bf) AND (sf = 'All' OR v.violation_status = sf)),
     tot AS (SELECT bf, sf, COUNT(*) AS n FROM rows GROUP BY bf, sf)
SELECT bf AS borough_filter, sf AS status_filter, ty AS type, COUNT(*) AS "count",
       CAST((20000 * COUNT(*) + MAX(n)) // (2 * MAX(n)) AS DOUBLE) / 100 AS pct
FROM rows JOIN tot USING (bf, sf) WHERE ty IS NOT NULL GROUP BY bf, sf, ty
"""
