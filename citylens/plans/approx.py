"""Approximate jobs for inputs too large for exact answers.

They trade exactness for fixed-size, mergeable per-task state: quantile
sketches for medians and quantiles, HyperLogLog for distinct counts and a
frequent-items sketch for heavy hitters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.filters import Filters
from citylens.functions.columns import mean_half_up, normalise
from citylens.operators.sketches import (
    distinct_estimate,
    distinct_state,
    heavy_hitters,
    in_lanes,
    quantile_state,
    quantiles,
)
from citylens.schema import ADDRESS_COLUMNS, DOB_TABLE, HOUSING_TABLE, PARKING_TABLE
from citylens.sources.tables import Tables

FINE = "calculated_fine"
QUANTILES = (0.10, 0.25, 0.50, 0.75, 0.90)


def state_fine_stats_approx(parking: DataFrame, k: int = 5) -> DataFrame:
    """Mean, approximate median and std of fines for the k busiest plate states.

    One pass computes each state's ticket count for the ranking, the exact
    sums of fines and of their squares for mean and standard deviation, and a
    quantile sketch for the median; the k busiest states are then kept (a NULL
    state can take a slot and yields no row).
    """
    fine = F.col(FINE)
    lanes = in_lanes(parking.select(F.col("registration_state").alias("state"), FINE)).groupBy("state", "_lane").agg(
        F.count(F.lit(1)).alias("tickets"), F.count(fine).alias("n"), F.sum(fine).alias("_s"),
        F.sum(fine * fine).alias("_squares"), quantile_state(fine).alias("_state"))
    per_state = lanes.groupBy("state").agg(
        *[F.sum(c).alias(c) for c in ("tickets", "n", "_s", "_squares")],
        quantiles("_state", [0.5])[0].alias("median"))
    top = (per_state.orderBy(F.desc("tickets"), F.asc_nulls_last("state")).limit(k)
           .where(F.col("state").isNotNull() & (F.col("n") > 0)))
    s = F.col("_s").cast("double")
    std = F.sqrt(F.greatest(F.col("_squares").cast("double") - s * s / F.col("n"), F.lit(0.0)) / (F.col("n") - 1))
    return (top.orderBy("state")
            .select("state", mean_half_up("_s", "n").alias("mean"), "median",
                    F.when(F.col("n") > 1, F.round(std, 2)).alias("std")))


def _grouped_quantiles(df: DataFrame, value: str, key: str, name: str, count: str) -> DataFrame:
    """Exact number and approximate quantiles of non-NULL ``value`` per ``key``."""
    lanes = (in_lanes(df.where(F.col(value).isNotNull()).select(F.col(key).alias(name), value))
             .groupBy(name, "_lane").agg(F.count(F.lit(1)).alias(count), quantile_state(F.col(value)).alias("_state")))
    merged = lanes.groupBy(name).agg(F.sum(count).alias(count), quantiles("_state", QUANTILES).alias("_q"))
    return merged.select(name, count, *[F.col("_q")[i].alias(f"q{round(p * 100)}") for i, p in enumerate(QUANTILES)])


def fine_quantiles_approx(parking: DataFrame) -> DataFrame:
    """Approximate fine quantiles per raw borough over tickets with a fine."""
    return _grouped_quantiles(parking, FINE, "borough", "borough", "fined")


def lag_quantiles_approx(dob: DataFrame) -> DataFrame:
    """Approximate resolution-lag quantiles per raw violation type (NULL
    included) over rows with a lag, with the exact number of such rows."""
    return _grouped_quantiles(dob, "days_lag", "violation_type", "type", "lagged")


def address_counts_approx(df: DataFrame, table: str) -> DataFrame:
    """Estimated distinct normalised addresses and exact addressed rows of a table."""
    hn, sn = ADDRESS_COLUMNS[table]
    addressed = df.where(F.col(hn).isNotNull() & F.col(sn).isNotNull())
    lanes = in_lanes(addressed.select(hn, sn)).groupBy("_lane").agg(
        distinct_state(normalise(hn), normalise(sn)).alias("_state"), F.count(F.lit(1)).alias("rows"))
    return lanes.agg(F.coalesce(distinct_estimate("_state"), F.lit(0)).alias("addresses"),
                     F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")).select(
        F.lit(table).alias("table_name"), "addresses", "rows")


def street_heavy_hitters(parking: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Normalised streets with at least ``min_share`` of all (non-NULL) tickets."""
    return heavy_hitters(parking, normalise("street_name"), min_share, k=200).select(
        F.col("item").alias("street"), "est_count")


def parking_state_fine_stats_approx(spark: SparkSession, source: str, filters=None) -> DataFrame:
    return state_fine_stats_approx(Filters.of(filters).parking(Tables(spark, source).parking()))


def parking_fine_quantiles_approx(spark: SparkSession, source: str) -> DataFrame:
    return fine_quantiles_approx(Tables(spark, source).parking())


def dob_lag_quantiles_approx(spark: SparkSession, source: str, filters=None) -> DataFrame:
    return lag_quantiles_approx(Filters.of(filters).dob(Tables(spark, source).dob()))


def distinct_address_count_approx(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    out = None
    for table, df in ((PARKING_TABLE, t.parking()), (HOUSING_TABLE, t.housing()),
                      (DOB_TABLE, t.dob())):
        part = address_counts_approx(df, table)
        out = part if out is None else out.unionByName(part)
    return out


def street_heavy_hitters_approx(spark: SparkSession, source: str) -> DataFrame:
    return street_heavy_hitters(Tables(spark, source).parking())
