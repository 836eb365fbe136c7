"""Dates on which a precinct's daily number of tickets changed lastingly.

Each stretch of days is compared with its own weekday means.  Where the running
sum of the deviations strays furthest, the stretch is cut in two if that is more
than chance explains, and both parts are examined likewise.  Spark counts the
tickets; a precinct's series is one number for each day, whatever the tickets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.functions.columns import utc_date
from citylens.sources.tables import Tables

LEAST_DAYS, LEAST_STRENGTH = 56, 1.36


def furthest_day(tickets: np.ndarray) -> tuple[int, float]:
    """(days up to the cut, strength) of a stretch; strength is 0 if no day deviates.

    Weekdays occur n or n + 1 times in a stretch, so all deviations are whole
    numbers once multiplied by n (n + 1), and equal sums are exactly equal.
    """
    days = len(tickets)
    weekday, least = np.arange(days) % 7, max(days // 7, 1)
    seen, sums = (np.bincount(weekday, weights, minlength=7).astype(np.int64) for weights in (None, tickets))
    scale = least * (least + 1)
    away = tickets * scale - (sums * (scale // np.maximum(seen, 1)))[weekday]
    stray = np.abs(np.cumsum(away))
    at, spread = int(np.argmax(stray)), float(np.sqrt(np.mean(np.square(away.astype(float)))))
    return at + 1, float(stray[at]) / (spread * days ** 0.5) if spread else 0.0


def series_breaks(tickets: np.ndarray, least_days: int = LEAST_DAYS,
                  least_strength: float = LEAST_STRENGTH) -> Iterator[tuple[int, float, float, float]]:
    """(day, mean before, mean after, strength) of each break in a daily series."""
    stretches = [(0, len(tickets))]
    while stretches:
        start, stop = stretches.pop()
        if stop - start < least_days:
            continue
        days, strength = furthest_day(tickets[start:stop])
        if strength > least_strength:
            cut = start + days
            yield cut, float(tickets[start:cut].mean()), float(tickets[cut:stop].mean()), strength
            stretches += [(start, cut), (cut, stop)]


def ticket_breaks(parking: DataFrame, least_days: int = LEAST_DAYS, least_strength: float = LEAST_STRENGTH) -> DataFrame:
    """Breaks in the daily tickets of each precinct, from the first to the last date of all tickets.

    Copies of a ticket count once; tickets without a precinct only widen the dates.
    """
    daily = (parking.select("summons_number", F.col("violation_precinct").alias("precinct"),
                            utc_date("issued_at").alias("day")).distinct()
             .groupBy("precinct", "day").agg(F.count(F.lit(1)).alias("tickets")))
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if first is None:
        first = last = pd.Timestamp(0).date()

    def find(days: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros((last - first).days + 1, np.int64)
        series[[(day - first).days for day in days["day"]]] = days["tickets"]
        found = [(days["precinct"].iloc[0], first + pd.Timedelta(days=day), *rest)
                 for day, *rest in series_breaks(series, least_days, least_strength)]
        return pd.DataFrame(found, columns=["precinct", "day", "before", "after", "strength"])

    return daily.where("precinct is not null").groupBy("precinct").applyInPandas(
        find, "precinct string, day date, before double, after double, strength double")


def precinct_ticket_breaks(spark: SparkSession, source: str) -> DataFrame:
    return ticket_breaks(Tables(spark, source).parking())
