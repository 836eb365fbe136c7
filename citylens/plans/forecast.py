"""Which buildings will get a hazardous housing violation, to plan inspections.

How often a building was in violation tells how likely the next one is.  A
logistic model learns that from the last period whose outcome is known, and
then looks ahead from today.  Violations become one row for each building
first, so the fit's passes grow with buildings, not with violations.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.sources.sinks import materialise
from citylens.sources.tables import Tables

AS_OF = datetime(2024, 7, 1, tzinfo=timezone.utc)
HORIZON = timedelta(days=180)

_INPUTS = ["all_rate", "hazard_rate"]


def _moment(at: datetime) -> Column:
    return F.timestamp_micros(F.lit((at - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)))


def _rates(buildings: DataFrame, known: str, hazards: str, start: datetime, end: datetime) -> DataFrame:
    """Each building known by ``end``, with the logarithms of its violations a year since ``start``."""
    years = max((end - start) / timedelta(days=365), 1 / 365)
    return buildings.where(F.col(known) > 0).select(
        "buildingid", "label", *[F.log1p(F.col(c) / years).alias(name) for c, name in zip((known, hazards), _INPUTS)])


def hazard_forecast(housing: DataFrame, as_of: datetime = AS_OF, horizon: timedelta = HORIZON) -> DataFrame:
    """The risk of a class C violation within ``horizon`` for each building with a violation before ``as_of``.

    Only inspections before ``as_of`` count, and no status, as later events
    change it.  Rows without an inspection date or a building play no part.
    The model learns from the ``horizon`` before ``as_of``; if no building was
    known before that, there is nothing to learn and each risk is 0.5.
    """
    building, at, hazard = F.col("buildingid"), F.col("inspectiondate"), F.coalesce(F.col("class") == "C", F.lit(False))
    earlier = at < _moment(as_of - horizon)
    buildings = materialise(
        housing.where((at < _moment(as_of)) & building.isNotNull() & (building != "0")).groupBy("buildingid").agg(
            F.count(F.lit(1)).alias("known"), F.count_if(hazard).alias("hazards"),
            F.count_if(earlier).alias("known_earlier"), F.count_if(hazard & earlier).alias("hazards_earlier"),
            F.max((hazard & ~earlier).cast("double")).alias("label"), F.min(F.unix_micros(at)).alias("first")))
    first = buildings.agg(F.min("first")).first()[0]
    start = as_of if first is None else datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=first)
    if start >= as_of - horizon:
        return buildings.select("buildingid", F.lit(0.5).alias("risk"))
    past = _rates(buildings, "known_earlier", "hazards_earlier", start, as_of - horizon)
    model = LogisticRegression(maxIter=25, regParam=1e-3).fit(
        VectorAssembler(inputCols=_INPUTS, outputCol="features").transform(past).select("features", "label"))
    margin = F.lit(float(model.intercept))
    for name, weight in zip(_INPUTS, model.coefficients.toArray()):
        margin += F.col(name) * float(weight)
    return _rates(buildings, "known", "hazards", start, as_of).select("buildingid", (1 / (1 + F.exp(-margin))).alias("risk"))


def building_hazard_forecast(spark: SparkSession, source: str) -> DataFrame:
    return hazard_forecast(Tables(spark, source).housing())
