"""Learned jobs on Spark MLlib: spatial hotspots and a high-value ticket model.

Both train with MLlib's distributed estimators (each iteration is a pass of
partial sums over the partitions) and score with plain DataFrame
transformations, so no rows pass through the driver.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from citylens.operators.core import literal_rows
from citylens.sources.tables import Tables

KM_PER_DEGREE_LAT = 110.574
KM_PER_DEGREE_LON_AT_EQUATOR = 111.320


def is_place() -> F.Column:
    """Neither coordinate is 0.0, which stands for an unknown one."""
    return (F.col("latitude") != 0.0) & (F.col("longitude") != 0.0)


def located_points(dob: DataFrame) -> DataFrame:
    """Construction rows at real places, projected to planar km."""
    return projected_points(dob).where(is_place())


def projected_points(dob: DataFrame) -> DataFrame:
    """Construction rows with both coordinates, projected to planar km.

    The projection is equirectangular around the mean latitude of the real
    places, which is accurate at city scale.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    pts = dob.where(lat.isNotNull() & lon.isNotNull())
    # One number, computed once, instead of a subquery inside every plan.
    mean_lat = pts.where(is_place()).agg(F.avg("latitude")).first()[0] or 0.0
    kx = F.lit(KM_PER_DEGREE_LON_AT_EQUATOR * math.cos(math.radians(mean_lat)))
    return pts.select("isn_dob_bis_viol", "borough", "street", "latitude", "longitude",
                      (lon * kx).alias("x_km"), (lat * KM_PER_DEGREE_LAT).alias("y_km"))


CLUSTER_SCHEMA = StructType([
    StructField("cluster", IntegerType()), StructField("violations", LongType()),
    StructField("lat", DoubleType()), StructField("lon", DoubleType()),
    StructField("mean_km", DoubleType()), StructField("max_km", DoubleType()),
    StructField("main_borough", StringType()),
])

SCORE_SCHEMA = StructType([
    StructField("summons_number", LongType()), StructField("predicted_high_value", BooleanType()),
    StructField("probability", DoubleType()),
])


def _is_empty(df: DataFrame) -> bool:
    return df.limit(1).count() == 0


def nearest_center(centers: list[tuple[float, float]]) -> F.Column:
    """Index of the closest centre to (x_km, y_km), first on ties (as k-means
    assigns), as a built-in expression."""
    d = F.array(*[(F.col("x_km") - cx) ** 2 + (F.col("y_km") - cy) ** 2 for cx, cy in centers])
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def fit_centers(points: DataFrame, k: int, seed: int, max_iter: int) -> list[tuple[float, float]]:
    """K-means centres (km) of the projected points; the k centres are the
    model's only output brought to the driver."""
    vectors = VectorAssembler(inputCols=["x_km", "y_km"], outputCol="features").transform(
        points).select("features").persist(StorageLevel.MEMORY_AND_DISK)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features").fit(vectors)
    vectors.unpersist()
    return [(float(c[0]), float(c[1])) for c in model.clusterCenters()]


def geo_kmeans(dob: DataFrame, k: int = 15, seed: int = 7, max_iter: int = 20) -> DataFrame:
    """K-means hotspots of located construction violations.

    One row per cluster: its id, number of violations, centroid (degrees),
    mean and maximum distance of members to the centroid in km, and the
    most common borough.  Clusters are ordered by size.  Rows with a
    coordinate of 0.0 take no part in the fit; they are counted in a last row
    whose cluster and place are NULL.  With no located rows there are no
    clusters.  After the fit, rows are assigned with a built-in expression and
    summarised in one pass: first per (cluster, borough), then per cluster.
    """
    points = projected_points(dob)
    if _is_empty(points):
        return literal_rows(dob.sparkSession, [], CLUSTER_SCHEMA)
    places = points.where(is_place())
    centers = [(0.0, 0.0)] if _is_empty(places) else fit_centers(places, k, seed, max_iter)
    arr = F.array(*[F.array(F.lit(x), F.lit(y)) for x, y in centers])
    assigned = points.withColumn("cluster", F.when(is_place(), nearest_center(centers)))
    center = F.element_at(arr, F.col("cluster") + 1)
    dist = F.sqrt((F.col("x_km") - center[0]) ** 2 + (F.col("y_km") - center[1]) ** 2)
    per_borough = (assigned.withColumn("dist_km", F.when(is_place(), dist))
                   .groupBy("cluster", "borough")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum(F.when(is_place(), F.col("latitude"))).alias("slat"),
                        F.sum(F.when(is_place(), F.col("longitude"))).alias("slon"),
                        F.sum("dist_km").alias("sdist"),
                        F.max("dist_km").alias("mdist")))
    summary = per_borough.groupBy("cluster").agg(
        F.sum("n").alias("violations"),
        (F.sum("slat") / F.sum("n")).alias("lat"), (F.sum("slon") / F.sum("n")).alias("lon"),
        (F.sum("sdist") / F.sum("n")).alias("mean_km"), F.max("mdist").alias("max_km"),
        F.max_by("borough", F.struct("n", F.col("borough"))).alias("main_borough"))
    return (summary.orderBy(F.col("cluster").isNull(), F.desc("violations"), "cluster")
            .select(F.col("cluster").cast("int"), "violations", "lat", "lon", "mean_km",
                    "max_km", "main_borough"))


def assign_clusters(dob: DataFrame, k: int = 15, seed: int = 7) -> DataFrame:
    """Each located row with its cluster id and the cluster centres in km."""
    points = located_points(dob)
    centers = fit_centers(points, k, seed, 20)
    arr = F.array(*[F.array(F.lit(x), F.lit(y)) for x, y in centers])
    return points.select("isn_dob_bis_viol", "x_km", "y_km",
                         nearest_center(centers).alias("cluster"), arr.alias("centers"))


# High-value ticket model -------------------------------------------------------

CATEGORICAL = ("violation_description", "borough", "time_period", "violation_precinct",
               "registration_state")


#: Numbers that a field's values are hashed to, so a free-text field cannot widen the model.
BUCKETS = 4096


def ticket_features(parking: DataFrame) -> DataFrame:
    """Model inputs: the fine (0 when missing, with a missing flag) and each
    categorical field's bucket (NULL is a value of its own)."""
    cols = [F.pmod(F.xxhash64(F.coalesce(F.col(c).cast("string"), F.lit("<null>"))), F.lit(BUCKETS))
            .cast("int").alias(c) for c in CATEGORICAL]
    fine = F.col("calculated_fine").cast("double")
    return parking.select(
        "summons_number", "is_high_value", *cols,
        F.coalesce(fine, F.lit(0.0)).alias("fine"),
        fine.isNull().cast("double").alias("fine_missing"))


def held_out(df: DataFrame, share: float = 0.2) -> F.Column:
    """Deterministic hold-out flag by ticket number, so copies of a ticket
    always fall on the same side."""
    return (F.abs(F.xxhash64("summons_number")) % 1000) < int(share * 1000)


def high_value_pipeline() -> Pipeline:
    """One-hot encoding of the buckets, assembly and logistic regression."""
    # A bucket above all those seen in training has no slot and weighs nothing.
    enc = OneHotEncoder(inputCols=list(CATEGORICAL), outputCols=[f"{c}_v" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=["fine", "fine_missing"] + [f"{c}_v" for c in CATEGORICAL],
                          outputCol="features")
    # Held-out accuracy is flat beyond about 10 iterations on these features.
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=15, regParam=1e-4)
    return Pipeline(stages=[enc, vec, lr])


def labelled(parking: DataFrame) -> DataFrame:
    """Features of tickets whose flag is known, with the flag as ``label``."""
    return ticket_features(parking).where(F.col("is_high_value").isNotNull()).withColumn(
        "label", F.col("is_high_value").cast("double"))


def train_high_value(parking: DataFrame) -> PipelineModel:
    """Fit the model on every labelled ticket."""
    return high_value_pipeline().fit(labelled(parking))


def split_train(parking: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit on labelled tickets outside the hold-out; return (model, hold-out rows)."""
    feats = labelled(parking)
    return high_value_pipeline().fit(feats.where(~held_out(feats))), feats.where(held_out(feats))


def linear_margin(model: PipelineModel) -> F.Column:
    """The fitted model's margin as a built-in expression over the feature columns.

    The pipeline is a one-hot encoder, an assembler of [fine, fine_missing,
    one-hot blocks...] and a logistic regression, so the margin is the
    intercept plus one coefficient per numeric input and one per bucket.
    Scoring this way stays inside generated code and needs no Python or model
    object on the executors.  A field's coefficients are one constant array of
    at most ``BUCKETS`` numbers, written as text that Spark parses once.
    """
    encoder, _, lr = model.stages
    w = lr.coefficients.toArray()
    margin = F.lit(float(lr.intercept)) + F.col("fine") * float(w[0]) + \
        F.col("fine_missing") * float(w[1])
    offset = 2
    for column, size in zip(CATEGORICAL, encoder.categorySizes):
        block = F.split(F.lit(" ".join(repr(float(x)) for x in w[offset:offset + size])), " ").cast("array<double>")
        margin = margin + F.coalesce(F.get(block, F.col(column)), F.lit(0.0))
        offset += size
    if offset != len(w):
        raise ValueError("unexpected feature layout")
    return margin


def score(model: PipelineModel, feats: DataFrame) -> DataFrame:
    """Add ``probability`` (of a high-value ticket) and ``prediction`` (0/1)."""
    p = 1.0 / (1.0 + F.exp(-linear_margin(model)))
    return feats.withColumn("probability", p).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("double"))


def holdout_accuracy(model: PipelineModel, test: DataFrame) -> DataFrame:
    """One row: held-out rows and the share predicted correctly."""
    scored = score(model, test)
    return scored.agg(F.count(F.lit(1)).alias("rows"),
                      F.avg((F.col("prediction") == F.col("label")).cast("double"))
                      .alias("accuracy"))


def score_missing(model: PipelineModel, parking: DataFrame) -> DataFrame:
    """Tickets whose flag is missing, with the predicted flag and its probability."""
    unlabeled = ticket_features(parking).where(F.col("is_high_value").isNull())
    return score(model, unlabeled).select(
        "summons_number", (F.col("prediction") == 1.0).alias("predicted_high_value"),
        "probability")


def high_value_classifier(parking: DataFrame) -> DataFrame:
    """Train on all labelled tickets, then score every ticket with no flag.

    With no labelled ticket there is nothing to learn from and no row is
    scored.
    """
    if _is_empty(parking.where(F.col("is_high_value").isNotNull())):
        return literal_rows(parking.sparkSession, [], SCORE_SCHEMA)
    return score_missing(train_high_value(parking), parking)


def dob_geo_kmeans(spark: SparkSession, source: str) -> DataFrame:
    return geo_kmeans(Tables(spark, source).dob())


def high_value_ticket_classifier(spark: SparkSession, source: str) -> DataFrame:
    return high_value_classifier(Tables(spark, source).parking())

