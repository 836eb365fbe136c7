"""Jobs on coordinates: map layers, and construction sites near homes.

``map_tiles`` counts violations per map tile once, at the closest zoom, and
adds those tiles up for the others.  ``construction_nearby`` compares places
instead of rows: violations at one point count as one place, and a grid of
cells in space brings only neighbouring places together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.functions.columns import exact_mean
from citylens.sources.sinks import scratch_folder
from citylens.sources.tables import Tables

ZOOMS = range(10, 17)
#: The map ends here; closer to the poles a place has no tile.
MAP_LATITUDE = 85.0511
EARTH_METRES = 6_371_000.0

# Coordinates are summed as exact decimals, in whatever order partial sums meet.
_COORD = "decimal(38,18)"


def map_tiles(housing: DataFrame, dob: DataFrame, zooms: Sequence[int] = ZOOMS) -> DataFrame:
    """Located violations per dataset, zoom and map tile, with their mean place.

    Rows with both coordinates are located, also at 0.0.
    """
    top = max(zooms)
    lat, lon = F.col("latitude"), F.col("longitude")
    points = None
    for name, df in (("Housing (HPD)", housing), ("Construction (DOB)", dob)):
        part = df.select(F.lit(name).alias("dataset"), "latitude", "longitude")
        points = part if points is None else points.unionByName(part)
    n, phi = F.lit(float(2 ** top)), F.radians(lat)
    x = F.floor(n * (lon + 180) / 360)
    y = F.floor(n * (1 - F.log(F.tan(phi) + 1 / F.cos(phi)) / math.pi) / 2)
    closest = (points.where((F.abs(lat) <= MAP_LATITUDE) & (lon >= -180) & (lon < 180))
               .groupBy("dataset", x.alias("x"), y.alias("y"))
               .agg(F.count(F.lit(1)).alias("points"), F.sum(lat.cast(_COORD)).alias("_lat"),
                    F.sum(lon.cast(_COORD)).alias("_lon")))
    # A tile splits into four at the next zoom, so halving x and y goes back up.
    wider = F.lit(2 ** top) / F.pow(F.lit(2.0), F.col("zoom"))
    return (closest.withColumn("zoom", F.explode(F.array(*[F.lit(z) for z in sorted(set(zooms))])))
            .groupBy("dataset", "zoom", F.floor(F.col("x") / wider).cast("int").alias("x"),
                     F.floor(F.col("y") / wider).cast("int").alias("y"))
            .agg(F.sum("points").alias("points"), F.sum("_lat").alias("_lat"), F.sum("_lon").alias("_lon"))
            .select("dataset", "zoom", "x", "y", "points", exact_mean("_lat", "points").alias("lat"),
                    exact_mean("_lon", "points").alias("lon")))


def write_map_layers(tiles: DataFrame, folder: str) -> DataFrame:
    """Write a folder for each dataset and zoom, and return all layers as read back."""
    tiles.hint("rebalance", "dataset", "zoom").write.partitionBy("dataset", "zoom").parquet(folder)
    return tiles.sparkSession.read.schema(tiles.schema).parquet(folder).select(*tiles.columns)


def has_place() -> Column:
    """Coordinates on the globe; 0.0 stands for a missing one."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return lat.between(-90, 90) & lon.between(-180, 180) & (lat != 0) & (lon != 0)


def in_space() -> dict[str, Column]:
    """The place in metres from the centre of the earth, along three axes."""
    phi, lam = F.radians("latitude"), F.radians("longitude")
    return {"x": EARTH_METRES * F.cos(phi) * F.cos(lam), "y": EARTH_METRES * F.cos(phi) * F.sin(lam),
            "z": EARTH_METRES * F.sin(phi)}


def construction_nearby(housing: DataFrame, dob: DataFrame, metres: float = 100.0) -> DataFrame:
    """Construction violations within ``metres`` of each housing violation.

    A straight line is never longer than the way over ground, so places within
    reach differ by at most ``metres`` along each axis.  A home lies in one
    cell; a site visits the up to eight cells that its reach touches, so each
    pair of places meets once, also at the poles and the date line.
    """
    reach = metres + 0.01  # room for rounding
    width = 2 * reach
    homes = housing.where(has_place()).select("latitude", "longitude").distinct().select(
        F.col("latitude").alias("home_lat"), F.col("longitude").alias("home_lon"),
        *[F.floor(v / width).alias(k) for k, v in in_space().items()])
    sites = dob.where(has_place()).groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("violation_status") == "Active").alias("n_active"))
    for axis, at in in_space().items():
        sites = sites.withColumn(axis, F.explode(F.sequence(F.floor((at - reach) / width),
                                                            F.floor((at + reach) / width))))
    lat, home = F.radians("latitude"), F.radians("home_lat")
    east = F.radians(F.col("longitude") - F.col("home_lon"))
    half = F.sin((lat - home) / 2) ** 2 + F.cos(lat) * F.cos(home) * F.sin(east / 2) ** 2
    found = (homes.join(sites, ["x", "y", "z"])
             .withColumn("away", 2 * EARTH_METRES * F.asin(F.sqrt(F.least(half, F.lit(1.0)))))
             .where(F.col("away") <= metres).groupBy("home_lat", "home_lon")
             .agg(F.sum("n").alias("nearby"), F.sum("n_active").alias("active"), F.min("away").alias("nearest_m")))
    placed = housing.where(has_place()).select(
        "violationid", F.col("latitude").alias("home_lat"), F.col("longitude").alias("home_lon"))
    counted = placed.join(found, ["home_lat", "home_lon"], "left").select(
        "violationid", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("nearby", "active")], "nearest_m")
    # Rows without a place would all meet at one key of the join.
    return counted.unionByName(housing.where(~F.coalesce(has_place(), F.lit(False))).select("violationid"),
                               allowMissingColumns=True)


def map_layer_tiles(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Write the dashboard's map layers into ``out`` (a new shared folder by default)."""
    t = Tables(spark, source)
    return write_map_layers(map_tiles(t.housing(), t.dob()), out or scratch_folder(spark, "map"))


def construction_near_housing(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return construction_nearby(t.housing(), t.dob())


# Reference SQL (DuckDB dialect).

MAP_TILES_SQL = """
WITH points AS (
  SELECT 'Housing (HPD)' AS dataset, latitude AS lat, longitude AS lon FROM housing_violations
  UNION ALL SELECT 'Construction (DOB)', latitude, longitude FROM dob_violations)
SELECT dataset, CAST(zoom AS INTEGER) AS zoom,
       CAST(floor(pow(2, zoom) * (lon + 180) / 360) AS INTEGER) AS x,
       CAST(floor(pow(2, zoom) * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2) AS INTEGER) AS y,
       COUNT(*) AS points, AVG(lat), AVG(lon)
FROM points, range(10, 17) AS zooms(zoom)
WHERE abs(lat) <= 85.0511 AND lon >= -180 AND lon < 180
GROUP BY ALL
"""

CONSTRUCTION_NEARBY_SQL = """
WITH homes AS (
  SELECT violationid AS id, latitude AS lat, longitude AS lon,
         coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                  AND latitude <> 0 AND longitude <> 0, false) AS placed
  FROM housing_violations),
places AS (SELECT DISTINCT lat, lon FROM homes WHERE placed),
away AS (
  SELECT p.lat, p.lon, violation_status AS status, 2 * 6371000 * asin(sqrt(
           sin(radians(latitude - p.lat) / 2) ** 2
           + cos(radians(latitude)) * cos(radians(p.lat)) * sin(radians(longitude - p.lon) / 2) ** 2)) AS m
  FROM places p, dob_violations
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND latitude <> 0 AND longitude <> 0),
near AS (SELECT lat, lon, COUNT(*) AS n, COUNT(*) FILTER (WHERE status = 'Active') AS active, MIN(m) AS m
         FROM away WHERE m <= 100 GROUP BY lat, lon)
SELECT id, CASE WHEN placed THEN coalesce(n, 0) END, CASE WHEN placed THEN coalesce(active, 0) END, m
FROM homes LEFT JOIN near ON placed AND homes.lat = near.lat AND homes.lon = near.lon
"""
