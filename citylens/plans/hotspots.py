"""Map tiles around which violations are more frequent than chance explains (Getis-Ord Gi*)."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.plans.places import has_place, map_tiles
from citylens.sources.sinks import materialise
from citylens.sources.tables import Tables

ZOOM = 16
#: Scores above this occur by chance once in 200 tiles.
HOT = 2.576


def hotspot_tiles(housing: DataFrame, dob: DataFrame, zoom: int = ZOOM, hot: float = HOT) -> DataFrame:
    """Each tile's violations and the score of its neighbourhood, per dataset.

    The area is all tiles with a violation of either dataset.  A neighbourhood is
    a tile and those of the area that touch it; its score is the distance of its
    violations from what the area's mean gives, in standard deviations.
    """
    tiles = (map_tiles(housing.where(has_place()), dob.where(has_place()), [zoom]).groupBy("x", "y")
             .pivot("dataset", ["Housing (HPD)", "Construction (DOB)"]).agg(F.sum("points")).na.fill(0))
    per_dataset = F.inline(F.array(*[F.struct(F.lit(d).alias("dataset"), F.col(d).alias("points"))
                                     for d in ("Housing (HPD)", "Construction (DOB)")]))
    counted = materialise(tiles.select("x", "y", per_dataset))
    area = counted.groupBy("dataset").agg(F.count(F.lit(1)).alias("n"), F.avg("points").alias("m"),
                                          F.stddev_pop("points").alias("s"))
    # Every tile visits its neighbours; places that are no tiles of the area drop out.
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(i == j == 0).alias("home"))
                      for i, j in product((-1, 0, 1), repeat=2)])
    around = (counted.withColumn("_step", F.explode(steps))
              .groupBy("dataset", (F.col("x") + F.col("_step.i")).alias("x"), (F.col("y") + F.col("_step.j")).alias("y"))
              .agg(F.count(F.lit(1)).alias("w"), F.sum("points").alias("p"),
                   F.max(F.when(F.col("_step.home"), F.col("points"))).alias("points")).where("points is not null"))
    n, w = F.col("n").cast("double"), F.col("w").cast("double")
    spread = F.col("s") * F.sqrt(F.try_divide(n * w - w * w, n - 1))
    z = F.try_divide(F.col("p") - w * F.col("m"), spread)
    return (around.join(F.broadcast(area), "dataset")  # two rows
            .select("dataset", "x", "y", "points", z.alias("z"), F.coalesce(z > hot, F.lit(False)).alias("hot")))


def violation_hotspot_tiles(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return hotspot_tiles(t.housing(), t.dob())


# Reference SQL (DuckDB dialect).

HOTSPOT_TILES_SQL = """
WITH points AS (
  SELECT 'Housing (HPD)' AS dataset, latitude AS lat, longitude AS lon FROM housing_violations
  UNION ALL SELECT 'Construction (DOB)', latitude, longitude FROM dob_violations),
placed AS (
  SELECT dataset, CAST(floor(65536 * (lon + 180) / 360) AS INTEGER) AS x,
         CAST(floor(65536 * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2) AS INTEGER) AS y
  FROM points WHERE abs(lat) <= 85.0511 AND lon >= -180 AND lon < 180 AND lat <> 0 AND lon <> 0),
area AS (SELECT DISTINCT x, y FROM placed),
tiles AS (SELECT d.dataset, area.x, area.y, COUNT(placed.x) AS points
          FROM area CROSS JOIN (VALUES ('Housing (HPD)'), ('Construction (DOB)')) d(dataset)
          LEFT JOIN placed ON placed.dataset = d.dataset AND placed.x = area.x AND placed.y = area.y GROUP BY ALL),
stats AS (SELECT dataset, COUNT(*)::DOUBLE AS n, AVG(points) AS m, stddev_pop(points) AS s FROM tiles GROUP BY ALL),
sums AS (SELECT a.dataset, a.x, a.y, a.points, COUNT(*)::DOUBLE AS w, SUM(b.points)::DOUBLE AS p
         FROM tiles a JOIN tiles b ON a.dataset = b.dataset AND b.x BETWEEN a.x - 1 AND a.x + 1
           AND b.y BETWEEN a.y - 1 AND a.y + 1 GROUP BY ALL),
scored AS (SELECT *, (p - w * m) / nullif(s * sqrt((n * w - w * w) / nullif(n - 1, 0)), 0) AS z
           FROM sums JOIN stats USING (dataset))
SELECT dataset, x, y, points, z, coalesce(z > 2.576, false) AS hot FROM scored
"""
