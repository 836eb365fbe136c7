"""Dense areas of any shape among located violations (density-based clustering).

Violations within about ten metres are one place, so a map cell holds at most
about a thousand places however many violations there are.  Neighbouring places
meet in those cells and are summed up there, so pairs of places are neither
stored nor sent.  The dense places of a block, a small part of a cell, are all
neighbours; areas grow from block to block by passing on the least number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.operators.graph import propagate_min_labels
from citylens.plans.places import has_place, in_space
from citylens.sources.sinks import materialise
from citylens.sources.tables import Tables

METRES = 150.0
LEAST = 25
#: Places in a degree, along either axis.
GRID = 10_000
#: Blocks along each side of a cell: with four, no two places in a block are further apart than a cell's reach.
BLOCKS = 4
CELL = ["cell_x", "cell_y", "cell_z"]


def _neighbours(homes: DataFrame, others: DataFrame, metres: float) -> DataFrame:
    """Each place of ``homes`` with those of ``others`` within ``metres``, dealt by the cell of the first.

    A place is at home in one cell and visits those that its reach touches, so two places meet once.
    """
    reach = metres + 0.01  # room for rounding
    visits = others.select(*[F.col(c).alias(f"near_{c}") for c in others.columns])
    for k in "xyz":
        homes = homes.withColumn(f"cell_{k}", F.floor(F.col(k) / (2 * reach)))
        visits = visits.withColumn(f"cell_{k}", F.explode(F.sequence(F.floor((F.col(f"near_{k}") - reach) / (2 * reach)),
                                                                     F.floor((F.col(f"near_{k}") + reach) / (2 * reach)))))
    apart = [F.col(f"near_{k}") - F.col(k) for k in "xyz"]
    away = F.sqrt(sum(d * d for d in apart))  # a product takes a fraction of the time of a power
    return homes.join(visits, CELL).withColumn("away", away).where(F.col("away") <= metres)


def dense_areas(housing: DataFrame, dob: DataFrame, metres: float = METRES, least: int = LEAST) -> DataFrame:
    """Each place with its violations, whether it is dense, and the area it belongs to.

    A place is dense if at least ``least`` violations lie within ``metres`` of it,
    its own included.  Dense places within ``metres`` of each other are of one
    area, which is named by the least of their numbers.  Another place belongs to
    the area of the nearest dense place within ``metres`` (of equally near ones,
    that with the least number), or to none.
    """
    located = housing.select("latitude", "longitude").unionByName(dob.select("latitude", "longitude")).where(has_place())
    row, column = (F.round(F.col(c) * GRID).cast("long") for c in ("latitude", "longitude"))
    places = materialise(
        located.groupBy(row.alias("row"), column.alias("column")).agg(F.count(F.lit(1)).alias("violations"))
        .select(((F.col("row") + 90 * GRID) * (360 * GRID + 1) + F.col("column") + 180 * GRID).alias("place"),
                (F.col("row") / GRID).alias("latitude"), (F.col("column") / GRID).alias("longitude"), "violations"))
    at = places.select("place", "violations", *[v.alias(k) for k, v in in_space().items()])
    around = (_neighbours(at, at.select("violations", *"xyz"), metres).groupBy(*CELL, "place", *"xyz")
              .agg(F.sum("near_violations").alias("_around")))
    # The least dense place of a block stands for it.
    block = [F.floor(F.col(k) / (2 * (metres + 0.01) / BLOCKS)) for k in "xyz"]
    marked = materialise(around.select("place", *"xyz", (F.col("_around") >= least).alias("dense")).withColumn(
        "block", F.min(F.when(F.col("dense"), F.col("place"))).over(Window.partitionBy(*block))))
    dense, sparse = marked.where("dense"), marked.where("not dense")
    # Blocks that meet are linked once, from the lesser to the greater, which is a member of its own.
    links = (_neighbours(dense.select("block", *"xyz"), dense.select("block", *"xyz"), metres)
             .where(F.col("block") <= F.col("near_block")).select(*CELL, "block", "near_block").distinct().select("block", "near_block"))
    areas = propagate_min_labels(dense.select("block").distinct(), materialise(links), "block", ["near_block"])
    border = (_neighbours(sparse.select("place", *"xyz"), dense.select("place", "block", *"xyz"), metres)
              .groupBy(*CELL, "place").agg(F.min(F.struct("away", "near_place", "near_block"))["near_block"].alias("block")))
    found = (dense.select("place", "block", "dense").unionByName(border.select("place", "block", F.lit(False).alias("dense")))
             .join(areas, "block"))
    return places.join(found, "place", "left").select(
        "place", "latitude", "longitude", "violations", F.coalesce("dense", F.lit(False)).alias("dense"),
        F.col("component").alias("area"))


def dense_violation_areas(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return dense_areas(t.housing(), t.dob())
