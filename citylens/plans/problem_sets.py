"""Kinds of violations that occur together at an address more often than chance explains."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.functions.columns import normalise
from citylens.schema import ADDRESS_COLUMNS, DOB_TABLE, HOUSING_TABLE
from citylens.sources.sinks import materialise
from citylens.sources.tables import Tables

#: Share of the addresses that a set must reach.
SUPPORT = 0.02


def problem_sets(housing: DataFrame, dob: DataFrame, support: float = SUPPORT) -> DataFrame:
    """Sets of two or more problems that many addresses have in full, with their lift.

    An address's problems are its housing categories and construction types.
    Lift compares the share of addresses with the whole set to what it would be
    if its problems had nothing to do with each other.
    """
    found = None
    for name, df, table, kind in (("housing", housing, HOUSING_TABLE, "violation_category"),
                                  ("dob", dob, DOB_TABLE, "violation_type")):
        house, street = (normalise(c) for c in ADDRESS_COLUMNS[table])
        part = df.select(house.alias("house"), street.alias("street"), F.concat(F.lit(f"{name} "), kind).alias("problem"))
        found = part if found is None else found.unionByName(part)
    addresses = materialise(found.where("house is not null and street is not null and problem is not null")
                            .groupBy("house", "street").agg(F.collect_set("problem").alias("items")).select("items"))
    total = addresses.count()
    least = Fraction(str(support)) * total
    model = FPGrowth(itemsCol="items", minSupport=support * (1 - 1e-9)).fit(addresses)
    sets = model.freqItemsets.where(F.col("freq") >= -(-least.numerator // least.denominator))
    # One row for each set; every problem of a frequent set is a frequent set too.
    single = F.struct(F.element_at("items", 1), F.col("freq") / F.lit(total))
    shares = F.map_from_entries(F.collect_list(F.when(F.size("items") == 1, single)).over(Window.partitionBy()))
    chance = F.aggregate(F.transform("items", lambda x: F.element_at("_shares", x)), F.lit(1.0), lambda a, b: a * b)
    return (sets.withColumn("_shares", shares).where(F.size("items") > 1)
            .select(F.array_join(F.array_sort("items"), " + ").alias("problems"), F.size("items").alias("size"),
                    F.col("freq").alias("addresses"), (F.col("freq") / F.lit(total) / chance).alias("lift")))


def address_problem_sets(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return problem_sets(t.housing(), t.dob())
