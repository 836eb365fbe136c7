"""Addresses that only one agency holds because the street is misspelt.

Two streets are one typing error apart exactly if taking a character from one of
them, or from both, leaves the same text at matching places.  So each street is
listed once for every character that can be left out, and streets meet on what
is left: no two streets are compared unless they are nearly equal.  A street has
many addresses, so only then are addresses looked up, at the streets that are alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylens.plans.addresses import match_crosswalk

AGENCIES = ("parking", "housing", "dob")


def _left_out(street: str) -> Column:
    """(what is left, place, character) for the whole street (place 0) and without each character."""
    whole = F.struct(F.col(street).alias("left"), F.lit(0).alias("place"), F.lit("").alias("taken"))
    places = F.sequence(F.lit(1), F.char_length(street))
    less = F.transform(F.when(F.char_length(street) > 0, places).otherwise(F.array().cast("array<int>")), lambda i: F.struct(
        F.concat(F.substring(street, F.lit(1), i - 1), F.substring(street, i + 1, F.char_length(street))).alias("left"),
        i.alias("place"), F.substring(street, i, F.lit(1)).alias("taken")))
    return F.concat(F.array(whole), less)


def alike_streets(streets: DataFrame) -> DataFrame:
    """Each pair of alike streets once, as (street, match), the street with fewer rows first."""
    listed = (streets.withColumn("digits", F.regexp_replace("street", "[^0-9]", ""))
              .withColumn("_cut", F.explode(_left_out("street"))).select("digits", "_cut.*", "street", "rows"))
    a, b = listed.alias("a"), listed.alias("b")
    place, other = F.col("a.place"), F.col("b.place")
    one_error = ((place == 0) | (other == 0) | (place == other)
                 | (F.abs(place - other) == 1) & (F.col("a.taken") == F.col("b.taken")))
    fewer = F.struct("a.rows", "a.street") < F.struct("b.rows", "b.street")
    same = F.struct("a.digits", "a.left") == F.struct("b.digits", "b.left")
    # Both sides have a row for each character of each street, which no single machine should have to hold.
    return (a.join(b.hint("merge"), same & one_error & fewer)
            .select("a.street", F.col("b.street").alias("match")).distinct())


def misspelt_links(parking: DataFrame, housing: DataFrame, dob: DataFrame) -> DataFrame:
    """Each address of one agency with the alike streets that another has at that house number.

    Addresses are standard forms.  Alike streets differ by one character
    inserted, left out or replaced, or by two neighbours swapped, and have the
    same digits in the same order, so that 14 STREET never becomes 15 STREET.
    """
    # Standard forms are never null.  Telling Spark so spares it standardising every row of the tables to test for nulls.
    house, street = (F.coalesce(f"std_{c}", F.lit("")).alias(c) for c in ("house", "street"))
    held = match_crosswalk(parking, housing, dob).groupBy(house, street).agg(*[F.sum(a).alias(a) for a in AGENCIES])
    alike = alike_streets(held.groupBy("street").agg(F.sum(sum(F.col(a) for a in AGENCIES)).alias("rows")))
    # Addresses of the rarer street look for the other, so a long street is not listed once for each of its misspellings.
    rarer, common = held.join(alike, "street").alias("rarer"), held.alias("common")
    met = rarer.join(common, (F.col("rarer.house") == F.col("common.house")) & (F.col("rarer.match") == F.col("common.street")))
    one, other = (F.struct(*[f"{side}.{c}" for c in ("street", *AGENCIES)]) for side in ("rarer", "common"))
    both_ways = F.array(*[F.struct(x.alias("at"), y.alias("near")) for x, y in ((one, other), (other, one))])
    holds = {a: F.col(f"at.{a}") > 0 for a in AGENCIES}
    only = F.when(holds["parking"], "parking").when(holds["housing"], "housing").otherwise("dob")
    elsewhere = sum(F.when(holds[a], 0).otherwise(F.col(f"near.{a}")) for a in AGENCIES)
    return (met.select("rarer.house", F.inline(both_ways)).where(sum(h.cast("int") for h in holds.values()) == 1)
            .select("house", "at.street", only.alias("agency"), F.col("near.street").alias("match"),
                    sum(F.col(f"at.{a}") for a in AGENCIES).alias("rows"), elsewhere.alias("match_rows"))
            .where("match_rows > 0"))
