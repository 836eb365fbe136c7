"""Overview panels: table totals and borough volumes under one filter set.

The three record tables are narrowed by their own part of the filter set,
tagged, projected to the few columns the counts need and unioned, so a single
job with one (tiny) aggregation answers all counts at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.domains import ALL, BOROUGHS
from citylens.filters import Filters
from citylens.operators.core import dense_rows
from citylens.sources.sinks import materialise
from citylens.sources.tables import Tables

PARKING, HOUSING, DOB = 0, 1, 2


def _located() -> F.Column:
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def tagged_rows(parking: DataFrame, housing: DataFrame, dob: DataFrame,
                housing_ignore_case: bool = False) -> DataFrame:
    """(src, borough key, located) per row of the three tables.

    The borough key is the title-case borough a row counts for: parking and
    construction match the five names exactly; housing matches the upper-case
    names exactly, or ignoring case when ``housing_ignore_case`` is set (as the
    borough filter does).  Any other value gives a NULL key.
    """
    names = list(BOROUGHS)
    boro = F.upper(F.col("boro")) if housing_ignore_case else F.col("boro")
    hkey = None
    for b in BOROUGHS:
        hkey = (F.when(boro == b.upper(), b) if hkey is None
                else hkey.when(boro == b.upper(), b))
    exact = F.when(F.col("borough").isin(names), F.col("borough"))
    p = parking.select(F.lit(PARKING).alias("src"), exact.alias("key"),
                       F.lit(False).alias("located"))
    h = housing.select(F.lit(HOUSING).alias("src"), hkey.alias("key"), _located().alias("located"))
    d = dob.select(F.lit(DOB).alias("src"), exact.alias("key"), _located().alias("located"))
    return p.unionByName(h).unionByName(d)


def _count_cols():
    return [
        F.count_if(F.col("src") == PARKING).alias("parking"),
        F.count_if(F.col("src") == HOUSING).alias("housing"),
        F.count_if(F.col("src") == DOB).alias("dob"),
        F.count_if(F.col("located")).alias("combined_geocoded"),
    ]


def totals(parking: DataFrame, housing: DataFrame, dob: DataFrame) -> DataFrame:
    """One row: filtered row counts and located housing plus construction rows.

    A global aggregate, so the row exists on empty input too.
    """
    return tagged_rows(parking, housing, dob).agg(*_count_cols())


def borough_volume(parking: DataFrame, housing: DataFrame, dob: DataFrame) -> DataFrame:
    """Row counts per table for the five boroughs, zero-filled, in axis order.

    Each table is first narrowed with an ``IN`` filter on its borough column,
    which reaches the Parquet scan.
    """
    names = list(BOROUGHS)
    rows = tagged_rows(parking.where(F.col("borough").isin(names)),
                       housing.where(F.col("boro").isin([b.upper() for b in names])),
                       dob.where(F.col("borough").isin(names)))
    counts = rows.groupBy("key").agg(*_count_cols()[:3])
    return dense_rows(counts, "key", [(b, b) for b in BOROUGHS], "borough",
                      ["parking", "housing", "dob"])


def totals_by_borough(parking: DataFrame, housing: DataFrame, dob: DataFrame) -> DataFrame:
    """Totals for the borough filter values All and the five boroughs at once.

    Housing matches a borough ignoring case, as the filter does.  Rows are
    counted once per borough key (at most six rows, materialised), then the
    All row is the sum over every key (NULL included), so the tables are
    scanned once for all six answers.
    """
    per_key = materialise(tagged_rows(parking, housing, dob, housing_ignore_case=True)
                          .groupBy("key").agg(*_count_cols()))
    value_cols = ["parking", "housing", "dob", "combined_geocoded"]
    all_row = per_key.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                            for c in value_cols])
    all_row = all_row.select(F.lit(ALL).alias("borough_filter"), *value_cols)
    named = (dense_rows(per_key.where(F.col("key").isNotNull()), "key",
                        [(b, b) for b in BOROUGHS], "borough_filter", value_cols))
    return all_row.unionByName(named)


PANELS = {"totals": totals, "borough_volume": borough_volume}


def filtered(spark: SparkSession, source: str, filters=None):
    f = Filters.of(filters)
    t = Tables(spark, source)
    return f.parking(t.parking()), f.housing(t.housing()), f.dob(t.dob())


def overview_totals(spark: SparkSession, source: str, filters=None) -> DataFrame:
    return totals(*filtered(spark, source, filters))


def overview_borough_volume(spark: SparkSession, source: str, filters=None) -> DataFrame:
    return borough_volume(*filtered(spark, source, filters))


def overview_totals_by_borough(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return totals_by_borough(t.parking(), t.housing(), t.dob())


# Reference SQL (DuckDB dialect, unfiltered).

TOTALS_SQL = """
SELECT (SELECT COUNT(*) FROM parking_violations) AS parking,
       (SELECT COUNT(*) FROM housing_violations) AS housing,
       (SELECT COUNT(*) FROM dob_violations) AS dob,
       (SELECT COUNT(*) FROM housing_violations
         WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
     + (SELECT COUNT(*) FROM dob_violations
         WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS combined_geocoded
"""

BOROUGH_VOLUME_SQL = """
SELECT ax.borough,
  (SELECT COUNT(*) FROM parking_violations p WHERE p.borough = ax.borough) AS parking,
  (SELECT COUNT(*) FROM housing_violations h WHERE h.boro = upper(ax.borough)) AS housing,
  (SELECT COUNT(*) FROM dob_violations d WHERE d.borough = ax.borough) AS dob
FROM (VALUES (0, 'Bronx'), (1, 'Brooklyn'), (2, 'Manhattan'), (3, 'Queens'),
             (4, 'Staten Island')) AS ax(o, borough)
ORDER BY ax.o
"""

TOTALS_BY_BOROUGH_SQL = """
SELECT ax.f AS borough_filter,
  (SELECT COUNT(*) FROM parking_violations p WHERE ax.f = 'All' OR p.borough = ax.f) AS parking,
  (SELECT COUNT(*) FROM housing_violations h
    WHERE ax.f = 'All' OR upper(h.boro) = upper(ax.f)) AS housing,
  (SELECT COUNT(*) FROM dob_violations d WHERE ax.f = 'All' OR d.borough = ax.f) AS dob,
  (SELECT COUNT(*) FROM housing_violations h
    WHERE (ax.f = 'All' OR upper(h.boro) = upper(ax.f))
      AND latitude IS NOT NULL AND longitude IS NOT NULL)
  + (SELECT COUNT(*) FROM dob_violations d WHERE (ax.f = 'All' OR d.borough = ax.f)
      AND latitude IS NOT NULL AND longitude IS NOT NULL) AS combined_geocoded
FROM (VALUES (0, 'All'), (1, 'Bronx'), (2, 'Brooklyn'), (3, 'Manhattan'), (4, 'Queens'),
             (5, 'Staten Island')) AS ax(o, f)
ORDER BY ax.o
"""
