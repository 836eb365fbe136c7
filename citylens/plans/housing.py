"""Housing-code violation panels.

Panel functions take the housing DataFrame already narrowed by the filter
set.  Boroughs are stored in upper case; the fixed-grid panels count only the
exact upper-case names and show them in title case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.domains import BOROUGHS, CATEGORIES, CLASS_LABELS, CLASSES
from citylens.filters import Filters
from citylens.functions.columns import label, percent_half_even, title_case, utc_date
from citylens.operators.core import dense_rows, with_share
from citylens.sources.tables import Tables

# Upper-case stored borough and its title-case label, in axis order.
BOROUGH_AXIS = tuple((b.upper(), b) for b in BOROUGHS)


def class_distribution(housing: DataFrame) -> DataFrame:
    """Count and share per stored class, with readable labels."""
    grouped = housing.groupBy("class").count()
    return (with_share(grouped)
            .where(F.col("class").isNotNull())
            .orderBy(F.desc("count"), F.asc("class"))
            .select(label("class", CLASS_LABELS).alias("cls"), "count", "pct"))


def borough_share(housing: DataFrame) -> DataFrame:
    """Count and share per raw non-NULL boro spelling, shown in title case."""
    grouped = housing.groupBy("boro").count()
    return (with_share(grouped, out_col="share")
            .where(F.col("boro").isNotNull())
            .orderBy(F.desc("count"), F.asc("boro"))
            .select(title_case("boro").alias("borough"), "count", "share"))


def _top(housing: DataFrame, column: str, out: str, keep, k: int = 10) -> DataFrame:
    return (housing.where(keep)
            .groupBy(F.col(column).alias(out)).count()
            .orderBy(F.desc("count"), F.asc(out))
            .limit(k))


def top_statuses(housing: DataFrame, k: int = 10) -> DataFrame:
    """The k most common current statuses."""
    return _top(housing, "currentstatus", "status", F.col("currentstatus").isNotNull(), k)


def repeat_buildings(housing: DataFrame, k: int = 10) -> DataFrame:
    """The k buildings with most violations; NULL and sentinel 0 left out."""
    b = F.col("buildingid")
    return _top(housing, "buildingid", "id", b.isNotNull() & (b != "0"), k)


def top_zips(housing: DataFrame, k: int = 10) -> DataFrame:
    """The k ZIP codes with most violations; NULL and empty left out."""
    z = F.col("zip")
    return _top(housing, "zip", "zip", z.isNotNull() & (z != ""), k)


def class_c_zips(housing: DataFrame, k: int = 10) -> DataFrame:
    """The k ZIP codes with most class C violations."""
    z = F.col("zip")
    return _top(housing, "zip", "zip", (F.col("class") == "C") & z.isNotNull() & (z != ""), k)


def borough_class_mix(housing: DataFrame) -> DataFrame:
    """Percent of each class within each of the five boroughs (half to even).

    The denominator is every row of the borough with a non-NULL class,
    classes outside A, B, C, I included.
    """
    boro = F.col("boro")
    counts = (housing.where(boro.isin([v for v, _ in BOROUGH_AXIS]))
              .groupBy("boro")
              .agg(F.count("class").alias("_t"),
                   *[F.count_if(F.col("class") == c).alias(f"_{c}") for c in CLASSES]))
    cells = counts.select(
        "boro",
        *[F.when(F.col("_t") > 0, percent_half_even(f"_{c}", "_t")).otherwise(0.0).alias(c)
          for c in CLASSES])
    return dense_rows(cells, "boro", BOROUGH_AXIS, "borough", list(CLASSES), fill=0.0)


def rent_impairing(housing: DataFrame) -> DataFrame:
    """Counts of rentimpairing exactly N and Y for classes A, B, C, I."""
    counts = (housing.where(F.col("class").isin(list(CLASSES)))
              .groupBy("class")
              .agg(F.count_if(F.col("rentimpairing") == "N").alias("no"),
                   F.count_if(F.col("rentimpairing") == "Y").alias("yes")))
    return dense_rows(counts, "class", [(c, c) for c in CLASSES], "class", ["no", "yes"])


def borough_category(housing: DataFrame) -> DataFrame:
    """Counts on the fixed five-borough by eight-category grid."""
    cat = F.col("violation_category")
    counts = (housing.where(F.col("boro").isin([v for v, _ in BOROUGH_AXIS]))
              .groupBy("boro")
              .agg(*[F.count_if(cat == value).alias(name) for value, name in CATEGORIES]))
    return dense_rows(counts, "boro", BOROUGH_AXIS, "borough", [n for _, n in CATEGORIES])


def monthly_class_trend(housing: DataFrame) -> DataFrame:
    """Violations per inspection month (UTC), split by severity class.

    Columns A, B, C and I count exact classes, ``other`` every other value
    (NULL included) and ``total`` all rows of the month; rows without an
    inspection date are left out.  Ordered by month.
    """
    cls = F.col("class")
    return (housing.where(F.col("inspectiondate").isNotNull())
            .groupBy(F.trunc(utc_date("inspectiondate"), "month").alias("month"))
            .agg(*[F.count_if(cls == c).alias(c) for c in CLASSES],
                 F.count_if(~cls.isin(list(CLASSES)) | cls.isNull()).alias("other"),
                 F.count(F.lit(1)).alias("total"))
            .orderBy("month"))


PANELS = {
    "class_dist": class_distribution,
    "borough": borough_share,
    "top_statuses": top_statuses,
    "repeat_buildings": repeat_buildings,
    "top_zips": top_zips,
    "borough_class": borough_class_mix,
    "rent_impairing": rent_impairing,
    "class_c_zips": class_c_zips,
    "borough_category": borough_category,
}


def filtered(spark: SparkSession, source: str, filters=None) -> DataFrame:
    """Housing violations of ``source`` narrowed by the filter set."""
    return Filters.of(filters).housing(Tables(spark, source).housing())


def housing_class_distribution(spark: SparkSession, source: str, filters=None) -> DataFrame:
    return class_distribution(filtered(spark, source, filters))


def housing_borough_share(spark: SparkSession, source: str, filters=None) -> DataFrame:
    return borough_share(filtered(spark, source, filters))


def housing_top_statuses(spark: SparkSession, source: str, filters=None) -> DataFrame:
    return top_statuses(filtered(spark, source, filters))


def housing_repeat_buildings(spark: SparkSession, source: str, filters=None) -> DataFrame:
    return repeat_buildings(filtered(spark, source, filters))


def housing_top_zips(spark: SparkSession, source: str, filters=None) -> DataFrame:
    return top_zips(filtered(spark, source, filters))


def housing_borough_class_mix(spark: SparkSession, source: str, filters=None) -> DataFrame:
    return borough_class_mix(filtered(spark, source, filters))


def housing_rent_impairing(spark: SparkSession, source: str, filters=None) -> DataFrame:
    return rent_impairing(filtered(spark, source, filters))


def housing_class_c_zips(spark: SparkSession, source: str, filters=None) -> DataFrame:
    return class_c_zips(filtered(spark, source, filters))


def housing_borough_category(spark: SparkSession, source: str, filters=None) -> DataFrame:
    return borough_category(filtered(spark, source, filters))


def housing_monthly_class_trend(spark: SparkSession, source: str, filters=None) -> DataFrame:
    return monthly_class_trend(filtered(spark, source, filters))


# Reference SQL (DuckDB dialect, unfiltered) stating what each panel returns.

_TOTAL = "(SELECT COUNT(*) FROM housing_violations)"

CLASS_DISTRIBUTION_SQL = f"""
SELECT CASE class WHEN 'A' THEN 'A (Minor)' WHEN 'B' THEN 'B (Non-Hazardous Major)'
       WHEN 'C' THEN 'C (Hazardous)' WHEN 'I' THEN 'I (Info)' ELSE class END AS cls,
       COUNT(*) AS "count",
       CAST((20000 * COUNT(*) + {_TOTAL}) // (2 * {_TOTAL}) AS DOUBLE) / 100 AS pct
FROM housing_violations WHERE class IS NOT NULL
GROUP BY class ORDER BY "count" DESC, class
"""

BOROUGH_SHARE_SQL = f"""
SELECT array_to_string(list_transform(string_split(lower(boro), ' '),
         lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') AS borough,
       COUNT(*) AS "count",
       CAST((20000 * COUNT(*) + {_TOTAL}) // (2 * {_TOTAL}) AS DOUBLE) / 100 AS share
FROM housing_violations WHERE boro IS NOT NULL
GROUP BY boro ORDER BY "count" DESC, boro
"""

TOP_STATUSES_SQL = """
SELECT currentstatus AS status, COUNT(*) AS "count" FROM housing_violations
WHERE currentstatus IS NOT NULL GROUP BY currentstatus ORDER BY "count" DESC, status LIMIT 10
"""

REPEAT_BUILDINGS_SQL = """
SELECT buildingid AS id, COUNT(*) AS "count" FROM housing_violations
WHERE buildingid IS NOT NULL AND buildingid <> '0'
GROUP BY buildingid ORDER BY "count" DESC, id LIMIT 10
"""

TOP_ZIPS_SQL = """
SELECT zip, COUNT(*) AS "count" FROM housing_violations
WHERE zip IS NOT NULL AND zip <> '' GROUP BY zip ORDER BY "count" DESC, zip LIMIT 10
"""

CLASS_C_ZIPS_SQL = """
SELECT zip, COUNT(*) AS "count" FROM housing_violations
WHERE class = 'C' AND zip IS NOT NULL AND zip <> ''
GROUP BY zip ORDER BY "count" DESC, zip LIMIT 10
"""

_BOROUGH_AXIS_SQL = """
(VALUES (0, 'BRONX', 'Bronx'), (1, 'BROOKLYN', 'Brooklyn'), (2, 'MANHATTAN', 'Manhattan'),
        (3, 'QUEENS', 'Queens'), (4, 'STATEN ISLAND', 'Staten Island')) AS ax(o, boro, borough)
"""


def _half_even_sql(n: str, t: str) -> str:
    q = f"(10000 * {n}) // {t}"
    r2 = f"2 * ((10000 * {n}) % {t})"
    return (f"CASE WHEN {t} = 0 THEN 0.0 ELSE CAST({q} + CASE WHEN {r2} > {t} THEN 1 "
            f"WHEN {r2} = {t} AND {q} % 2 = 1 THEN 1 ELSE 0 END AS DOUBLE) / 100 END")


BOROUGH_CLASS_MIX_SQL = f"""
WITH c AS (
  SELECT boro, COUNT(class) AS t,
         COUNT(*) FILTER (WHERE class = 'A') AS a, COUNT(*) FILTER (WHERE class = 'B') AS b,
         COUNT(*) FILTER (WHERE class = 'C') AS c, COUNT(*) FILTER (WHERE class = 'I') AS i
  FROM housing_violations GROUP BY boro)
SELECT ax.borough,
       {_half_even_sql('COALESCE(c.a, 0)', 'COALESCE(c.t, 0)')} AS "A",
       {_half_even_sql('COALESCE(c.b, 0)', 'COALESCE(c.t, 0)')} AS "B",
       {_half_even_sql('COALESCE(c.c, 0)', 'COALESCE(c.t, 0)')} AS "C",
       {_half_even_sql('COALESCE(c.i, 0)', 'COALESCE(c.t, 0)')} AS "I"
FROM {_BOROUGH_AXIS_SQL} LEFT JOIN c ON c.boro = ax.boro ORDER BY ax.o
"""

RENT_IMPAIRING_SQL = """
SELECT ax.class,
       COUNT(h.class) FILTER (WHERE h.rentimpairing = 'N') AS "no",
       COUNT(h.class) FILTER (WHERE h.rentimpairing = 'Y') AS "yes"
FROM (VALUES (0, 'A'), (1, 'B'), (2, 'C'), (3, 'I')) AS ax(o, class)
LEFT JOIN housing_violations h ON h.class = ax.class
GROUP BY ax.o, ax.class ORDER BY ax.o
"""

BOROUGH_CATEGORY_SQL = f"""
SELECT ax.borough,
  COUNT(h.boro) FILTER (WHERE violation_category = 'Fire Safety') AS fire_safety,
  COUNT(h.boro) FILTER (WHERE violation_category = 'General Maintenance') AS general_maintenance,
  COUNT(h.boro) FILTER (WHERE violation_category = 'Heat & Hot Water') AS heat_hot_water,
  COUNT(h.boro) FILTER (WHERE violation_category = 'Lead Paint Risk') AS lead_paint_risk,
  COUNT(h.boro) FILTER (WHERE violation_category = 'Paint & Plaster') AS paint_plaster,
  COUNT(h.boro) FILTER (WHERE violation_category = 'Pests/Infestation') AS pests_infestation,
  COUNT(h.boro) FILTER (WHERE violation_category = 'Plumbing/Leaks') AS plumbing_leaks,
  COUNT(h.boro) FILTER (WHERE violation_category = 'Security/Doors/Windows')
    AS security_doors_windows
FROM {_BOROUGH_AXIS_SQL} LEFT JOIN housing_violations h ON h.boro = ax.boro
GROUP BY ax.o, ax.borough ORDER BY ax.o
"""

MONTHLY_CLASS_TREND_SQL = """
SELECT CAST(date_trunc('month', CAST(timezone('UTC', inspectiondate) AS DATE)) AS DATE) AS month,
       COUNT(*) FILTER (WHERE class = 'A') AS "A", COUNT(*) FILTER (WHERE class = 'B') AS "B",
       COUNT(*) FILTER (WHERE class = 'C') AS "C", COUNT(*) FILTER (WHERE class = 'I') AS "I",
       COUNT(*) FILTER (WHERE class IS NULL OR class NOT IN ('A', 'B', 'C', 'I')) AS other,
       COUNT(*) AS total
FROM housing_violations WHERE inspectiondate IS NOT NULL
GROUP BY 1 ORDER BY month
"""
