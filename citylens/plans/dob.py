"""Construction (building department) violation panels.

Panel functions take the construction DataFrame already narrowed by the
filter set.  The status filter compares with the stored long value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.domains import BOROUGHS, STATUSES, TYPE_DESCRIPTIONS
from citylens.filters import Filters
from citylens.functions.columns import exact_mean, label, mean_half_up
from citylens.operators.core import dense_rows, with_share
from citylens.sources.tables import Tables

# Coordinates are summed as exact decimals so that centroids do not depend on
# the order in which partial sums are merged.
_COORD = "decimal(38,18)"


def borough_share(dob: DataFrame) -> DataFrame:
    """Count and share per raw non-NULL borough."""
    grouped = dob.groupBy("borough").count()
    return (with_share(grouped)
            .where(F.col("borough").isNotNull())
            .orderBy(F.desc("count"), F.asc("borough")))


def type_distribution(dob: DataFrame) -> DataFrame:
    """Count, share and description per non-NULL violation type, no limit."""
    grouped = dob.groupBy(F.col("violation_type").alias("type")).count()
    return (with_share(grouped)
            .where(F.col("type").isNotNull())
            .orderBy(F.desc("count"), F.asc("type"))
            .select("type", "count", "pct", label("type", TYPE_DESCRIPTIONS).alias("desc")))


def top_streets(dob: DataFrame, k: int = 10) -> DataFrame:
    """The k raw street strings with most violations; NULL and empty left out."""
    s = F.col("street")
    return (dob.where(s.isNotNull() & (s != ""))
            .groupBy("street").count()
            .orderBy(F.desc("count"), F.asc("street"))
            .limit(k))


def borough_status(dob: DataFrame) -> DataFrame:
    """Counts on the fixed five-borough by four-status grid."""
    st = F.col("violation_status")
    counts = (dob.where(F.col("borough").isin(list(BOROUGHS)))
              .groupBy("borough")
              .agg(*[F.count_if(st == value).alias(name) for value, name in STATUSES]))
    return dense_rows(counts, "borough", [(b, b) for b in BOROUGHS], "borough",
                      [n for _, n in STATUSES])


def lag_by_type(dob: DataFrame) -> DataFrame:
    """Mean resolution lag and sample size per type, highest lag first."""
    return (dob.where(F.col("days_lag").isNotNull())
            .groupBy(F.col("violation_type").alias("type"))
            .agg(F.sum("days_lag").alias("_s"), F.count(F.lit(1)).alias("sample"))
            .select("type", mean_half_up("_s", "sample").alias("meanLag"), "sample")
            .orderBy(F.desc("meanLag"), F.asc_nulls_last("type")))


def geo_clusters(dob: DataFrame, k: int = 15) -> DataFrame:
    """The k (borough, street) groups with most located rows and their centroid."""
    located = dob.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (located.groupBy("borough", "street")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.sum(F.col("latitude").cast(_COORD)).alias("_lat"),
                 F.sum(F.col("longitude").cast(_COORD)).alias("_lon"))
            .orderBy(F.desc("count"), F.asc_nulls_last("borough"), F.asc_nulls_last("street"))
            .limit(k)
            .select("borough", "street", "count",
                    exact_mean("_lat", "count").alias("lat"),
                    exact_mean("_lon", "count").alias("lon")))


def safety_status_by_borough(dob_safety: DataFrame) -> DataFrame:
    """Construction safety violations per raw borough: ACTIVE, RESOLVED,
    any other status (NULL included) and all rows; busiest borough first."""
    st = F.col("violation_status")
    return (dob_safety.groupBy("borough")
            .agg(F.count_if(st == "ACTIVE").alias("active"),
                 F.count_if(st == "RESOLVED").alias("resolved"),
                 F.count_if(st.isNull() | ~st.isin("ACTIVE", "RESOLVED")).alias("other"),
                 F.count(F.lit(1)).alias("total"))
            .orderBy(F.desc("total"), F.asc_nulls_last("borough")))


PANELS = {
    "borough": borough_share,
    "types": type_distribution,
    "top_streets": top_streets,
    "borough_status": borough_status,
    "lag_by_type": lag_by_type,
    "geo_clusters": geo_clusters,
}


def filtered(spark: SparkSession, source: str, filters=None) -> DataFrame:
    """Construction violations of ``source`` narrowed by the filter set."""
    return Filters.of(filters).dob(Tables(spark, source).dob())


def dob_borough_share(spark: SparkSession, source: str, filters=None) -> DataFrame:
    return borough_share(filtered(spark, source, filters))


def dob_type_distribution(spark: SparkSession, source: str, filters=None) -> DataFrame:
    return type_distribution(filtered(spark, source, filters))


def dob_top_streets(spark: SparkSession, source: str, filters=None) -> DataFrame:
    return top_streets(filtered(spark, source, filters))


def dob_borough_status(spark: SparkSession, source: str, filters=None) -> DataFrame:
    return borough_status(filtered(spark, source, filters))


def dob_lag_by_type(spark: SparkSession, source: str, filters=None) -> DataFrame:
    return lag_by_type(filtered(spark, source, filters))


def dob_geo_clusters(spark: SparkSession, source: str, filters=None) -> DataFrame:
    return geo_clusters(filtered(spark, source, filters))


def dob_safety_status_by_borough(spark: SparkSession, source: str) -> DataFrame:
    return safety_status_by_borough(Tables(spark, source).dob_safety())


# Reference SQL (DuckDB dialect, unfiltered) stating what each panel returns.

_TOTAL = "(SELECT COUNT(*) FROM dob_violations)"

BOROUGH_SHARE_SQL = f"""
SELECT borough, COUNT(*) AS "count",
       CAST((20000 * COUNT(*) + {_TOTAL}) // (2 * {_TOTAL}) AS DOUBLE) / 100 AS pct
FROM dob_violations WHERE borough IS NOT NULL
GROUP BY borough ORDER BY "count" DESC, borough
"""

TYPE_DISTRIBUTION_SQL = f"""
SELECT violation_type AS type, COUNT(*) AS "count",
       CAST((20000 * COUNT(*) + {_TOTAL}) // (2 * {_TOTAL}) AS DOUBLE) / 100 AS pct,
       CASE violation_type
         WHEN 'FTF-PL-PER' THEN 'Failure to File Plumbing Permit'
         WHEN 'FTC-AEU-HAZ' THEN 'Failure to Certify (AEU Hazard)'
         WHEN 'FTF-EN-BENCH' THEN 'Failure to File Energy Benchmark'
         WHEN 'OTHER' THEN 'Other Violations'
         WHEN 'FTF-SC-INITL' THEN 'Failure to File Initial Sidewalk'
         WHEN 'FISPHAZ' THEN 'Facade Inspection Hazard'
         WHEN 'FISPFCS' THEN 'Facade Inspection FCS'
         WHEN 'DQ-EN-BENCH' THEN 'Disqualified — Energy Benchmark'
         WHEN 'FTC-PS-UNSAFE' THEN 'Failure to Certify Public Safety'
         ELSE violation_type END AS "desc"
FROM dob_violations WHERE violation_type IS NOT NULL
GROUP BY violation_type ORDER BY "count" DESC, type
"""

TOP_STREETS_SQL = """
SELECT street, COUNT(*) AS "count" FROM dob_violations
WHERE street IS NOT NULL AND street <> '' GROUP BY street ORDER BY "count" DESC, street LIMIT 10
"""

BOROUGH_STATUS_SQL = """
SELECT ax.borough,
  COUNT(d.borough) FILTER (WHERE violation_status = 'Active') AS active,
  COUNT(d.borough) FILTER (WHERE violation_status = 'Dismissed') AS dismissed,
  COUNT(d.borough) FILTER (WHERE violation_status = 'Disputed Successfully')
    AS disputed_successfully,
  COUNT(d.borough) FILTER (WHERE violation_status = 'Waived - Pending Dismissal') AS waived
FROM (VALUES (0, 'Bronx'), (1, 'Brooklyn'), (2, 'Manhattan'), (3, 'Queens'),
             (4, 'Staten Island')) AS ax(o, borough)
LEFT JOIN dob_violations d ON d.borough = ax.borough
GROUP BY ax.o, ax.borough ORDER BY ax.o
"""

LAG_BY_TYPE_SQL = """
WITH g AS (SELECT violation_type AS type, CAST(SUM(days_lag) * 100 AS BIGINT) AS cents,
                  COUNT(*) AS n
           FROM dob_violations WHERE days_lag IS NOT NULL GROUP BY violation_type)
SELECT type, CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DOUBLE) / 100 AS "meanLag",
       n AS sample
FROM g ORDER BY "meanLag" DESC, type NULLS LAST
"""

GEO_CLUSTERS_SQL = """
SELECT borough, street, COUNT(*) AS "count",
       CAST(SUM(CAST(latitude AS DECIMAL(38,18))) / COUNT(*) AS DOUBLE) AS lat,
       CAST(SUM(CAST(longitude AS DECIMAL(38,18))) / COUNT(*) AS DOUBLE) AS lon
FROM dob_violations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY borough, street
ORDER BY "count" DESC, borough NULLS LAST, street NULLS LAST LIMIT 15
"""

SAFETY_STATUS_BY_BOROUGH_SQL = """
SELECT borough, COUNT(*) FILTER (WHERE violation_status = 'ACTIVE') AS active,
       COUNT(*) FILTER (WHERE violation_status = 'RESOLVED') AS resolved,
       COUNT(*) FILTER (WHERE violation_status IS NULL
                        OR violation_status NOT IN ('ACTIVE', 'RESOLVED')) AS other,
       COUNT(*) AS total
FROM dob_safety_violations GROUP BY borough ORDER BY total DESC, borough NULLS LAST
"""
