"""Address-level jobs: activity index, spelling variants, standard forms, owner
portfolios and owner networks.

Addresses are (normalised house number, normalised street) from rows where
both parts are non-NULL; normalising strips U+0020 at both ends and
upper-cases.  Every job aggregates per address with a partial (map-side)
aggregation, so a hot address is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.functions.columns import normalise
from citylens.operators.graph import connected_components
from citylens.plans.combined import FINE, addressed
from citylens.schema import ADDRESS_COLUMNS, DOB_TABLE, HOUSING_TABLE, PARKING_TABLE
from citylens.sources.tables import Tables

#: Street suffixes that are written short, and their full words.
SUFFIXES = {"AVE": "AVENUE", "ST": "STREET", "PL": "PLACE", "RD": "ROAD", "BLVD": "BOULEVARD", "LN": "LANE",
            "CT": "COURT", "TER": "TERRACE", "DR": "DRIVE", "PKWY": "PARKWAY"}


def activity_index(parking: DataFrame, housing: DataFrame, dob: DataFrame) -> DataFrame:
    """Every address of any table with per-agency counts and parking revenue."""
    money = parking.schema[FINE].dataType
    rows = None
    for src, (df, table) in enumerate(((parking, PARKING_TABLE), (housing, HOUSING_TABLE),
                                       (dob, DOB_TABLE))):
        hn, sn = ADDRESS_COLUMNS[table]
        fine = F.col(FINE) if table == PARKING_TABLE else F.lit(None).cast(money)
        part = addressed(df.select(hn, sn, fine.alias("fine")), hn, sn).select(
            "house", "street", F.lit(src).alias("src"), "fine")
        rows = part if rows is None else rows.unionByName(part)
    src = F.col("src")
    agg = rows.groupBy("house", "street").agg(
        F.count_if(src == 0).alias("parking"),
        F.count_if(src == 1).alias("housing"),
        F.count_if(src == 2).alias("dob"),
        F.sum("fine").alias("_rev"))
    agencies = sum((F.col(c) > 0).cast("int") for c in ("parking", "housing", "dob"))
    return agg.select("house", "street", "parking", "housing", "dob",
                      F.coalesce(F.col("_rev").cast("double"), F.lit(0.0)).alias("parking_rev"),
                      agencies.cast("int").alias("agencies"))


def spelling_variants(parking: DataFrame, housing: DataFrame, dob: DataFrame) -> DataFrame:
    """Addresses written more than one way across the three tables.

    Raw (house, street) spellings are counted first (one row per spelling),
    then rolled up to the normalised address.
    """
    raw = None
    for df, table in ((parking, PARKING_TABLE), (housing, HOUSING_TABLE), (dob, DOB_TABLE)):
        hn, sn = ADDRESS_COLUMNS[table]
        part = (df.where(F.col(hn).isNotNull() & F.col(sn).isNotNull())
                .select(F.col(hn).alias("raw_house"), F.col(sn).alias("raw_street")))
        raw = part if raw is None else raw.unionByName(part)
    spellings = raw.groupBy("raw_house", "raw_street").agg(F.count(F.lit(1)).alias("n"))
    return (spellings
            .groupBy(normalise("raw_house").alias("house"), normalise("raw_street").alias("street"))
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("rows"))
            .where(F.col("spellings") >= 2))


def standard_text(c: str) -> Column:
    """Upper-case words with one space between them, whatever white space was there."""
    return F.upper(F.trim(F.regexp_replace(c, r"[ \t\n\r\u00A0]+", " ")))


def standard_street(c: str) -> Column:
    """``standard_text`` with suffixes written out; the first word is never one."""
    full = F.create_map(*[F.lit(x) for pair in SUFFIXES.items() for x in pair])
    return F.array_join(F.transform(F.split(standard_text(c), " "), lambda word, i: F.when(
        i > 0, F.coalesce(F.try_element_at(full, word), word)).otherwise(word)), " ")


def match_crosswalk(parking: DataFrame, housing: DataFrame, dob: DataFrame) -> DataFrame:
    """Every written (house, street) form with its standard form.

    Rows are counted per written form first, so texts are standardised once for
    each form.  ``agencies`` counts the tables that hold the standard form.
    """
    agencies = ("parking", "housing", "dob")
    raw = None
    for name, df, table in zip(agencies, (parking, housing, dob), (PARKING_TABLE, HOUSING_TABLE, DOB_TABLE)):
        hn, sn = ADDRESS_COLUMNS[table]
        part = (df.where(F.col(hn).isNotNull() & F.col(sn).isNotNull())
                .select(F.col(hn).alias("house"), F.col(sn).alias("street"), F.lit(name).alias("agency")))
        raw = part if raw is None else raw.unionByName(part)
    forms = (raw.groupBy("house", "street").agg(*[F.count_if(F.col("agency") == a).alias(a) for a in agencies])
             .withColumns({"std_house": standard_text("house"), "std_street": standard_street("street")}))
    same = Window.partitionBy("std_house", "std_street")
    held = sum((F.max(a).over(same) > 0).cast("int") for a in agencies)
    return forms.select("house", "street", "std_house", "std_street", *agencies, held.alias("agencies"))


def _registrations(housing: DataFrame) -> DataFrame:
    reg = F.col("registrationid")
    return housing.where(reg.isNotNull() & (reg != "0"))


def registration_portfolio(housing: DataFrame) -> DataFrame:
    """Per registration: violations, class C violations, buildings, addresses."""
    b = F.col("buildingid")
    hn, sn = ADDRESS_COLUMNS[HOUSING_TABLE]
    has_address = F.col(hn).isNotNull() & F.col(sn).isNotNull()
    address = F.when(has_address, F.struct(normalise(hn).alias("h"), normalise(sn).alias("s")))
    return (_registrations(housing)
            .groupBy(F.col("registrationid").alias("regId"))
            .agg(F.count(F.lit(1)).alias("violations"),
                 F.count_if(F.col("class") == "C").alias("class_c"),
                 F.count_distinct(F.when(b.isNotNull() & (b != "0"), b)).alias("buildings"),
                 F.count_distinct(address).alias("addresses")))


def landlord_components(housing: DataFrame) -> DataFrame:
    """Owner networks: registrations linked through shared building addresses.

    ``component`` is the smallest registration id of the network and
    ``component_size`` the number of registrations in it.
    """
    regs = _registrations(housing)
    hn, sn = ADDRESS_COLUMNS[HOUSING_TABLE]
    nodes = regs.select(F.col("registrationid").alias("regId"))
    members = addressed(regs.select(F.col("registrationid").alias("regId"), hn, sn), hn, sn)
    labels = connected_components(nodes, members.select("regId", "house", "street"),
                                  "regId", ["house", "street"])
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("regId", "component", "component_size")


def address_activity_index(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return activity_index(t.parking(), t.housing(), t.dob())


def address_spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return spelling_variants(t.parking(), t.housing(), t.dob())


def address_match_crosswalk(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return match_crosswalk(t.parking(), t.housing(), t.dob())


def job_registration_portfolio(spark: SparkSession, source: str) -> DataFrame:
    return registration_portfolio(Tables(spark, source).housing())


def landlord_address_components(spark: SparkSession, source: str) -> DataFrame:
    return landlord_components(Tables(spark, source).housing())


# Reference SQL (DuckDB dialect).

_ADDR_ROWS_SQL = """
SELECT upper(trim(house_number, ' ')) AS house, upper(trim(street_name, ' ')) AS street,
       0 AS src, calculated_fine AS fine
FROM parking_violations WHERE house_number IS NOT NULL AND street_name IS NOT NULL
UNION ALL
SELECT upper(trim(housenumber, ' ')), upper(trim(streetname, ' ')), 1, NULL
FROM housing_violations WHERE housenumber IS NOT NULL AND streetname IS NOT NULL
UNION ALL
SELECT upper(trim(house_number, ' ')), upper(trim(street, ' ')), 2, NULL
FROM dob_violations WHERE house_number IS NOT NULL AND street IS NOT NULL
"""

ACTIVITY_INDEX_SQL = f"""
WITH r AS ({_ADDR_ROWS_SQL}),
g AS (SELECT house, street, COUNT(*) FILTER (WHERE src = 0) AS parking,
             COUNT(*) FILTER (WHERE src = 1) AS housing, COUNT(*) FILTER (WHERE src = 2) AS dob,
             COALESCE(CAST(SUM(fine) AS DOUBLE), 0) AS parking_rev
      FROM r GROUP BY house, street)
SELECT *, CAST((parking > 0)::INT + (housing > 0)::INT + (dob > 0)::INT AS INTEGER) AS agencies
FROM g
"""

SPELLING_VARIANTS_SQL = """
WITH raw AS (
  SELECT house_number AS h, street_name AS s FROM parking_violations
  WHERE house_number IS NOT NULL AND street_name IS NOT NULL
  UNION ALL SELECT housenumber, streetname FROM housing_violations
  WHERE housenumber IS NOT NULL AND streetname IS NOT NULL
  UNION ALL SELECT house_number, street FROM dob_violations
  WHERE house_number IS NOT NULL AND street IS NOT NULL)
SELECT upper(trim(h, ' ')) AS house, upper(trim(s, ' ')) AS street,
       COUNT(DISTINCT (h, s)) AS spellings, COUNT(*) AS "rows"
FROM raw GROUP BY 1, 2 HAVING COUNT(DISTINCT (h, s)) >= 2
"""

MATCH_CROSSWALK_SQL = r"""
WITH raw AS (
  SELECT house_number AS house, street_name AS street, 1 AS p, 0 AS h, 0 AS d FROM parking_violations
  UNION ALL SELECT housenumber, streetname, 0, 1, 0 FROM housing_violations
  UNION ALL SELECT house_number, street, 0, 0, 1 FROM dob_violations),
forms AS (
  SELECT house, street, upper(trim(regexp_replace(house, '[ \t\n\r\x{00A0}]+', ' ', 'g'), ' ')) AS std_house,
         string_split(upper(trim(regexp_replace(street, '[ \t\n\r\x{00A0}]+', ' ', 'g'), ' ')), ' ') AS words,
         SUM(p)::BIGINT AS parking, SUM(h)::BIGINT AS housing, SUM(d)::BIGINT AS dob
  FROM raw WHERE house IS NOT NULL AND street IS NOT NULL GROUP BY house, street),
spelled AS (
  SELECT *, words[1] || list_aggregate(list_prepend('', list_transform(words[2:], lambda w: ' ' || CASE w
    WHEN 'AVE' THEN 'AVENUE' WHEN 'ST' THEN 'STREET' WHEN 'PL' THEN 'PLACE' WHEN 'RD' THEN 'ROAD'
    WHEN 'BLVD' THEN 'BOULEVARD' WHEN 'LN' THEN 'LANE' WHEN 'CT' THEN 'COURT' WHEN 'TER' THEN 'TERRACE'
    WHEN 'DR' THEN 'DRIVE' WHEN 'PKWY' THEN 'PARKWAY' ELSE w END)), 'string_agg', '') AS std_street
  FROM forms)
SELECT house, street, std_house, std_street, parking, housing, dob,
       CAST((MAX(parking) OVER same > 0)::INT + (MAX(housing) OVER same > 0)::INT
            + (MAX(dob) OVER same > 0)::INT AS INTEGER) AS agencies
FROM spelled WINDOW same AS (PARTITION BY std_house, std_street)
"""

REGISTRATION_PORTFOLIO_SQL = """
SELECT registrationid AS "regId", COUNT(*) AS violations,
       COUNT(*) FILTER (WHERE class = 'C') AS class_c,
       COUNT(DISTINCT buildingid) FILTER (WHERE buildingid IS NOT NULL AND buildingid <> '0')
         AS buildings,
       COUNT(DISTINCT (upper(trim(housenumber, ' ')), upper(trim(streetname, ' '))))
         FILTER (WHERE housenumber IS NOT NULL AND streetname IS NOT NULL) AS addresses
FROM housing_violations
WHERE registrationid IS NOT NULL AND registrationid <> '0'
GROUP BY registrationid
"""

LANDLORD_COMPONENTS_SQL = """
WITH RECURSIVE
regs AS (SELECT DISTINCT registrationid AS r FROM housing_violations
         WHERE registrationid IS NOT NULL AND registrationid <> '0'),
mem AS (SELECT DISTINCT registrationid AS r, upper(trim(housenumber, ' ')) AS h,
               upper(trim(streetname, ' ')) AS s
        FROM housing_violations
        WHERE registrationid IS NOT NULL AND registrationid <> '0'
          AND housenumber IS NOT NULL AND streetname IS NOT NULL),
links AS (SELECT DISTINCT a.r AS a, b.r AS b FROM mem a JOIN mem b USING (h, s)),
reach(a, b) AS (SELECT a, b FROM links UNION SELECT reach.a, links.b
                FROM reach JOIN links ON reach.b = links.a),
comp AS (SELECT regs.r, LEAST(regs.r, MIN(reach.b)) AS component
         FROM regs LEFT JOIN reach ON reach.a = regs.r GROUP BY regs.r)
SELECT r AS "regId", component, COUNT(*) OVER (PARTITION BY component) AS component_size
FROM comp
"""
