"""Copy violation tables out of a relational database into Parquet.

Tables are read through Spark's JDBC source in parallel ranges of a numeric
key column: each task runs one ``WHERE key >= lo AND key < hi`` query on its
own connection.  The key bounds are found with one ``min``/``max`` query.
The caller supplies the JDBC URL and connection properties (user, password,
driver); none are stored here.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.schema import TABLE_SCHEMAS
from citylens.sources.tables import table_path

# Numeric key of each table, used to split the extract into ranges.
KEY_COLUMNS = {
    "parking_violations": "summons_number",
    "housing_violations": "violationid",
    "dob_violations": "isn_dob_bis_viol",
    "dob_safety_violations": "safety_id",
}


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: Mapping[str, str]) -> tuple[int | None, int | None]:
    """(min, max) of the key column, pushed down to the database."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    return (row["LO"] if "LO" in row else row["lo"], row["HI"] if "HI" in row else row["hi"])


def range_predicates(key: str, lo: int, hi: int, parts: int) -> list[str]:
    """WHERE conditions splitting [lo, hi] into ``parts`` contiguous key ranges.

    The first range is open below and the last open above, and NULL keys get
    a range of their own, so every row is read exactly once whatever values
    arrive between planning and reading.
    """
    parts = max(1, min(parts, hi - lo + 1))
    step = (hi - lo + 1) / parts
    cuts = [lo + int(round(i * step)) for i in range(1, parts)]
    preds = []
    bounds = [None, *cuts, None]
    for a, b in zip(bounds, bounds[1:]):
        if a is None and b is None:
            preds.append(f"{key} IS NOT NULL")
        elif a is None:
            preds.append(f"{key} < {b}")
        elif b is None:
            preds.append(f"{key} >= {a}")
        else:
            preds.append(f"{key} >= {a} AND {key} < {b}")
    preds.append(f"{key} IS NULL")
    return preds


def read_predicates(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
                    partitions: int = 64, fetch_size: int = 10000) -> DataFrame:
    """Read ``table`` with one task per explicit key range (see range_predicates)."""
    key = KEY_COLUMNS[table]
    lo, hi = key_bounds(spark, url, table, key, properties)
    props = dict(properties, fetchsize=str(fetch_size))
    preds = [f"{key} IS NOT NULL", f"{key} IS NULL"] if lo is None else \
        range_predicates(key, int(lo), int(hi), partitions)
    return _conformed(spark.read.jdbc(url, table, predicates=preds, properties=props), table)


def _conformed(df: DataFrame, table: str) -> DataFrame:
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[
        (F.col(lower[f.name.lower()]).cast(f.dataType) if f.name.lower() in lower
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in TABLE_SCHEMAS[table].fields])


def read_ranges(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
                partitions: int = 64, fetch_size: int = 10000) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel key ranges, conformed to its
    declared schema."""
    key = KEY_COLUMNS[table]
    lo, hi = key_bounds(spark, url, table, key, properties)
    props = dict(properties, fetchsize=str(fetch_size))
    if lo is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                             numPartitions=partitions, properties=props)
    return _conformed(df, table)


def extract_tables(spark: SparkSession, url: str, out: str, properties: Mapping[str, str],
                   tables=tuple(KEY_COLUMNS), partitions: int = 64) -> dict[str, str]:
    """Extract each table to ``out/<table>.parquet``; return the written paths."""
    written = {}
    for table in tables:
        path = table_path(out, table)
        read_ranges(spark, url, table, properties, partitions).write.mode("overwrite").parquet(path)
        written[table] = path
    return written
