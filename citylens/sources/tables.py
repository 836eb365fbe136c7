"""Scan the enforcement tables with their declared schemas.

A *source* is a folder (local, HDFS, object store) holding one Parquet file or
folder per table, named ``<table>.parquet``.  Reading with an explicit schema
skips schema inference and lets Catalyst prune columns and push filters into
the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from citylens.schema import (
    DOB_SAFETY_TABLE,
    DOB_TABLE,
    HOUSING_TABLE,
    PARKING_TABLE,
    TABLE_SCHEMAS,
)


def table_path(source: str, table: str) -> str:
    """Location of ``table`` under the source folder."""
    return f"{source.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(source, table))


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the four tables of one source folder."""

    spark: SparkSession
    source: str

    def parking(self) -> DataFrame:
        return read_table(self.spark, self.source, PARKING_TABLE)

    def housing(self) -> DataFrame:
        return read_table(self.spark, self.source, HOUSING_TABLE)

    def dob(self) -> DataFrame:
        return read_table(self.spark, self.source, DOB_TABLE)

    def dob_safety(self) -> DataFrame:
        return read_table(self.spark, self.source, DOB_SAFETY_TABLE)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source, name)
