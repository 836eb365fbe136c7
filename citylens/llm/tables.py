"""The tables that the operators' jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """``<source>/<name>.parquet``, a file or a folder in any store Spark reads."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")
