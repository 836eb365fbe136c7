"""Session settings the jobs are designed for.

The jobs rely on adaptive query execution to size shuffle partitions after
each stage, to turn joins against small aggregated sides into broadcast
joins only when their measured size allows, and to split skewed join
partitions.  Streaming de-duplication keeps one entry per ticket number in
state, which belongs in RocksDB rather than on the JVM heap at scale.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def builder(app_name: str = "citylens", **extra: str) -> SparkSession.Builder:
    """A session builder with the recommended settings (and any overrides).

    ``spark.checkpoint.dir`` should name a folder shared by the whole
    cluster; jobs put their working and checkpoint folders under it.
    """
    b = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED, **extra}.items():
        b = b.config(key, value)
    return b
