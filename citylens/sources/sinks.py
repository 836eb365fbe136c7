"""Where jobs write: report panels as JSON, working folders, row counts.

Panels are written with Spark's file committer, which publishes a folder's
files only when the job commits, so a reader never sees a half-written
panel.  Row counts are observed during the write itself (no second scan).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared working folder, named by ``spark.checkpoint.dir``.

    On a cluster the setting is required.  Only a local-mode session without
    it gets a new folder of its own (every task runs on this machine there).
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="citylens-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it back.

    Used for small intermediate results that several branches of a plan
    read, so the source tables are scanned once and a lost executor
    recomputes nothing before this point.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared working folder for one run."""
    return f"{shared_folder(spark)}/citylens/{purpose}/{uuid.uuid4().hex}"


def write_panel(df: DataFrame, path: str, fmt: str = "json", single_file: bool = True) -> int:
    """Write ``df`` as JSON lines (NULL fields kept) or Parquet; return its row count.

    Panels are small by construction (bounded by their keys or a top-k), so
    they are written as one ordered file.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if single_file:
        counted = counted.coalesce(1)
    writer = counted.write.mode("overwrite")
    if fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown panel format: {fmt}")
    return int(obs.get["rows"])


def write_json(df: DataFrame, path: str, single_file: bool = True) -> int:
    """Write ``df`` as JSON lines, keeping NULL fields; return its row count."""
    return write_panel(df, path, "json", single_file)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
