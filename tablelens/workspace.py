"""Shared storage for intermediate and output tables.

Jobs that write tables (sorted outputs, stream state, ingest manifests)
need a folder every executor can reach. The cluster names one in
`spark.checkpoint.dir`; this module reads it from the session and hands
out fresh sub-folders, so a job never writes to a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class NoSharedFolder(RuntimeError):
    pass


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise NoSharedFolder("set spark.checkpoint.dir to a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder for one job's output."""
    return f"{shared_folder(spark)}/tablelens/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Materialise `df` as a Parquet table under the shared folder and read it back.

    The result no longer depends on the plan that produced it: a lost
    executor re-reads files instead of recomputing (and perhaps
    re-partitioning) upstream stages. Parquet keeps the copy compact.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
