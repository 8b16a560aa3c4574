"""Materializing intermediate results as tables in the shared folder."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_intermediate: list[tuple[SparkSession, str]] = []


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``), where jobs write their tables.

    It is the configured folder itself, not Spark's own subfolder of it, which is new for every
    application: what a stopped run has finished is found again by the next one. A session on
    one machine without a setting gets a private temporary folder; a cluster session without one
    is an error, since executors could not share a machine-local folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cdmspark-"))
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set: jobs need a shared folder to "
                           "write tables and checkpoints to")
    return d.rstrip("/")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written (on any file system)."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


@atexit.register
def _remove_intermediate() -> None:
    for spark, path in _intermediate:
        if spark.sparkContext._jsc is not None:
            remove(spark, path)


def scratch_path(spark: SparkSession) -> str:
    """A new path for an intermediate table, which is deleted when the application ends."""
    path = f"{shared_dir(spark)}/cdmspark/intermediate/{uuid.uuid4().hex}"
    _intermediate.append((spark, path))
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage by writing it as a table in the shared folder.

    Used for tables that many later tables join (visits, stays, code maps), so their ids are
    computed once and later plans stay shallow, and wherever a result feeds two branches of one
    plan that must see the very same rows. Writing Parquet is one job, where an eager RDD
    checkpoint computes its input twice (once to count, once to write); the written table
    lives in the shared folder, so it survives the loss of an executor.
    """
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
