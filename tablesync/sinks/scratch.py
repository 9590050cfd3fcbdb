"""Folders for intermediate tables and checkpoints of one run.

They live under the shared folder the session names in ``spark.checkpoint.dir`` (or the
checkpoint directory already set on the context), so every executor can read them and a lost
executor's work is not lost with it. When the session names none, it is a folder of the session's
warehouse, which a cluster shares as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            base = f"{warehouse}/_intermediate-{uuid.uuid4().hex[:12]}"
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    return base


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written once as Parquet under the checkpoint root and read back: later steps don't
    work them out again and read only the columns they need."""
    folder = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one purpose of one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def remove(spark: SparkSession, folder: str) -> None:
    """Remove a folder below one that `scratch_dir` gave in this run."""
    at = spark._jvm.org.apache.hadoop.fs.Path(folder)
    at.getFileSystem(spark._jsc.hadoopConfiguration()).delete(at, True)
