"""Loading the ledger's tables and the decoded change feed shared by the account jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.sinks import tables as W
from tablesync.sinks.scratch import checkpoint_root, scratch_dir
from tablesync.sources.changes import DecodedChanges, decode_changes
from tablesync.spec import ACCOUNT_LAYOUT

LIVE_TABLE = "account_live"
HISTORY_TABLE = "account_versions"
LEDGER = "ledger"


# Session settings the account jobs run with. Decoding builds wide projections of nested
# conditional expressions; Catalyst's constraint propagation grows with the product of their
# aliases and predicates and can spend seconds per plan on them, while it adds nothing here.
# AQE re-plans joins and skewed partitions at run time. Bucketed scans stay bucketed even when
# a join is broadcast, so the history sync's bucketed state keeps its partitioning through a
# step and is written back one file per bucket.
# The decode projection over all change cells generates methods too large for the JVM's JIT
# (8000 bytes of bytecode), which then run interpreted at half the speed; with the limit at that
# size Spark compiles such stages expression by expression instead.
# Change rows compress to a tenth or less, and a task sorts the rows it reads. So tasks read and
# fetch 16 MB at a time: with Spark's 128 MB and 64 MB one task's sorts take gigabytes. Shuffles start with
# 1000 parts, which Spark then joins up to that size; it can't divide them, so a session's few parts would grow with the tables.
JOB_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
}


def configure(spark: SparkSession) -> None:
    """Apply the job settings and make sure the session has a checkpoint folder, which the
    jobs use to cut lineage."""
    for k, v in JOB_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    checkpoint_root(spark)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def decoded(spark: SparkSession, base_dir: str, target: str | None = None) -> DecodedChanges:
    """The decoded changes, or only those of batches with files for one target table."""
    manifest = read_table(spark, base_dir, "batch_files")
    if target is not None:
        manifest = manifest.join(manifest.filter(F.col("target_table") == target).select("batch_id").distinct(), "batch_id", "left_semi")
    return decode_changes(read_table(spark, base_dir, "account_changes"), manifest, ACCOUNT_LAYOUT, store=True)


def target_rows(dec: DecodedChanges, target: str, kind: str | None = None) -> DataFrame:
    rows = dec.rows.filter(F.col("target_table") == target)
    if kind is not None:
        rows = rows.filter(F.col("file_kind") == kind)
    return rows


def request(spark: SparkSession, base_dir: str, action: str, target: str | None = None) -> DataFrame:
    """The table_requests rows of one action, in request order."""
    req = read_table(spark, base_dir, "table_requests").filter(F.col("action") == action)
    if target is not None:
        req = req.filter(F.col("target_table") == target)
    return req


def first_request(spark: SparkSession, base_dir: str, action: str, target: str | None = None):
    """The earliest request of an action, as a Row (request tables hold a handful of rows)."""
    rows = request(spark, base_dir, action, target).orderBy("request_id").limit(1).collect()
    if not rows:
        raise ValueError(f"no {action} request" + (f" for {target}" if target else ""))
    return rows[0]


def database(spark: SparkSession, name: str) -> str:
    """A catalog database for stored tables, created under the shared folder when missing."""
    if not spark.catalog.databaseExists(name):
        W.ensure_database(spark, name, scratch_dir(spark, f"{name}-db"))
    return name


def run_database(spark: SparkSession) -> str:
    """A database of its own for one run, so that runs never meet each other's tables."""
    return database(spark, f"{LEDGER}_{uuid.uuid4().hex[:10]}")


def unusable(missing: DataFrame, failed: DataFrame) -> DataFrame:
    """(batch_id, reason, detail) of the batches that lack a column, `missing` (batch_id, detail), or else have a bad cell,
    `failed` (batch_id, first_bad)."""
    bad = failed.join(missing, "batch_id", "left_anti").select("batch_id", F.lit("bad_cell").alias("reason"), F.col("first_bad").alias("detail"))
    return missing.select("batch_id", F.lit("missing_column").alias("reason"), "detail").unionByName(bad)


def rejections(spark: SparkSession, outcomes) -> DataFrame:
    """(batch_id, reason, detail) of the history batches that a sync rejected."""
    return spark.createDataFrame([(o.batch_id, o.reason, o.detail) for o in outcomes if not o.ok], "batch_id bigint, reason string, detail string")
