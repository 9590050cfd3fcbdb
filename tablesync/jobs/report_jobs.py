"""What became of every change batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.jobs.common import HISTORY_TABLE, LIVE_TABLE, decoded, read_table, rejections, target_rows, unusable
from tablesync.jobs.landing_jobs import landing_changes
from tablesync.plans.history_sync import sync_history
from tablesync.sources.changes import missing_times
from tablesync.spec import ACCOUNT_LAYOUT, ACCOUNT_VERSIONS, conform


def _report(spark, base_dir, source: str, arrived: DataFrame, history_rows: DataFrame, failed: DataFrame) -> DataFrame:
    """The outcome of the batches in `arrived`: why those in `failed` can't be applied, and what the history sync says of the others."""
    table = conform(read_table(spark, base_dir, HISTORY_TABLE), ACCOUNT_VERSIONS)
    _, outcomes = sync_history(table, history_rows, ACCOUNT_VERSIONS, ACCOUNT_LAYOUT.data_names)
    dropped = spark.createDataFrame([(o.batch_id, o.effects["dropped"]) for o in outcomes], "batch_id bigint, n_dropped bigint")
    targets = read_table(spark, base_dir, "batch_files").select("batch_id", "target_table").distinct()
    return (targets.join(arrived.select("batch_id").distinct(), "batch_id", "left_semi")
            .join(failed.unionByName(rejections(spark, outcomes)), "batch_id", "left").join(dropped, "batch_id", "left")
            .select(F.lit(source).alias("source"), "batch_id", "target_table", F.col("reason").isNull().alias("applied"), "reason", "detail",
                    F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped")))


def failed_batch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every batch among the parsed changes and in the landing zone: whether the syncs apply it, why not, and how many
    history updates they pass over because their account has no active version or several."""
    changes, manifest = read_table(spark, base_dir, "account_changes"), read_table(spark, base_dir, "batch_files")
    dec = decoded(spark, base_dir)
    untimed = missing_times(changes, manifest, HISTORY_TABLE).withColumnRenamed("missing", "detail")
    parsed = _report(spark, base_dir, "changes", changes, target_rows(dec, HISTORY_TABLE).join(untimed, "batch_id", "left_anti"), unusable(untimed, dec.failed_batches))
    history_rows, history_failed = landing_changes(spark, base_dir, HISTORY_TABLE)
    _, live_failed = landing_changes(spark, base_dir, LIVE_TABLE)
    return parsed.unionByName(_report(spark, base_dir, "landing", read_table(spark, base_dir, "landing_files"), history_rows, history_failed.unionByName(live_failed)))
