"""Keeping stored tables current from a stream of change rows.

The stream's offsets live in the query's checkpoint; the table's state lives in the table.
Each micro-batch is applied with ``foreachBatch``: the new state is written under a staging
name and swapped in (`tablesync.sinks.tables.rewrite_table`), and the micro-batch id is
recorded with the table in the same swap. A micro-batch that is delivered again after a
restart finds its id already recorded and changes nothing, which matters because history
updates are not idempotent. Several change batches may share a micro-batch; they still apply
one after another, each with its own phases.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablesync.operators import live, states
from tablesync.plans.history_sync import sync_history
from tablesync.sinks import tables as W
from tablesync.sinks.scratch import stored
from tablesync.sources.changes import PLACE, DecodedChanges, decode_changes, distinct_rows, with_manifest
from tablesync.spec import ACCOUNT_LAYOUT, ChangeLayout, TableSpec

LAST_BATCH_PROP = "tablesync.last_micro_batch"


def read_change_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Change rows arriving as Parquet files in a folder, oldest first. Without a limit, a micro-batch takes all files that
    have arrived, so a batch may be spread over several."""
    stream = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.parquet(path)


def _mark(spark: SparkSession, micro_id: int) -> str:
    """Micro-batches are numbered within a query, which its checkpoint identifies."""
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId') or ''}:{micro_id}"


def already_applied(spark: SparkSession, table: str, micro_id: int) -> bool:
    """Whether the stored table holds this micro-batch of this query. A new checkpoint numbers its
    micro-batches from 0 again, and they are new."""
    W.finish_swap(spark, table)
    query, _, last = W.properties(spark, table).get(LAST_BATCH_PROP, ":-1").rpartition(":")
    return query == _mark(spark, micro_id).rpartition(":")[0] and micro_id <= int(last)


def record_failures(spark: SparkSession, failures: DataFrame, failures_table: str | None):
    """Add failed batches that are not listed yet, so that a replay doesn't list them again."""
    if failures_table is not None:
        if spark.catalog.tableExists(failures_table):
            failures = failures.join(spark.table(failures_table).select("batch_id"), "batch_id", "left_anti")
        failures.write.mode("append").format("parquet").saveAsTable(failures_table)


def _decoded(batch: DataFrame, manifest: DataFrame, layout: ChangeLayout) -> DecodedChanges:
    """A micro-batch's changes, decoded once. It may have arrived in a single file, which one task reads, so its rows are
    dealt out to all tasks first."""
    return decode_changes(batch.repartition(*PLACE), manifest, layout, store=True)


def live_batch_writer(table: str, spec: TableSpec, manifest: DataFrame, target: str,
                      layout: ChangeLayout = ACCOUNT_LAYOUT, failures_table: str | None = None):
    """The ``foreachBatch`` function that applies a micro-batch to a stored live table."""
    def apply(batch: DataFrame, micro_id: int) -> None:
        spark = batch.sparkSession
        if already_applied(spark, table, micro_id):
            return
        dec = _decoded(batch, manifest, layout)
        rows = dec.rows.filter(F.col("target_table") == target)
        record_failures(spark, dec.failed_batches, failures_table)
        W.rewrite_table(spark, table,
                        lambda t: live.sync_batches(t, rows, spec, layout.data_names),
                        extra_props={LAST_BATCH_PROP: _mark(spark, micro_id)})
    return apply


def history_batch_writer(table: str, spec: TableSpec, manifest: DataFrame, target: str,
                         layout: ChangeLayout = ACCOUNT_LAYOUT, failures_table: str | None = None):
    """The ``foreachBatch`` function that applies a micro-batch to a stored history table."""
    def apply(batch: DataFrame, micro_id: int) -> None:
        spark = batch.sparkSession
        if already_applied(spark, table, micro_id):
            return
        dec = _decoded(batch, manifest, layout)
        rows = dec.rows.filter(F.col("target_table") == target)
        outcomes = []

        def transform(t):
            out, res = sync_history(t, rows, spec, layout.data_names)
            outcomes.extend(res)
            return out

        record_failures(spark, dec.failed_batches, failures_table)
        W.rewrite_table(spark, table, transform, extra_props={LAST_BATCH_PROP: _mark(spark, micro_id)})
        rejected = [(o.batch_id, o.reason) for o in outcomes if not o.ok]
        if rejected and failures_table is not None:
            record_failures(spark, spark.createDataFrame(rejected, "batch_id bigint, first_bad string"),
                             failures_table)
    return apply


def committed_changes(spark: SparkSession, log: str) -> DataFrame:
    """The rows of a change log that belong to finished micro-batches."""
    return spark.table(log).join(spark.table(f"{log}_commits").select("attempt"), "attempt", "left_semi").drop("attempt")


def create_change_log(spark: SparkSession, log: str, spec: TableSpec, layout: ChangeLayout = ACCOUNT_LAYOUT) -> None:
    """Create an empty change log, and the table that says which of its parts count."""
    columns = [("batch_id", "bigint"), *[(k, spec.types[k]) for k in spec.keys], ("op", "string"), ("changed_columns", "array<string>"),
               *[(c, t) for c, t in layout.data], ("attempt", "string")]
    spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in columns)).write.partitionBy("attempt").format("parquet").saveAsTable(log)
    spark.createDataFrame([], "micro string, attempt string").write.format("parquet").saveAsTable(f"{log}_commits")


def change_log_writer(log: str, table: DataFrame, spec: TableSpec, manifest: DataFrame, target: str,
                      layout: ChangeLayout = ACCOUNT_LAYOUT, failures_table: str | None = None):
    """The ``foreachBatch`` function that logs what each batch really changed in a live table.

    The table itself is never written: a key's state is its row in `table`, the state at the stream's start, or its last
    row in the log. Each try at a micro-batch writes a part of its own, which counts once the last step has noted it. A
    stop before that leaves a part that nobody reads, and a micro-batch that was noted is passed over."""
    def apply(batch: DataFrame, micro_id: int) -> None:
        spark, micro, attempt = batch.sparkSession, _mark(batch.sparkSession, micro_id), uuid.uuid4().hex
        if not spark.table(f"{log}_commits").filter(F.col("micro") == micro).isEmpty():
            return
        dec = _decoded(batch, manifest, layout)
        # Three steps below need the reduced changes, and working them out takes most of the time.
        reduced = stored(states.reduce_batches(dec.delivered.filter(F.col("target_table") == target), spec, layout.data_names), "batch-changes")
        named, keys = reduced.select(*spec.keys).distinct(), list(spec.keys)
        now = states.replay_log(table.join(named, keys, "left_semi"), committed_changes(spark, log).join(named, keys, "left_semi"), spec, layout.data_names)
        changed = states.reduced_changes(now, reduced, spec, layout.data_names)
        changed.withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy("attempt").format("parquet").saveAsTable(log)
        record_failures(spark, dec.failed_batches, failures_table)
        spark.createDataFrame([(micro, attempt)], "micro string, attempt string").coalesce(1).write.mode("append").format("parquet").saveAsTable(f"{log}_commits")
    return apply


def start_sync(stream: DataFrame, writer, checkpoint: str, available_now: bool = True,
               name: str | None = None) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def volume_batch_writer(table: str, manifest: DataFrame):
    """The ``foreachBatch`` function that maintains hourly change volume.

    The stored table holds row counts per (hour, target table, file kind, batch). A
    micro-batch replaces the rows of the batches it carries, so a replay after a restart
    rewrites the same counts instead of adding them again; redelivered copies of a change
    row count once because a batch arrives whole.
    """
    def apply(batch: DataFrame, micro_id: int) -> None:
        spark = batch.sparkSession
        if already_applied(spark, table, micro_id):
            return
        rows = distinct_rows(with_manifest(batch.select(*PLACE), manifest))
        w = F.window(F.col("delivered_at"), "1 hour")
        counts = (rows.groupBy(w.alias("w"), "target_table", "file_kind", "batch_id")
                  .agg(F.count(F.lit(1)).alias("n_rows"))
                  .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "target_table", "file_kind", "batch_id", "n_rows")).persist()
        try:
            W.rewrite_table(spark, table,
                            lambda t: t.join(counts.select("batch_id").distinct(), "batch_id", "left_anti")
                            .unionByName(counts),
                            extra_props={LAST_BATCH_PROP: _mark(spark, micro_id)})
        finally:
            counts.unpersist()
    return apply


VOLUME_SCHEMA = ("window_start timestamp_ntz, window_end timestamp_ntz, target_table string, "
                 "file_kind string, batch_id bigint, n_rows bigint")


def volume_view(stored: DataFrame) -> DataFrame:
    """Hourly volume per target table and file kind from the stored per-batch counts."""
    return (stored.groupBy("window_start", "window_end", "target_table", "file_kind")
            .agg(F.sum("n_rows").cast("bigint").alias("n_rows"),
                 F.count_distinct("batch_id").alias("n_batches")))

