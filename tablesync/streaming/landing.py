"""Keeping a stored table current from a folder in which raw change files arrive.

The files of a batch may arrive in any order and over several micro-batches. The names that have arrived are noted in a
table of their own, and a batch is applied once all its files are there. The stored table records the last batch it
holds in the same swap that brings the batch's rows, so that a repeated micro-batch, a restart or a new checkpoint never applies
one twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.sinks import tables as W
from tablesync.sources.landing import folder_files
from tablesync.streaming.sync import record_failures

LAST_CHANGE_PROP = "tablesync.last_change_batch"


def landing_folder_writer(table: str, folder: str, manifest: DataFrame, apply: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]):
    """The ``foreachBatch`` function that takes newly arrived files (file_name) of `folder` into the stored table.

    `manifest` lists all files that batches for this table consist of. `apply` takes the table's rows and the files of one or more
    batches, and returns the new rows and the failed batches (batch_id, ...). Batches arrive and are applied in the order of their ids; one
    that still lacks a file holds back those after it.

    A file that can't be read stops the stream with an error that names it, after the batches before its own were applied. Once
    the file is replaced, a restart goes on with it.
    """
    arrived = f"{table}_arrived_files"
    entries = manifest.dropDuplicates(["batch_id", "file_no"])

    def waiting(spark) -> DataFrame:
        """The files of batches that the table doesn't hold yet, and whether each is there."""
        last = W.properties(spark, table).get(LAST_CHANGE_PROP)
        new = entries if last is None else entries.filter(F.col("batch_id") > int(last))
        return new.join(spark.table(arrived).distinct().withColumn("here", F.lit(True)), "file_name", "left")

    def bring(spark, batch_ids: list[int]) -> None:
        files = waiting(spark).filter(F.col("batch_id").isin(batch_ids)).drop("here")
        names = [r["file_name"] for r in files.select("file_name").collect()]
        if not names:
            return
        loaded = folder_files(spark, folder, names).join(files, "file_name")

        def change(current: DataFrame) -> DataFrame:
            rows, failed = apply(current, loaded)
            record_failures(spark, failed, f"{table}_failed_batches")
            return rows

        W.rewrite_table(spark, table, change, extra_props={LAST_CHANGE_PROP: batch_ids[-1]})

    def take(batch: DataFrame, micro_id: int) -> None:
        spark = batch.sparkSession
        W.finish_swap(spark, table)
        names = batch.select("file_name")
        if spark.catalog.tableExists(arrived):
            names = names.join(spark.table(arrived), "file_name", "left_anti")
        # Not coalesce: one task would then join the parts one after another and hold the memory of each.
        names.repartition(1).write.mode("append").format("parquet").saveAsTable(arrived)
        spark.catalog.refreshTable(arrived)
        # Only batches with a file that arrived since the last whole one.
        batches = (waiting(spark).groupBy("batch_id").agg(F.count("here").alias("n_here"), F.count(F.lit(1)).alias("n"))
                   .filter("n_here > 0").orderBy("batch_id").collect())
        whole = []
        for b in batches:
            if b["n_here"] < b["n"]:
                break
            whole.append(b["batch_id"])
        if not whole:
            return
        try:
            bring(spark, whole)
        except Exception:
            if len(whole) == 1:
                raise
            for batch_id in whole:
                bring(spark, [batch_id])
    return take
