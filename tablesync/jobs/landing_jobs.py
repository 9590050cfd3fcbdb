"""Jobs over raw change files still sitting in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablesync.functions.decode import parse_value
from tablesync.jobs.common import HISTORY_TABLE, LIVE_TABLE, configure, read_table, rejections, run_database, unusable
from tablesync.operators import live
from tablesync.plans.history_sync import sync_history
from tablesync.sinks import tables as W
from tablesync.sources import landing as L
from tablesync.sources.changes import decode_changes
from tablesync.spec import (ACCOUNT_LAYOUT, ACCOUNT_LIMITS, ACCOUNT_LIVE, ACCOUNT_VERSIONS, DELETE, EARLIEST_START, LIMIT_LAYOUT, REPLACE, UPDATE,
                            conform)
from tablesync.streaming.landing import landing_folder_writer
from tablesync.streaming.sync import start_sync

PARSED = ["file_name", "batch_id", "file_no", "line_no"] + L.CHANGE_COLUMNS


def _inputs(spark, base_dir):
    return read_table(spark, base_dir, "landing_files"), read_table(spark, base_dir, "batch_files")


def read_plain_change_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uncompressed landing files parsed into text change rows bound by header name."""
    return L.read_landing(*_inputs(spark, base_dir), codecs=("none",)).select(*PARSED)


def read_compressed_change_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landing file decompressed by its manifest codec and parsed."""
    return L.read_landing(*_inputs(spark, base_dir)).select(*PARSED)


def header_report(files: DataFrame) -> DataFrame:
    """Per file: the first required column missing from its header, and unknown names."""
    heads = L.file_headers(files)
    info = files.select("file_name", "file_kind", "target_table")
    j = heads.join(info, "file_name")
    h = F.col("header")
    hist = F.col("target_table") == HISTORY_TABLE
    needs_start = hist & F.col("file_kind").isin(EARLIEST_START, UPDATE, REPLACE)
    needs_end = hist & (F.col("file_kind") == DELETE)
    missing = (F.when(~F.array_contains(h, ACCOUNT_LAYOUT.key), F.lit(ACCOUNT_LAYOUT.key))
               .when(needs_start & ~F.array_contains(h, "op_start"), F.lit("op_start"))
               .when(needs_end & ~F.array_contains(h, "op_end"), F.lit("op_end")))
    known = F.array(*[F.lit(c) for c in L.CHANGE_COLUMNS])
    unknown = F.filter(h, lambda x: ~F.array_contains(known, x))
    return j.select("file_name", "file_kind", "target_table", missing.alias("missing"), unknown.alias("unknown"),
                    (missing.isNull() & (F.size(unknown) == 0)).alias("ok"))


def check_change_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each landing file's header holds the columns its kind and target require."""
    landing, manifest = _inputs(spark, base_dir)
    return header_report(L.with_codec(landing, manifest))


def file_changes(files: DataFrame, manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The decoded rows of change files, and the batches that can't be applied (batch_id, reason, detail): 'missing_column' if a
    header lacks a column that its kind needs, else 'bad_cell'. `files` has the files' content and their manifest entries."""
    dec = decode_changes(L.parse_files(files).drop("file_name"), manifest, ACCOUNT_LAYOUT, store=True)
    heads = header_report(files).filter(F.col("missing").isNotNull()).join(
        files.select("file_name", "batch_id", "file_no"), "file_name")
    missing = heads.groupBy("batch_id").agg(F.min_by("missing", "file_no").alias("detail"))
    return dec.rows.join(missing, "batch_id", "left_anti"), unusable(missing, dec.failed_batches)


def landing_changes(spark: SparkSession, base_dir: str, target: str) -> tuple[DataFrame, DataFrame]:
    """The decoded rows of one table's batches in the landing zone, and the batches that can't be applied."""
    landing, manifest = _inputs(spark, base_dir)
    return file_changes(L.with_codec(landing, manifest).filter(F.col("target_table") == target), manifest)


def follow_landing_folder(spark: SparkSession, folder: str, manifest: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the stored live table `table` current as change files arrive below `folder` under the manifest's names.

    Failed batches are listed in `<table>_failed_batches`. With `available_now` the stream ends when it has taken all files there are."""
    configure(spark)
    own = manifest.filter(F.col("target_table") == LIVE_TABLE)

    def apply(current: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows, failed = file_changes(files, own)
        return live.sync_batches(current, rows, ACCOUNT_LIVE, ACCOUNT_LAYOUT.data_names), failed

    writer = landing_folder_writer(table, folder, own, apply)
    return start_sync(L.folder_files(spark, folder, stream=True).select("file_name"), writer, checkpoint, available_now)


def sync_landing_to_live(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the live batches in the landing zone to the live table, batch by batch, and store it with the list of failed ones."""
    rows, failed = landing_changes(spark, base_dir, LIVE_TABLE)
    table = conform(read_table(spark, base_dir, LIVE_TABLE), ACCOUNT_LIVE)
    out = live.sync_batches(table, rows, ACCOUNT_LIVE, ACCOUNT_LAYOUT.data_names)
    return W.save_synced(spark, out, ACCOUNT_LIVE, W.qualified(LIVE_TABLE, run_database(spark)), failed)


def sync_landing_to_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the history batches in the landing zone to the history table, batch by batch, and store it with the list of failed ones."""
    rows, failed = landing_changes(spark, base_dir, HISTORY_TABLE)
    table = conform(read_table(spark, base_dir, HISTORY_TABLE), ACCOUNT_VERSIONS)
    out, outcomes = sync_history(table, rows, ACCOUNT_VERSIONS, ACCOUNT_LAYOUT.data_names)
    failed = failed.unionByName(rejections(spark, outcomes))
    return W.save_synced(spark, out, ACCOUNT_VERSIONS, W.qualified(HISTORY_TABLE, run_database(spark)), failed)


def _limit_files(spark, base_dir, kind=None):
    """The limits' change files, one row each, and their parsed rows. The secret keys stay in their column: no plan or log shows one."""
    files = read_table(spark, base_dir, "limit_files").dropDuplicates(["batch_id", "file_no"]).withColumn("target_table", F.lit("account_limits"))
    if kind is not None:
        files = files.filter(F.col("file_kind") == kind)
    return files, L.parse_files(L.decrypt(files), LIMIT_LAYOUT.cell_names).drop("file_name")


def delete_limits_any_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the limits' delete files as a store does that ignores case in text keys, so that 'eur' removes 'EUR'.

    `n_alike` counts the remaining limits that such a store can't tell apart: above 1, the table can't move there as it is."""
    files, parsed = _limit_files(spark, base_dir, DELETE)
    markers = files.select("batch_id", "file_no", "file_kind", "null_marker")
    deletes = parsed.join(markers, ["batch_id", "file_no"]).select(
        "file_kind", *[F.when(F.col(k) != F.col("null_marker"), parse_value(F.col(k), t)).alias(k) for k, t in LIMIT_LAYOUT.keys])
    limits = read_table(spark, base_dir, "account_limits")
    return live.count_alike(live.delete_by_key(limits, deletes, ACCOUNT_LIMITS, ignore_case=True), ACCOUNT_LIMITS, "n_alike")


def sync_encrypted_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the spending limits up to date from encrypted change files, keyed by account and currency.

    Stores the table under its key, with the list of failed batches."""
    files, parsed = _limit_files(spark, base_dir)
    dec = decode_changes(parsed, files.drop("secret_key", "content"), LIMIT_LAYOUT, store=True)
    out = live.sync_batches(conform(read_table(spark, base_dir, "account_limits"), ACCOUNT_LIMITS), dec.rows, ACCOUNT_LIMITS, LIMIT_LAYOUT.data_names)
    return W.save_synced(spark, out, ACCOUNT_LIMITS, W.qualified("account_limits", run_database(spark)), dec.failed_batches)
