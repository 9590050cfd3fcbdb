"""Writing change rows as compressed change files, the format that `tablesync.sources.landing` reads.

A file holds rows of one kind: CSV with a header, every cell quoted. Spark writes the files from all tasks at once,
and none holds more than a set number of rows, as a reader takes a file as a whole. A manifest says what each file is
and which texts stand for NULL and for cells that an update leaves alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.sources.landing import parse_files
from tablesync.spec import DELETE, REPLACE, UPDATE, ChangeLayout

ROWS_PER_FILE = 200_000


def cell_text(value: Column, type_name: str) -> Column:
    """A typed value as the text that decodes to it again."""
    return F.base64(value) if type_name == "binary" else value.cast("string")


def free_markers(rows: DataFrame, columns, words=("null", "unmodified")) -> list[str]:
    """For each word a marker that no text in `columns` equals: the word and one more '_' than follow it in any cell that
    consists of nothing else."""
    longest = [F.max(F.greatest(F.lit(-1), *[F.when(F.col(c).rlike(rf"\A{w}_*\z"), F.length(c) - len(w)) for c in columns])) for w in words]
    found = rows.agg(*longest).first()
    return [w + "_" * ((-1 if n is None else n) + 1) for w, n in zip(words, found)]


def write_change_files(changes: DataFrame, layout: ChangeLayout, columns, folder: str, batch_id: int, target: str,
                       rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write one batch of change rows below `folder` and return its manifest, a row per file.

    `changes` has the key, `file_kind`, `modified` and the typed data cells in `columns`. Replace files hold all of them, update
    files mark those that `modified` doesn't list, delete files hold the key alone."""
    spark, keys = changes.sparkSession, [k for k, _ in layout.keys]
    types = dict(layout.cells)
    texts = changes.select("file_kind", "modified", *[cell_text(F.col(c), types[c]).alias(c) for c in keys + list(columns)])
    null, unmodified = free_markers(texts, keys + list(columns))
    for kind in (REPLACE, UPDATE, DELETE):
        cells = [F.coalesce(c, F.lit(null)).alias(c) for c in keys]
        if kind != DELETE:
            left_alone = F.lit(kind == UPDATE)
            cells += [F.when(left_alone & ~F.array_contains("modified", c), F.lit(unmodified)).otherwise(F.coalesce(c, F.lit(null))).alias(c)
                      for c in columns]
        (texts.filter(F.col("file_kind") == kind).select(*cells).write
         .options(header=True, quoteAll=True, escape='"', emptyValue="", compression="gzip", maxRecordsPerFile=rows_per_file,
                  ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{folder}/file_kind={kind}"))
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv.gz").load(folder)
             .select(F.col("path").alias("file_name"), "file_kind"))
    # One row per file.
    number = F.row_number().over(Window.orderBy("file_kind", "file_name")) - 1
    return files.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"), number.alias("file_no"), "file_kind", "file_name", F.lit(target).alias("target_table"),
        F.lit(null).alias("null_marker"), F.when(F.col("file_kind") == UPDATE, F.lit(unmodified)).alias("unmodified_marker"),
        F.lit("gzip").alias("codec"), F.current_timestamp().cast("timestamp_ntz").alias("delivered_at"))


def read_batch(spark: SparkSession, folder: str, manifest: DataFrame, columns) -> DataFrame:
    """The text change rows of the files that `write_change_files` wrote."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv.gz").load(folder).select(F.col("path").alias("file_name"), "content")
    return parse_files(files.join(manifest, "file_name"), columns).drop("file_name")
