"""What a stream over a landing folder notes of its files."""

from __future__ import annotations

import uuid

from pyspark import TaskContext
from pyspark.sql import functions as F

from tablesync.streaming.landing import landing_folder_writer


def test_arrived_files_are_compared_in_several_tasks(spark):
    """The made-up file names tell which task read them."""
    table = f"landing_{uuid.uuid4().hex[:10]}"
    spark.range(1).write.format("parquet").saveAsTable(table)
    manifest = spark.createDataFrame([], "batch_id bigint, file_no int, file_name string")
    name = F.udf(lambda n: f"{n}-{TaskContext.get().taskAttemptId()}")
    take = landing_folder_writer(table, "unused", manifest, lambda current, files: (current, files))
    take(spark.range(0, 4, 1, 4).select(name("id").alias("file_name")), 0)
    names = [r["file_name"].split("-") for r in spark.table(f"{table}_arrived_files").collect()]
    assert sorted(n for n, _ in names) == ["0", "1", "2", "3"]
    assert len({task for _, task in names}) == 4
