"""Stream sinks: several batches per micro-batch, restarts and replayed micro-batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablesync.jobs.common import scratch_dir
from tablesync.streaming import sync as S

from .helpers import UNM, change_frame, layout

FILES = [(1, 0, "replace", [{"id": "1", "a": "1", "b": "1"}, {"id": "2", "a": "2", "b": "2"}]),
         (2, 0, "delete", [{"id": "1"}]),
         (3, 0, "replace", [{"id": "1", "a": "10", "b": "10"}]),
         (3, 1, "update", [{"id": "2", "a": UNM, "b": "20"}]),
         (4, 0, "update", [{"id": "1", "a": "11", "b": UNM}])]


def _stage(spark, changes, folder, lo, hi):
    changes.filter(F.col("batch_id").between(lo, hi)).coalesce(1).write.mode("append").parquet(folder)


def test_a_micro_batch_may_take_all_files_that_arrived(spark):
    changes, _ = change_frame(spark, layout(), FILES)
    folder, taken = scratch_dir(spark, "in"), []
    changes.repartition(3).write.parquet(folder)
    stream = S.read_change_stream(spark, folder, changes.schema, None)
    S.start_sync(stream, lambda batch, n: taken.append((n, batch.count())), scratch_dir(spark, "ckpt")).awaitTermination()
    assert taken == [(0, 6)]
