"""Loading the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.json_text import is_json
from tablesync.jobs.common import run_database
from tablesync.sinks import tables as W

EVENTS_PER_BATCH = 100


def load_json_events(events: DataFrame) -> DataFrame:
    """Store the events whose batch holds only valid JSON in `props`, each distinct row once.

    A batch is a range of event ids. The table records that `props` is a JSON column, whose text stays as it is; batches
    that were refused are listed beside it with their smallest malformed event."""
    spark = events.sparkSession
    batch = F.expr(f"(event_id - pmod(event_id, {EVENTS_PER_BATCH})) div {EVENTS_PER_BATCH}")
    malformed = events.select(batch.alias("batch_id"), "event_id", "props").filter(F.col("props").isNotNull()).filter(~is_json("props"))
    name = W.qualified("events", run_database(spark))
    failed = f"{name}_failed_batches"
    malformed.groupBy("batch_id").agg(F.min("event_id").alias("first_malformed")).write.format("parquet").saveAsTable(failed)
    good = events.withColumn("batch_id", batch).join(spark.table(failed), "batch_id", "left_anti").select(*events.columns)
    good.distinct().write.format("parquet").saveAsTable(name)
    W.set_properties(spark, name, {W.JSON_PROP: "props"})
    return spark.table(name)
