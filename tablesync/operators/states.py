"""What a sequence of batches made of each key, batch by batch.

The live operators fold all batches at once and keep the end result only. Here the steps between are
kept: one row for each key and batch that names it. Changes are first reduced to such rows, partially
before the shuffle, so the window over a key's batches never sees its single changes.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.operators.live import reduce_changes, sync_order
from tablesync.spec import DELETE, REPLACE, TableSpec, max_ts, min_ts, minus_micro


def _columns(spec: TableSpec, change_columns) -> list[str]:
    return [c for c in change_columns if c in spec.types and c not in spec.keys]


def reduce_batches(changes: DataFrame, spec: TableSpec, change_columns) -> DataFrame:
    """One row for each key and batch that names it, with what the batch does to the key. Copies of a change count once."""
    return reduce_changes(sync_order(changes), replace(spec, keys=(*spec.keys, "batch_id")), _columns(spec, change_columns))


def batch_states(table: DataFrame, reduced: DataFrame, spec: TableSpec, change_columns) -> DataFrame:
    """(keys, batch_id, before, after) for each row of `reduce_batches`: structs of the change columns as they
    were before and after the batch, NULL where the table lacks the key. Batches apply as in `live.sync_batches`."""
    spec.require_key()
    keys, cols = list(spec.keys), _columns(spec, change_columns)
    base = table.select(*keys, F.struct(*cols).alias("__base"))
    by_batch = Window.partitionBy(*keys).orderBy("batch_id")
    so_far = by_batch.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = reduced.join(base, keys, "left").select(
        *keys, "batch_id", "__base", F.last("__exist", ignorenulls=True).over(so_far).alias("__exist"),
        *[F.last(f"__set_{c}", ignorenulls=True).over(so_far).alias(f"__set_{c}") for c in cols])
    values = F.struct(*[F.when(F.col(f"__set_{c}").isNotNull(), F.col(f"__set_{c}")["v"]).otherwise(F.col("__base")[c])
                        .cast(spec.types[c]).alias(c) for c in cols])
    there = F.when(F.col("__exist").isNull(), F.col("__base").isNotNull()).otherwise(F.col("__exist") == REPLACE)
    after = steps.select(*keys, "batch_id", "__base", F.when(there, values).alias("after"))
    first = F.row_number().over(by_batch) == 1
    return after.select(*keys, "batch_id", F.when(first, F.col("__base")).otherwise(F.lag("after").over(by_batch)).alias("before"), "after")


def batch_changes(table: DataFrame, changes: DataFrame, spec: TableSpec, change_columns) -> DataFrame:
    """`reduced_changes` of decoded change rows."""
    return reduced_changes(table, reduce_batches(changes, spec, change_columns), spec, change_columns)


def reduced_changes(table: DataFrame, reduced: DataFrame, spec: TableSpec, change_columns) -> DataFrame:
    """A log of what each batch really changed: (batch_id, keys, op, changed_columns, change columns).

    `op` is insert, update or delete; `changed_columns` is filled for updates only. The change columns hold the whole row
    after the batch, NULL after a delete. A key that a batch leaves as it was has no row."""
    cols = _columns(spec, change_columns)
    b, a = F.col("before"), F.col("after")
    op = F.when(b.isNull(), "insert").when(a.isNull(), DELETE).otherwise("update")
    differ = F.array_compact(F.array(*[F.when(b.isNotNull() & a.isNotNull() & ~b[c].eqNullSafe(a[c]), F.lit(c)) for c in cols]))
    return (batch_states(table, reduced, spec, cols).filter(~b.eqNullSafe(a))
            .select("batch_id", *spec.keys, op.alias("op"), differ.alias("changed_columns"), *[a[c].alias(c) for c in cols]))


def replay_log(table: DataFrame, log: DataFrame, spec: TableSpec, change_columns) -> DataFrame:
    """(keys, change columns) of the table after the changes in a log of `batch_changes`."""
    keys, cols = list(spec.keys), _columns(spec, change_columns)
    last = log.groupBy(*keys).agg(F.max_by(F.struct("op", *cols), "batch_id").alias("__last"))
    new = F.col("__last")
    return (table.select(*keys, *cols).join(last, keys, "full").filter(new.isNull() | (new["op"] != DELETE))
            .select(*keys, *[F.when(new.isNull(), F.col(c)).otherwise(new[c]).alias(c) for c in cols]))


def feed_to_history(table: DataFrame, changes: DataFrame, effective: DataFrame, spec: TableSpec, change_columns) -> DataFrame:
    """The history that a live table would have had, from its first state and its batches.

    `effective` gives each batch's moment (batch_id, at), which never falls from one batch to the next. Of batches with one
    moment only the last one's state shows. There is one version per unbroken stretch of time with equal values, under the
    history columns of `spec.system`; what was there from the start begins at the earliest time that tables hold."""
    keys, cols, s = list(spec.keys), _columns(spec, change_columns), spec.system
    touched = batch_states(table, reduce_batches(changes, spec, cols), spec, cols).join(effective, "batch_id")
    moments = touched.groupBy(*keys, "at").agg(F.max_by(F.struct(F.col("after").alias("state")), "batch_id")["state"].alias("state"))
    first = table.select(*keys, min_ts().alias("at"), F.struct(*[F.col(c).cast(spec.types[c]).alias(c) for c in cols]).alias("state"))
    by_time = Window.partitionBy(*keys).orderBy("at")
    turns = (first.unionByName(moments).withColumn("__earlier", F.lag("state").over(by_time))
             .filter(~F.col("state").eqNullSafe(F.col("__earlier"))).withColumn("__next", F.lead("at").over(by_time)))
    return turns.filter(F.col("state").isNotNull()).select(
        *keys, F.col("at").alias(s.start), F.coalesce(minus_micro(F.col("__next")), max_ts()).alias(s.end),
        F.col("__next").isNull().alias(s.active), *[F.col("state")[c].alias(c) for c in cols])
