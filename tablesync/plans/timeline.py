"""Live batches with table-wide requests between them.

A request, such as a truncation or a new column, changes the table as it stands between two batches. The batches
between two requests form a stretch. All changes are reduced to one row per key and stretch in one aggregation, and
meet the table in one join; from there on, each stretch and each request is a projection. So the number of
requests adds no pass over the table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.operators import live
from tablesync.plans.requests import TableState, apply_request
from tablesync.spec import REPLACE, TableSpec, instant

#: Requests that leave a live table with the columns that change files carry.
ACTIONS = ("truncate_before", "soft_truncate_before", "add_column_with_default", "copy_column", "set_column_value", "change_column_type")
_HERE, _STRETCHES = "__here", "__stretches"


def _apply_stretch(state: TableState, number: int, change_columns) -> TableState:
    """Apply the changes of one stretch. Keys that the table lacks stay in the frame, not here, as a later stretch may bring them back."""
    change = F.col(_STRETCHES)[number]
    exist = change["__exist"]
    here = F.when(exist.isNotNull(), exist == REPLACE).otherwise(F.col(_HERE))
    columns = []
    for name, dtype in state.spec.columns:
        if name in state.spec.keys:
            columns.append(F.col(name))
            continue
        if name in change_columns:
            new = change[f"__set_{name}"]
            value = F.when(new.isNotNull(), new["v"].cast(dtype)).otherwise(F.col(name))
        else:
            value = F.when(exist == REPLACE, F.lit(state.spec.default_of(name)).cast(dtype)).otherwise(F.col(name))
        columns.append(F.when(here, value).alias(name))
    return TableState(state.df.select(*columns, here.alias(_HERE), _STRETCHES), state.spec)


def _apply_between(state: TableState, request) -> TableState:
    if request["action"] == "truncate_before":
        old = F.coalesce(F.col(request["time_column"]) < instant(request["at_time"]), F.lit(False))
        return TableState(state.df.withColumn(_HERE, F.col(_HERE) & ~old), state.spec)
    after = apply_request(state, request)
    spec = after.spec.with_columns([(n, t) for n, t in after.spec.columns if n not in (_HERE, _STRETCHES)])
    return TableState(after.df, spec)


def sync_with_requests(table: DataFrame, rows: DataFrame, requests: list, spec: TableSpec, change_columns) -> TableState:
    """Apply decoded live changes batch by batch, and each of `requests` right before its batch.

    `requests` lists (batch_id, request) in the order in which they apply; a request without a batch comes after all of them.
    Rows inserted after a column was added have its default. Returns the table with its definition, defaults included.
    """
    spec.require_key()
    keys = list(spec.keys)
    places = sorted({b for b, _ in requests if b is not None})
    columns = [c for c in change_columns if c in spec.types and c not in keys]
    stretch = F.lit(0)
    for place in places:
        stretch = stretch + (F.col("batch_id") >= place).cast("int")
    reduced = live.reduce_changes(live.sync_order(rows).withColumn("__stretch", stretch), replace(spec, keys=(*keys, "__stretch")), columns)
    change = F.struct("__exist", *[f"__set_{c}" for c in columns])
    per_key = reduced.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("__stretch", change))).alias(_STRETCHES))
    joined = table.select(*spec.names, F.lit(True).alias(_HERE)).join(per_key, keys, "full")
    state = TableState(joined.withColumn(_HERE, F.coalesce(_HERE, F.lit(False))), spec)
    for number, place in enumerate([*places, None]):
        state = _apply_stretch(state, number, columns)
        for _, request in [r for r in requests if r[0] == place]:
            state = _apply_between(state, request)
    return TableState(state.df.filter(_HERE).select(*state.spec.names), state.spec)
