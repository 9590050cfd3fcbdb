"""Applying schema changes, migrations and truncations in request order.

Requests are a short list of metadata (one row each), so they are read on the driver and
dispatched to the operators; the rows of the tables never leave the executors. Each request
either applies to the table as the previous requests left it, or fails with a message and
leaves it unchanged; later requests still run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.operators import evolve as E
from tablesync.operators import history as H
from tablesync.operators import live, modes
from pyspark.errors import AnalysisException, ArithmeticException, DateTimeException, NumberFormatException, SparkRuntimeException

from tablesync.sinks.scratch import checkpoint_root
from tablesync.spec import HISTORY, LIVE, SOFT_DELETE, TableSpec, instant


@dataclass
class TableState:
    df: DataFrame
    spec: TableSpec


def _value(text):
    return None if text is None or text == "NULL" else text


def _respec(df: DataFrame, spec: TableSpec, mode=None, keys=None) -> TableSpec:
    """The definition of a table after a change: columns that are still there keep their defaults."""
    columns = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    defaults = {c: v for c, v in spec.defaults if c in df.columns}
    return TableSpec.of(columns, keys if keys is not None else spec.keys, mode or spec.mode, defaults, spec.system)


def apply_request(state: TableState, r) -> TableState:
    """One request against one table; raises when it does not apply."""
    df, spec, a = state.df, state.spec, r["action"]
    sysc = spec.system
    if a == "truncate_before":
        return TableState(live.truncate_before(df, r["time_column"], instant(r["at_time"])), spec)
    if a == "soft_truncate_before":
        if r["flag_column"] not in df.columns:
            raise ValueError(f"no flag column {r['flag_column']}")
        return TableState(live.soft_truncate_before(df, r["time_column"], instant(r["at_time"]), r["flag_column"]), spec)
    if a == "add_column_with_default":
        out, new = E.add_column_with_default(df, spec, r["column_name"], r["data_type"], _value(r["value_text"]))
        return TableState(out, new)
    if a == "rename_column":
        out, new = E.rename_column(df, spec, r["column_name"], r["new_name"])
        return TableState(out, new)
    if a == "copy_column":
        out = E.copy_column(df, r["column_name"], r["new_name"])
        return TableState(out, _respec(out, spec))
    if a == "set_column_value":
        return TableState(E.set_column_value(df, r["column_name"], _value(r["value_text"])), spec)
    if a == "change_column_type":
        out = E.change_column_type(df, spec, r["column_name"], r["data_type"])
        return TableState(out, _respec(out, spec))
    if a == "drop_column":
        out = E.drop_columns(df, spec, [r["column_name"]])
        return TableState(out, _respec(out, spec))
    if a == "history_add_column":
        _need(spec, HISTORY, a)
        out = H.add_column(df, spec, r["column_name"], r["data_type"], _value(r["value_text"]), r["at_time"])
        return TableState(out, _respec(out, spec))
    if a == "history_drop_column":
        _need(spec, HISTORY, a)
        return TableState(H.drop_column(df, spec, r["column_name"], r["at_time"]), spec)
    if a == "live_to_soft_delete":
        _need(spec, LIVE, a)
        out = modes.live_to_soft_delete(df, r["flag_column"])
        return TableState(out, _respec(out, spec, SOFT_DELETE))
    if a == "live_to_history":
        _need(spec, LIVE, a)
        out = modes.live_to_history(df, r["at_time"], sysc)
        return TableState(out, _respec(out, spec, HISTORY))
    if a == "soft_delete_to_live":
        _need(spec, SOFT_DELETE, a)
        out = modes.soft_delete_to_live(df, r["flag_column"])
        return TableState(out, _respec(out, spec, LIVE))
    if a == "soft_delete_to_history":
        _need(spec, SOFT_DELETE, a)
        out = modes.soft_delete_to_history(df, r["flag_column"], r["time_column"], sysc)
        return TableState(out, _respec(out, spec, HISTORY))
    if a == "history_to_live":
        _need(spec, HISTORY, a)
        keep = str(r["value_text"]).strip().lower() == "true"
        out = modes.history_to_live(df, spec.keys, keep_deleted_rows=keep, system=sysc)
        return TableState(out, _respec(out, spec, LIVE))
    if a == "history_to_soft_delete":
        _need(spec, HISTORY, a)
        out = modes.history_to_soft_delete(df, spec.keys, r["flag_column"], sysc)
        return TableState(out, _respec(out, spec, SOFT_DELETE))
    raise ValueError(f"unknown action {a}")


def _need(spec: TableSpec, mode: str, action: str):
    if spec.mode != mode:
        raise ValueError(f"{action} needs a {mode} table; this one is {spec.mode}")


def apply_requests(tables: dict[str, TableState], requests: DataFrame, checkpoint: bool = True):
    """Apply requests in ``request_id`` order. Returns the final states and one outcome row
    per request: whether it applied, the error otherwise, and the table's row and column
    count afterwards. Each applied state is checkpointed, so errors surface at the request
    that causes them and lineage stays short."""
    outcomes = []
    if checkpoint:
        checkpoint_root(requests.sparkSession)
    for r in requests.orderBy("request_id").collect():
        name = r["target_table"]
        state = tables.get(name)
        if state is None and r["action"] == "truncate_before":
            outcomes.append((r["request_id"], r["action"], name, True, None, 0, None))  # nothing to remove
            continue
        if state is None:
            outcomes.append((r["request_id"], r["action"], name, False, "no such table", None, None))
            continue
        try:
            nxt = apply_request(state, r)
            df = nxt.df.checkpoint() if checkpoint else nxt.df
            nxt = TableState(df, nxt.spec)
            n = df.count()
        except (ValueError, AnalysisException, SparkRuntimeException, NumberFormatException, ArithmeticException, DateTimeException) as e:
            # The request itself is at fault; whatever else fails, a lost executor for one, ends the run.
            outcomes.append((r["request_id"], r["action"], name, False, str(e), None, None))
            continue
        tables[name] = nxt
        outcomes.append((r["request_id"], r["action"], name, True, None, n, len(nxt.df.columns)))
    return tables, outcomes


OUTCOME_SCHEMA = ("request_id bigint, action string, target_table string, ok boolean, error string, "
                  "n_rows bigint, n_columns int")
