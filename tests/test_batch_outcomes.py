"""Batches that can't be applied, requests between batches, and keys of several columns. Small inputs are made up here."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
import zstandard

from tablesync.jobs import landing_jobs, report_jobs
from tablesync.jobs.common import read_table
from tablesync.operators import live
from tablesync.plans.requests import TableState, apply_request
from tablesync.plans.timeline import sync_with_requests
from tablesync.sources import landing as L
from tablesync.spec import TableSpec

from . import models as M
from .helpers import decoded_rows, layout, rows_of


def _dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_report_equals_model(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    table, changes, manifest = (_dicts(read_table(spark, folder, t)) for t in ("account_versions", "account_changes", "batch_files"))
    rows, failed = M.decode(changes, manifest)
    missing = M.missing_times(changes, manifest)
    _, outcomes = M.sync_history(table, {p: r for p, r in rows.items() if p[0] not in missing})
    targets = {m["batch_id"]: m["target_table"] for m in manifest}
    want = {}
    for b in {c["batch_id"] for c in changes}:
        end = outcomes.get(b, 0)
        if b in missing:
            want[b] = (targets[b], False, "missing_column", missing[b], 0)
        elif b in failed:
            want[b] = (targets[b], False, "bad_cell", None, 0)
        else:
            want[b] = (targets[b], True, None, None, end) if isinstance(end, int) else (targets[b], False, *end, 0)
    report = _dicts(report_jobs.failed_batch_report(spark, folder))
    found = {r["batch_id"]: (r["target_table"], r["applied"], r["reason"], None if r["reason"] == "bad_cell" else r["detail"], r["n_dropped"])
             for r in report if r["source"] == "changes"}
    assert found == want
    assert {r["batch_id"] for r in report if r["source"] == "landing"} == {r["batch_id"] for r in _dicts(read_table(spark, folder, "landing_files"))}


ASKED = [
    (2, {"action": "truncate_before", "time_column": "synced_at", "at_time": dt.datetime(2026, 1, 5)}),
    (3, {"action": "add_column_with_default", "column_name": "score", "data_type": "double", "value_text": "0.5"}),
    (3, {"action": "copy_column", "column_name": "a", "new_name": "a_before"}),
    (3, {"action": "set_column_value", "column_name": "b", "value_text": "7"}),
    (4, {"action": "change_column_type", "column_name": "a", "data_type": "decimal(20,4)"}),
    (None, {"action": "set_column_value", "column_name": "score", "value_text": "NULL"}),
]


@pytest.mark.parametrize("last", [5, 6])
def test_requests_between_batches_equal_one_step_after_another(spark, last):
    spec = TableSpec.of([("id", "int"), ("a", "int"), ("b", "int"), ("synced_at", "timestamp_ntz")], ["id"])
    table = spark.createDataFrame([(k, k, k, dt.datetime(2026, 1, k)) for k in range(1, 9)] + [(9, 9, 9, None)], "id int, a int, b int, synced_at timestamp_ntz")
    batches = {1: ("replace", [{"id": "1", "a": "10"}, {"id": "20", "a": "20", "b": "1"}]), 2: ("update", [{"id": "2", "a": "22"}, {"id": "7", "b": "77"}]),
               3: ("delete", [{"id": "8"}, {"id": "30"}]), 4: ("replace", [{"id": "3", "a": "33"}, {"id": "8", "b": "88"}]), 5: ("update", [{"id": "3", "b": "NULL"}, {"id": "4", "a": "4"}])}
    files = [(b, 1, kind, rows) for b, (kind, rows) in batches.items()]
    asked = ASKED[:last]
    state = TableState(table, spec)
    for b in [*batches, None]:
        for place, r in asked:
            if place == b:
                state = apply_request(state, r)
        if b:
            rows = decoded_rows(spark, layout(), [f for f in files if f[0] == b]).rows
            state = TableState(live.sync_batches(state.df, rows, state.spec, ["a", "b"]), state.spec)
    out = sync_with_requests(table, decoded_rows(spark, layout(), files).rows, asked, spec, ["a", "b"])
    assert out.df.dtypes == state.df.dtypes and out.spec == state.spec and dict(out.spec.defaults) == {"score": "0.5"}
    assert rows_of(out.df) == rows_of(state.df)


def test_limits_follow_their_files_one_row_at_a_time(spark, sf001):
    names = ("account_id", "currency", "max_amount", "period", "updated_at")
    state = {(r["account_id"], r["currency"]): {n: r[n] for n in names[2:]} for r in _dicts(read_table(spark, sf001, "account_limits"))}
    files = L.decrypt(read_table(spark, sf001, "limit_files")).orderBy("batch_id", "file_no").collect()
    phase = {"replace": 0, "update": 1, "delete": 2}
    for b in sorted({f["batch_id"] for f in files}):
        rows, bad = [], False
        for f in sorted((f for f in files if f["batch_id"] == b), key=lambda f: (phase[f["file_kind"]], f["file_no"])):
            for cells in csv.DictReader(io.StringIO(L.open_plain(bytes(f["content"]), f["codec"]).read().decode(), newline="")):
                cells = {c: v for c, v in cells.items() if f["file_kind"] != "update" or v != f["unmodified_marker"]}
                typed = {c: None if v == f["null_marker"] else M.parse({"max_amount": "balance"}.get(c, c), v) for c, v in cells.items()}
                bad |= bool(cells) and any(typed[c] is None and v != f["null_marker"] for c, v in cells.items())
                bad |= f["file_kind"] == "replace" and None in (typed.get("account_id"), typed.get("currency"))
                rows.append((f["file_kind"], typed))
        for kind, row in [] if bad else rows:
            key = row.get("account_id"), row.get("currency")
            if kind == "replace":
                state[key] = {n: row.get(n) for n in names[2:]}
            elif kind == "update" and key in state:
                state[key].update({n: v for n, v in row.items() if n in names[2:]})
            elif kind == "delete":
                state.pop(key, None)
    found = {(r["account_id"], r["currency"]): {n: r[n] for n in names[2:]} for r in _dicts(landing_jobs.sync_encrypted_limits(spark, sf001))}
    assert found == state


def test_zstd_files_are_read_to_their_end():
    one, two = (zstandard.ZstdCompressor().compress(x * 1000) for x in (b"a,b\n", b"1,2\n"))
    assert L.open_plain(one + two, "zstd").read() == b"a,b\n" * 1000 + b"1,2\n" * 1000
    for cut in (one + two[:-5], one[: len(one) // 2]):
        with pytest.raises(ValueError, match="ends within a frame"):
            list(L.csv_batches(cut, "zstd", ["a", "b"]))
