"""States between batches, change logs, repairs, and keys and texts compared or checked in special ways. Inputs are made up here."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
import re
from collections import Counter

import pytest

from tablesync.functions.json_text import valid_json
from tablesync.jobs import event_jobs, landing_jobs
from tablesync.jobs.common import read_table, run_database
from tablesync.operators import history, live, states
from tablesync.sinks import tables as W
from tablesync.sources import landing as L
from tablesync.spec import HISTORY, TableSpec
from tablesync.streaming import sync as S

from .helpers import MAX, MIN, change_frame, decoded_rows, layout, live_spec, rows_of

TABLE = [(1, 10, 10), (2, 20, None), (3, 30, 30), (7, 70, 70)]
SCHEMA = "id int, a int, b int"


def _feed(seed: int):
    """Random batches in which one key has a third of all rows."""
    pick = random.Random(seed)
    files = []
    for batch in range(1, 7):
        for number, kind in enumerate(pick.sample(["replace", "update", "delete"], 2), start=1):
            records = []
            for _ in range(pick.randint(1, 4)):
                row = {"id": str(pick.choice([7, 7, 7, 1, 2, 3, 4, 5, 6]))}
                if kind != "delete":
                    row |= {c: pick.choice(["1", "2", "NULL", "unm" if kind == "update" else "3"]) for c in "ab"}
                records.append(row)
            files.append((batch, number, kind, records))
    return files


def _after_each_batch(spark, files):
    """The table after every batch, each applied on its own."""
    table, found = spark.createDataFrame(TABLE, SCHEMA), {0: {r[0]: r[1:] for r in TABLE}}
    for b in sorted({f[0] for f in files}):
        rows = decoded_rows(spark, layout(), [f for f in files if f[0] == b]).rows
        now = rows_of(live.sync_batches(table, rows, live_spec(), ["a", "b"]))
        table, found[b] = spark.createDataFrame(now, SCHEMA), {r[0]: r[1:] for r in now}
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_log_and_history_equal_one_batch_after_another(spark, seed):
    files = _feed(seed)
    steps = _after_each_batch(spark, files)
    want = {}
    for b in range(1, 7):
        old, new = steps[b - 1], steps[b]
        for k in old.keys() | new.keys():
            if old.get(k) != new.get(k):
                op = "insert" if k not in old else "update" if k in new else "delete"
                want[b, k] = (op, [c for i, c in enumerate("ab") if op == "update" and old[k][i] != new[k][i]], *new.get(k, (None, None)))
    table, rows = spark.createDataFrame(TABLE, SCHEMA), decoded_rows(spark, layout(), files).rows
    log = states.batch_changes(table, rows, live_spec(), ["a", "b"])
    assert {(r["batch_id"], r["id"]): (r["op"], r["changed_columns"], r["a"], r["b"]) for r in log.collect()} == want
    assert {r[0]: r[1:] for r in rows_of(states.replay_log(table, log, live_spec(), ["a", "b"]))} == steps[6]

    # Batches 3 and 4 take effect together, so what was there only between them never shows.
    moments = {b: dt.datetime(2026, 1, max(b, 4) if b == 3 else b) for b in range(1, 7)}
    effective = spark.createDataFrame(list(moments.items()), "batch_id bigint, at timestamp_ntz")
    versions = states.feed_to_history(table, rows, effective, live_spec(), ["a", "b"]).collect()
    for b in (0, 1, 2, 4, 5, 6):
        at = moments.get(b, MIN)
        assert {r["id"]: (r["a"], r["b"]) for r in versions if r["valid_from"] <= at <= r["valid_to"]} == steps[b]
    assert {r["id"] for r in versions if r["is_active"]} == steps[6].keys() and all((r["valid_to"] == MAX) == r["is_active"] for r in versions)
    for r in versions:
        assert not any(o["id"] == r["id"] and o["valid_to"] + dt.timedelta(microseconds=1) == r["valid_from"] and (o["a"], o["b"]) == (r["a"], r["b"])
                       for o in versions if o["valid_to"] != MAX)


def test_change_log_counts_each_micro_batch_once(spark, monkeypatch):
    lay, spec = layout(), live_spec()
    files = _feed(3)
    changes, manifest = change_frame(spark, lay, files)
    table, log = spark.createDataFrame(TABLE, SCHEMA), W.qualified("changes", run_database(spark))
    S.create_change_log(spark, log, spec, lay)
    write = S.change_log_writer(log, table, spec, manifest, "t", lay)
    write(changes.filter("batch_id <= 3"), 0)
    write(changes.filter("batch_id <= 3"), 0)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as broken, pytest.raises(InterruptedError):
        broken.setattr(S, "record_failures", stop)
        write(changes.filter("batch_id > 3"), 1)
    write(changes.filter("batch_id > 3"), 1)
    want = states.batch_changes(table, decoded_rows(spark, lay, files).rows, spec, ["a", "b"])
    order = ["batch_id", "id", "op", "a", "b"]
    assert rows_of(S.committed_changes(spark, log), *order) == rows_of(want, *order)


def test_change_log_reduces_changes_once_and_heeds_no_copies(spark, monkeypatch):
    lay, spec, calls = layout(), live_spec(), []
    changes, manifest = change_frame(spark, lay, _feed(5))
    table = spark.createDataFrame(TABLE, SCHEMA)
    monkeypatch.setattr(S, "stored", lambda df, purpose, f=S.stored: calls.append(purpose) or f(df, purpose))
    found = []
    for given in (changes, changes.union(changes)):
        log = W.qualified("changes", run_database(spark))
        S.create_change_log(spark, log, spec, lay)
        S.change_log_writer(log, table, spec, manifest, "t", lay)(given, 0)
        found.append(rows_of(S.committed_changes(spark, log), "batch_id", "id", "op", "a", "b"))
    assert found[0] == found[1] and found[0] and calls == ["batch-changes"] * 2


def test_repair_mends_versions_across_months_and_is_stable(spark):
    spec = TableSpec.of([("id", "int"), ("valid_from", "timestamp_ntz"), ("valid_to", "timestamp_ntz"), ("is_active", "boolean")], ["id"], HISTORY)
    day, micro = (lambda month, d: dt.datetime(2026, month, d)), dt.timedelta(microseconds=1)
    rows = [(1, day(1, 1), None, True), (1, day(1, 9), day(3, 1), None), (1, day(2, 5), day(2, 7), True), (1, day(6, 1), dt.datetime(9999, 12, 31), False),
            (2, day(1, 1), day(1, 2), True), (3, day(1, 1), None, None)]
    want = [(1, day(1, 1), day(1, 9) - micro, False), (1, day(1, 9), day(2, 5) - micro, False), (1, day(2, 5), day(2, 7), False), (1, day(6, 1), MAX, True),
            (2, day(1, 1), day(1, 2), False), (3, day(1, 1), MAX, True)]
    mended = history.repair(spark.createDataFrame(rows, "id int, valid_from timestamp_ntz, valid_to timestamp_ntz, is_active boolean"), spec)
    assert rows_of(mended) == want
    assert rows_of(history.repair(mended, spec)) == want


def test_deletes_heed_case_unless_asked_not_to(spark):
    spec = TableSpec.of([("id", "int"), ("code", "string")], ["id", "code"])
    table = spark.createDataFrame([(1, "EUR"), (1, "eur"), (1, "eur "), (1, "ÉCU"), (2, "EUR"), (2, "Eur")], "id int, code string")
    gone = spark.createDataFrame([("delete", 1, "eur"), ("delete", 1, "écu"), ("delete", None, "eur"), ("delete", 2, None), ("update", 2, "eur")],
                                 "file_kind string, id int, code string")
    assert rows_of(live.delete_by_key(table, gone, spec)) == [(1, "EUR"), (1, "eur "), (1, "ÉCU"), (2, "EUR"), (2, "Eur")]
    left = live.delete_by_key(table, gone, spec, ignore_case=True)
    assert rows_of(live.count_alike(left, spec, "n")) == [(1, "eur ", 1), (2, "EUR", 2), (2, "Eur", 2)]


def test_limits_are_deleted_in_any_case(spark, sf001):
    gone = set()
    for f in L.decrypt(read_table(spark, sf001, "limit_files").filter("file_kind = 'delete'")).collect():
        for cells in csv.DictReader(io.StringIO(L.open_plain(bytes(f["content"]), f["codec"]).read().decode(), newline="")):
            if cells["currency"] != f["null_marker"] and re.fullmatch(r"[+-]?[0-9]+", cells["account_id"].strip()):
                gone.add((int(cells["account_id"]), cells["currency"].lower()))
    keys = [(r["account_id"], r["currency"]) for r in read_table(spark, sf001, "account_limits").collect()]
    left = [k for k in keys if (k[0], k[1].lower()) not in gone]
    alike = Counter((k, c.lower()) for k, c in left)
    found = rows_of(landing_jobs.delete_limits_any_case(spark, sf001), "account_id", "currency", "n_alike")
    assert found == sorted((k, c, alike[k, c.lower()]) for k, c in left) and len(left) < len(keys)


@pytest.mark.parametrize("text, valid", [
    ('{"a": 1, "a": [true, null]}', True), (" 1e5\n", True), ('"\\ud800"', True), ("9" * 5000, True), ("[" * 200 + "]" * 200, True),
    ("", False), (" ", False), ('{"a": 1', False), ('{"a": 1} x', False), ("1 2", False), ("NaN", False), ("-Infinity", False), ("{'a': 1}", False),
    ("01", False), ("[1,]", False), ('"\t"', False), ("\ufeff1", False), (None, False)])
def test_json_is_checked_to_its_end(text, valid):
    assert valid_json(text) is valid


def test_events_load_in_whole_batches(spark):
    schema = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
    rows = [(1, None, 1, "a", 1.0, '{"k":  1.50}'), (1, None, 1, "a", 1.0, '{"k":  1.50}'), (1, None, 2, "a", 1.0, None), (99, None, 1, "a", None, "[]"),
            (100, None, 1, "a", 1.0, "{}"), (150, None, 1, "a", 1.0, "{"), (199, None, 1, "a", 1.0, ""), (200, None, 1, "a", 1.0, "3")]
    before = {d.name for d in spark.catalog.listDatabases()}
    loaded = event_jobs.load_json_events(spark.createDataFrame(rows, schema))
    assert rows_of(loaded, "event_id", "user_id", "props") == [(1, 1, '{"k":  1.50}'), (1, 2, None), (99, 1, "[]"), (200, 1, "3")]
    (db,) = {d.name for d in spark.catalog.listDatabases()} - before
    assert rows_of(spark.table(f"{db}.events_failed_batches")) == [(1, 150)] and W.properties(spark, f"{db}.events")[W.JSON_PROP] == "props"
