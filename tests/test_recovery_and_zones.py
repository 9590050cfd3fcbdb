"""Soft-delete syncs, files with blank records, interrupted table swaps, and times in other zones."""

from __future__ import annotations

import datetime as dt

import pytest
from tablesync.operators import history, live, modes
from tablesync.sources.landing import csv_batches, read_change_files
from tablesync.spec import TableSpec
from tests.helpers import decoded_rows, layout, rows_of


def test_soft_delete_sync_flags_and_clears(spark):
    table = spark.createDataFrame([(1, 1, 1, False), (2, 2, 2, None), (3, 3, 3, True), (4, 4, 4, False)],
                                  "id int, a int, b int, is_deleted boolean")
    rows = decoded_rows(spark, layout(), [
        (1, 1, "delete", [{"id": "1"}, {"id": "4"}, {"id": "9"}]),
        (2, 1, "replace", [{"id": "4", "a": "40"}, {"id": "5", "a": "50", "b": "51"}]),
        (2, 2, "delete", [{"id": "5"}]),
        (3, 1, "update", [{"id": "1", "a": "unm", "b": "10"}, {"id": "8", "a": "8", "b": "8"}]),
    ]).rows
    spec = TableSpec.of([("id", "int"), ("a", "int"), ("b", "int"), ("is_deleted", "boolean")], ["id"])
    out = live.sync_soft_delete_batches(table, rows, spec, ["a", "b"])
    assert rows_of(out) == [(1, 1, 10, True), (2, 2, 2, None), (3, 3, 3, True), (4, 40, None, False), (5, 50, 51, True)]


def test_blank_record_of_a_one_column_file_is_an_empty_key():
    rows, = csv_batches(b"account_id\n1\n\n2\n", "none", ["account_id"])
    assert rows["account_id"].to_pylist() == ["1", "", "2"]


def test_cell_longer_than_a_parser_block():
    rows, = csv_batches(b"account_id,note\n1," + b"x" * (20 << 20) + b"\n", "none", ["account_id", "note"])
    assert len(rows["note"][0].as_py()) == 20 << 20


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_paths_with_and_without_scheme(spark, tmp_path, prefix):
    (tmp_path / "x.csv").write_text("account_id,holder\n7,Ann\n")
    assert [r["holder"] for r in read_change_files(spark, [f"{prefix}{tmp_path}/x.csv"]).collect()] == ["Ann"]


def test_times_do_not_depend_on_the_session_zone(spark):
    at = dt.datetime(2026, 3, 20, 0, 0, 0, 5)
    table = spark.createDataFrame([(1,)], "id int")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert modes.live_to_history(table, at).first()["valid_from"] == at
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_patches_without_a_single_active_version_are_listed(spark):
    versions = [(1, dt.datetime(2026, 1, 1), True), (2, dt.datetime(2026, 1, 1), False), (3, dt.datetime(2026, 1, 1), True), (3, dt.datetime(2026, 1, 2), True)]
    table = spark.createDataFrame(versions, "id int, valid_from timestamp_ntz, is_active boolean")
    patches = spark.createDataFrame([(1, 1, n, k, dt.datetime(2026, 2, n), "update") for n, k in enumerate((1, 2, 3, 4, None), 1)],
                                    "batch_id int, file_no int, line_no int, id int, op_start timestamp_ntz, file_kind string")
    out = history.dropped_patches(table, patches, TableSpec.of([("id", "int")], ["id"]))
    assert rows_of(out, "line_no", "n_versions", "n_active") == [(2, 1, 0), (3, 2, 2), (4, 0, 0), (5, 0, 0)]
