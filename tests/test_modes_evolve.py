"""Conversions between table modes and schema changes, on a table of library loans."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from tablesync.operators import evolve as E
from tablesync.operators import modes
from tablesync.spec import MAX_TS, MIN_TS, TableSpec

from .helpers import MAX, MIN, rows_of

LOANS = "card int, title string, lost boolean, seen timestamp_ntz"
SPEC = TableSpec.of([tuple(c.split(" ")) for c in LOANS.split(", ")], ["card"])


def month(n):
    return dt.datetime(2031, n, 9, 7, 30)


@pytest.fixture(scope="module")
def loans(spark):
    return spark.createDataFrame([(31, "Emma", False, month(3)), (32, "Dune", True, month(8)), (33, "Ulysses", None, None)], LOANS)


def test_between_live_and_other_modes(loans):
    assert set(modes.live_to_soft_delete(loans.drop("lost"), "lost").select("lost").distinct().collect()) == {(False,)}
    history = modes.live_to_history(loans, month(5))
    assert rows_of(history, "card", "valid_from", "valid_to", "is_active") == [(c, month(5), MAX, True) for c in (31, 32, 33)]
    assert rows_of(modes.history_to_live(history, ["card"])) == rows_of(loans)
    assert rows_of(modes.soft_delete_to_live(loans, "lost")) == [(31, "Emma", month(3)), (33, "Ulysses", None)]


def test_soft_deleted_rows_become_closed_versions(loans):
    out = modes.soft_delete_to_history(loans, "lost", "seen")
    assert rows_of(out, "card", "valid_from", "valid_to", "is_active") == [(31, month(8), MAX, True), (32, MIN, MIN, False), (33, month(8), MAX, True)]
    assert (MAX_TS[:4], MIN_TS[:4]) == ("9999", "1000") and "lost" not in out.columns


def test_latest_versions_count(spark):
    versions = [(31, "Emma", month(1), month(2), False), (31, "Persuasion", month(3), month(4), False), (32, "Dune", month(1), MAX, True), (33, "Ulysses", month(2), MAX, None)]
    history = spark.createDataFrame(versions, "card int, title string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_active boolean")
    assert rows_of(modes.history_to_live(history, ["card"])) == [(32, "Dune")]
    assert rows_of(modes.history_to_live(history, ["card"], keep_deleted_rows=True)) == [(31, "Persuasion"), (32, "Dune"), (33, "Ulysses")]
    assert rows_of(modes.history_to_soft_delete(history, ["card"], "gone")) == [(31, "Persuasion", True), (32, "Dune", False), (33, "Ulysses", True)]
    assert modes.history_to_soft_delete(history, [], "gone").count() == len(versions)


def test_new_definitions(loans):
    wider = TableSpec.of([("card", "int"), ("title", "string"), ("seen", "date"), ("shelf", "string")], ["card"])
    assert [(p.column_name, p.action) for p in E.plan_change(SPEC, wider)] == [("card", "keep"), ("title", "keep"), ("lost", "drop"), ("seen", "retype"), ("shelf", "add")]
    assert E.evolve_schema(loans, SPEC, wider).dtypes == [("card", "int"), ("title", "string"), ("lost", "boolean"), ("seen", "date"), ("shelf", "string")]
    assert "lost" not in E.evolve_schema(loans, SPEC, wider, drop_columns=True).columns
    by_title = TableSpec.of([("title", "string"), ("card", "bigint"), ("shelf", "string")], ["title"])
    assert rows_of(E.evolve_schema(loans, SPEC, by_title)) == [("Dune", 32, None), ("Emma", 31, None), ("Ulysses", 33, None)]


def test_keys_are_checked(loans, spark):
    twice = loans.union(loans.filter("card = 32")).union(spark.createDataFrame([(None, "Emma", None, None)], LOANS))
    assert rows_of(E.key_violations(twice, ["card"])) == [(None, 1, True), (32, 2, False)]
    with pytest.raises(ValueError, match="NULL or repeated"):
        E.require_unique_keys(twice, ["card"])
    for change in (lambda: E.drop_columns(loans, SPEC, ["card"]), lambda: E.change_column_type(loans, SPEC, "card", "bigint")):
        with pytest.raises(ValueError, match="rekey"):
            change()


def test_single_columns(loans, spark):
    fined, spec = E.add_column_with_default(loans, SPEC, "fine", "decimal(6,2)", "1.5")
    assert {r[0] for r in fined.select("fine").collect()} == {decimal.Decimal("1.50")} and spec.default_of("fine") == "1.5"
    renamed, spec = E.rename_column(loans, SPEC, "card", "reader")
    assert renamed.columns[0] == "reader" and spec.keys == ("reader",)
    assert rows_of(E.copy_column(loans, "title", "named"), "named") == [("Dune",), ("Emma",), ("Ulysses",)]
    assert {r[0] for r in E.set_column_value(loans, "seen", "2031-01-09 07:30:00").select("seen").collect()} == {month(1)}
    assert {r[0] for r in E.set_column_value(loans, "seen", None).select("seen").collect()} == {None}
    assert E.drop_columns(loans, SPEC, ["lost"]).columns == ["card", "title", "seen"]
    for change in (lambda: E.rename_column(loans, SPEC, "shelf", "x"), lambda: E.copy_column(loans, "shelf", "x"), lambda: E.set_column_value(loans, "shelf", "x")):
        with pytest.raises(ValueError, match="does not exist"):
            change()
    with pytest.raises(Exception, match="does not fit"):
        E.change_column_type(loans, SPEC, "title", "int").collect()
