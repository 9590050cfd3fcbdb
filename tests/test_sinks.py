"""Stored tables: keyed saves, copies, safe rewrites and JDBC export."""

from __future__ import annotations

import uuid

import pytest
from tablesync.sinks import tables as W
from tablesync.spec import LIVE, TableSpec

SPEC = TableSpec.of([("a", "int"), ("b", "string")], ["a"], LIVE)


def test_names_are_validated_and_resolved():
    assert W.qualified("table", "schema", fixed_database="db") == "db.schema__table"
    assert W.qualified("t", "src", mapping={"src": "dst"}) == "dst.t"
    with pytest.raises(ValueError):
        W.qualified("Bad-Name", "db")


def test_jdbc_export_round_trip(spark):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    df = spark.createDataFrame([(1, "x"), (2, None)], "a int, b string")
    W.write_jdbc(df, url, "T", batch_size=1)
    back = spark.read.jdbc(url, "T")
    assert sorted((r[0], r[1]) for r in back.collect()) == [(1, "x"), (2, None)]
