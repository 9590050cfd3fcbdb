"""Decoding of change-file text: markers, types and times."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from tablesync.functions import decode as D

from .helpers import UNM, decoded_rows, layout


def _eval(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_times(spark):
    got = _eval(spark, ["2026-03-31T05:11:50.631181952", "2026-03-31 05:11:50", "2026-03-31T05:11:50.1Z",
                        "2026-03-30T06:17:00.001322+02:00", " 2026-03-31T00:00:00-01:30 ", "2026-02-30 00:00:00",
                        "2026-03-31", "1000-01-01T00:00:00.000Z", "9999-12-31T23:59:59.999Z", "yesterday"],
                D.parse_time)
    assert got == [dt.datetime(2026, 3, 31, 5, 11, 50, 631181), dt.datetime(2026, 3, 31, 5, 11, 50),
                   dt.datetime(2026, 3, 31, 5, 11, 50, 100000), dt.datetime(2026, 3, 30, 4, 17, 0, 1322),
                   dt.datetime(2026, 3, 31, 1, 30), None, None, dt.datetime(1000, 1, 1),
                   dt.datetime(9999, 12, 31, 23, 59, 59, 999000), None]


def test_a_time_is_matched_once_and_never_rewritten(spark):
    parsed = spark.createDataFrame([("x",)], "s string").select(D.parse_time(F.col("s")).alias("t"))
    text = parsed._jdf.queryExecution().analyzed().toString().lower()
    assert text.count("rlike") == 1 and "regexp_replace" not in text


def test_base64_is_strict(spark):
    got = _eval(spark, ["YQ==", "YQ", "Y Q==", "", "MTIzNDU2Nzg=", "not base64!"], D.parse_base64)
    assert [None if g is None else bytes(g) for g in got] == [b"a", None, None, b"", b"12345678", None]


def test_all_bytes_survive_base64(spark):
    import base64
    text = base64.b64encode(bytes(range(256))).decode()
    assert bytes(_eval(spark, [text], D.parse_base64)[0]) == bytes(range(256))


def test_numbers_and_booleans(spark):
    assert _eval(spark, [" 7", "+7", "1.5", "9223372036854775808", "-9223372036854775808"], D.parse_integer) == [
        7, 7, None, None, -9223372036854775808]
    dec = _eval(spark, ["-123.45", "12", "1234,50", "n/a", "1.234", "12.5"], lambda c: D.parse_decimal(c, "decimal(18,2)"))
    assert dec == [decimal.Decimal("-123.45"), decimal.Decimal("12.00"), None, None, None, decimal.Decimal("12.50")]
    assert _eval(spark, ["TRUE", "false", "127", "0", "yes", "1"], D.parse_boolean) == [True, False, True, False, None, True]
    assert _eval(spark, ["2024-02-29", "2023-02-29", "20240101"], D.parse_date) == [dt.date(2024, 2, 29), None, None]


def test_markers_and_modified(spark):
    dec = decoded_rows(spark, layout(), [
        (1, 0, "update", [{"id": "1", "a": "NULL", "b": UNM}]),
        (2, 0, "update", [{"id": "2", "a": "NULL ", "b": "null"}]),
        (3, 0, "replace", [{"id": "3", "a": UNM, "b": ""}])])
    rows = dec.rows.collect()
    assert [(r["batch_id"], r["modified"], r["a"]) for r in rows] == [(1, ["id", "a"], None)]
    # Markers match exactly: 'NULL ' is a value, and the unmodified marker means nothing
    # outside update files; neither is an integer.
    failed = sorted((r["batch_id"], r["first_bad"]) for r in dec.failed_batches.collect())
    assert failed == [(2, "a:bad_integer"), (3, "a:bad_integer")]


def test_idle_update_rows_are_dropped_before_decoding(spark):
    dec = decoded_rows(spark, layout(), [(1, 0, "update", [{"id": UNM, "a": UNM, "b": UNM}, {"id": "4", "a": "5", "b": UNM}])])
    assert dec.failed_batches.count() == 0
    assert [r["id"] for r in dec.rows.collect()] == [4]


def test_strip_removes_every_kind_of_surrounding_white_space(spark):
    values = [" 7 ", "\t7\n", "\r\n 7 \x0b\f", "7", " 7 8 ", "", " \t ", None, " 7"]
    got = _eval(spark, values, D.strip)
    want = _eval(spark, values, lambda c: F.regexp_replace(c, r"^\s+|\s+$", ""))
    assert got == want
    assert got[:5] == ["7", "7", "7", "7", "7 8"]
