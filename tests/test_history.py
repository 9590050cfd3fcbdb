"""History operators and the history sync on random small tables, against the row-by-row model, and a few cases by hand."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tablesync.operators import history as H
from tablesync.jobs import history_jobs
from tablesync.spec import DELETE, EARLIEST_START, HISTORY, REPLACE, UPDATE, TableSpec

from . import models as M
from .helpers import rows_of

COLUMNS = [("account_id", "bigint"), ("valid_from", "timestamp_ntz"), ("valid_to", "timestamp_ntz"), ("is_active", "boolean"),
           ("tier", "string"), ("balance", "int"), ("synced_at", "timestamp_ntz")]
SPEC = TableSpec.of(COLUMNS, ["account_id"], HISTORY)
DATA = ["tier", "balance"]
CHANGES = ("batch_id bigint, file_no int, line_no int, file_kind string, account_id bigint, tier string, balance int, "
           "op_start timestamp_ntz, op_end timestamp_ntz, op_active boolean, modified array<string>")
OPEN = dt.datetime(9999, 12, 31, 23, 59, 59, 999999)


def hour(n):
    return dt.datetime(2031, 2, 1) + dt.timedelta(hours=n)


def random_table(draw):
    rows = []
    for account in range(1, 9):
        starts = sorted(draw.sample(range(40), draw.randrange(1, 5)))
        for start, end in zip(starts, [*starts[1:], None]):
            last = end is None
            rows.append((account, hour(start), OPEN if last else hour(end) - M.US, draw.random() < (0.85 if last else 0.08), draw.choice("abc"), start, hour(start)))
    return rows


def random_changes(draw, batch, kinds, spread=60):
    rows = []
    for line in range(draw.randrange(5, 25)):
        kind = draw.choice(kinds)
        start = hour(draw.randrange(30 + 12 * batch, 30 + 12 * batch + spread))
        listed = [c for c in DATA if draw.random() < 0.6] + (["op_active"] if kind == UPDATE and draw.random() < 0.1 else [])
        values = {c: v for c, v in (("tier", draw.choice(["x", "y", None])), ("balance", draw.randrange(100))) if kind == REPLACE or c in listed}
        rows.append((batch, 0, line, kind, draw.choice([*range(1, 11), None] if kind != REPLACE else range(1, 11)), values.get("tier"), values.get("balance"),
                     None if kind == DELETE else start, start if kind in (DELETE, REPLACE) else None,
                     draw.random() < 0.8 if kind == REPLACE else False if "op_active" in listed else None, listed))
    return rows


def modelled(table, batches):
    """The table after the batches by the model, and what it says of each."""
    versions = defaultdict(list)
    for row in table:
        versions[row[0]].append(dict(zip([n for n, _ in COLUMNS], row)))
    names = [c.split(" ")[0] for c in CHANGES.split(", ")]
    outcomes = {}
    for batch in batches:
        rows = [dict(zip(names, r)) | {"place": r[:3]} for r in batch]
        outcomes[batch[0][0]] = M._history_batch(versions, rows, DATA)
    return sorted((tuple(v[n] for n, _ in COLUMNS) for vs in versions.values() for v in vs), key=str), outcomes


def found(df):
    return sorted((tuple(r) for r in df.select(*SPEC.names).collect()), key=str)


@pytest.mark.parametrize("kinds", [[EARLIEST_START], [UPDATE], [REPLACE], [DELETE], [EARLIEST_START, UPDATE, REPLACE, DELETE]])
def test_one_batch_equals_model(spark, monkeypatch, kinds):
    monkeypatch.setattr(H, "LONG_CHAIN", 2)
    tried = 0
    for seed in range(20):
        draw = random.Random(seed)
        table, changes = random_table(draw), random_changes(draw, 1, kinds, 3000)
        want, outcomes = modelled(table, [changes])
        rows = spark.createDataFrame(changes, CHANGES)
        if not isinstance(outcomes[1], int):
            continue
        assert found(H.apply_batch(spark.createDataFrame(table, SPEC_DDL), rows, SPEC, DATA)) == want
        tried += 1
        if tried == 2:
            return
    pytest.fail("every batch was rejected")


SPEC_DDL = ", ".join(f"{n} {t}" for n, t in COLUMNS)


def test_invalid_updates_fail_outside_a_sync(spark):
    table = spark.createDataFrame([(1, hour(5), OPEN, True, "a", 1, None)], SPEC_DDL)
    for starts in ([5], [7, 7]):
        rows = spark.createDataFrame([(1, 0, k, UPDATE, 1, "b", None, hour(n), None, None, ["tier"]) for k, n in enumerate(starts)], CHANGES)
        assert H.update_rejections(table, rows, SPEC).count() == 1
        with pytest.raises(Exception, match="history update"):
            H.update(table, rows, SPEC, DATA).collect()


def test_timed_column_changes(spark):
    table = spark.createDataFrame([(1, hour(0), hour(9), False, "a", 1, None), (1, hour(10), OPEN, True, "b", 2, None), (2, hour(20), OPEN, True, None, 3, None)], SPEC_DDL)
    added = H.add_column(table, SPEC, "fee", "int", "4", hour(20))
    assert rows_of(added, "account_id", "valid_from", "valid_to", "is_active", "fee") == [
        (1, hour(0), hour(9), False, None), (1, hour(10), hour(20) - M.US, False, None), (1, hour(20), OPEN, True, 4), (2, hour(20), OPEN, True, 4)]
    dropped = H.drop_column(table, SPEC, "tier", hour(30))
    assert rows_of(dropped, "account_id", "valid_from", "is_active", "tier") == [
        (1, hour(0), False, "a"), (1, hour(10), False, "b"), (1, hour(30), True, None), (2, hour(20), True, None)]
    for column, at in (("tier", 19), (None, 30), ("unknown", 30)):
        with pytest.raises(ValueError):
            H.drop_column(table, SPEC, column, hour(at))
    assert H.add_column(table.limit(0), SPEC, "fee", "int", "4", hour(0)).columns[-1] == "fee"


def _update(batch, line, account, start):
    return (batch, 0, line, UPDATE, account, None, start, hour(start), None, None, ["balance"])


def _shuffled_rows(plan):
    found = plan.metrics().get("shuffleRecordsWritten")
    below = plan.children()
    return (found.get().value() if found.isDefined() else 0) + sum(_shuffled_rows(below.apply(k)) for k in range(below.size()))


def test_daily_balances_day_by_day(spark, tmp_path):
    draw, day = random.Random(5), lambda n: dt.datetime(2025, 2, 20) + dt.timedelta(days=n)
    rows = [(100 + n, day(0), OPEN, True, "EUR", Decimal(n)) for n in range(40)]
    for account in range(30):
        for start in sorted(draw.sample(range(0, 380), 4)):
            begin = day(start) + dt.timedelta(hours=draw.choice([0, 7]))
            end = draw.choice([None, begin + dt.timedelta(hours=draw.randrange(0, 4000)), day(start + 90) - M.US])
            rows.append((account, begin, end, False, draw.choice(["EUR", "eur", None]), draw.choice([None, Decimal(draw.randrange(-500, 500))])))
    columns = "account_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, is_active boolean, currency string, balance decimal(18,2)"
    others = {c: t for c, t in history_jobs.SPEC.columns if c not in columns}
    spark.createDataFrame(rows, columns).selectExpr("*", *[f"cast(null as {t}) {c}" for c, t in others.items()]).write.parquet(f"{tmp_path}/account_versions.parquet")
    want = {}
    for n in range(9, 374):
        states = {}
        for r in sorted(rows, key=lambda r: r[1]):
            if r[2] is not None and r[1] <= day(n) <= r[2]:
                states[r[0]] = r[4:]
        for currency, balance in states.values():
            accounts, total = want.get((day(n).date(), currency), (0, None))
            want[day(n).date(), currency] = accounts + 1, total if balance is None else (total or 0) + balance
    found = history_jobs.history_daily_balances(spark, str(tmp_path))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert {(r["day"], r["currency"]): (r["n_accounts"], r["total_balance"]) for r in found.collect()} == want
        # Forty accounts with one version each for the whole year, which is 14,600 days.
        assert _shuffled_rows(found._jdf.queryExecution().executedPlan()) < 14_600
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
